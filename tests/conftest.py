"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb
import pytest

from starmart.session import create_session, shared_folder
from starmart.sources.warehouse import Warehouse

TABLES = ("dim_dates", "dim_stores", "dim_products", "dim_customers", "fact_orders", "fact_inventory")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[4]", "starmart-tests", shuffle_partitions=8,
                             extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def warehouse(spark) -> Warehouse:
    """A fresh, empty table store for one test."""
    return Warehouse(spark, f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples, comparable between Spark and DuckDB."""
    def value(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(value(v) for v in row) for row in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    expected = canonical(duck(folder).sql(sql).fetchall())
    actual = canonical(df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
