"""Reading the six star tables as DataFrames.

Each table is read with its declared schema, so a scan only decodes the
columns a query asks for and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S


@dataclass(frozen=True)
class Star:
    """The six tables of the star, as lazily evaluated DataFrames."""

    dim_stores: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame
    dim_dates: DataFrame
    fact_orders: DataFrame
    fact_inventory: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Star":
        return replace(self, **tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one star table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read all six star tables from a folder of ``<table>.parquet`` files."""
    return Star(**{name: read_table(spark, folder, name) for name in S.TABLES})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns by name, cast to the declared types, in
    declared order; extra columns are dropped."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in S.TABLES[name].fields])
