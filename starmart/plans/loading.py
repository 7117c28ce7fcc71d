"""Loading the star into the warehouse: single-table reloads, an all-or-nothing
full refresh, and a quarantining refresh that can be restarted.

Every declared constraint is checked in Spark before anything is written:

* primary key: the first column is non-NULL and unique (all copies of a
  repeated key violate);
* foreign keys: non-NULL child keys exist in the parent dimension
  (``fact_orders.product_id`` is exempt);
* the account-status domain;
* declared text widths, in characters.

Checks that need other rows (repeated keys, missing parents) first reduce the
table to its offending key values, which are few, and then join rows with that
small set, which Spark sends to every task while its size allows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions.keys import flag_keys, without_parent
from starmart.plans.concurrency import run_concurrently
from starmart.sources import Star, conform
from starmart.sources.warehouse import Warehouse

REASONS = "__reasons"


def create_star_schema(warehouse: Warehouse) -> DataFrame:
    """Create the database and the six typed star tables (empty where a table does
    not exist yet); list their columns as (table_name, column_name, position,
    data_type)."""
    spark = warehouse.spark
    warehouse.attach()
    for name, schema in S.TABLES.items():
        if not warehouse.exists(name):
            warehouse.write(name, spark.createDataFrame([], schema))
    listing = [(name, field.name, position, field.dataType.simpleString())
               for name, schema in S.TABLES.items()
               for position, field in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(
        listing, "table_name string, column_name string, position int, data_type string")


def reload_table(warehouse: Warehouse, name: str, batch: DataFrame,
                 run_id: str | None = None) -> DataFrame:
    """Replace a star table with ``batch``: columns matched by name, cast to the
    declared types, put in declared order; extra columns dropped.  Rows are not
    deduplicated, so reloading the same batch leaves the same table."""
    return warehouse.write(name, clustered(name, conform(batch, name)), run_id)


# Facts are stored sorted by their date inside each file, so the row groups of
# a file cover narrow date ranges and date filters skip most of them.
CLUSTER_COLUMNS = {"fact_orders": "order_date", "fact_inventory": "snapshot_date"}


def clustered(name: str, df: DataFrame, *leading: str) -> DataFrame:
    """``df`` sorted by the ``leading`` columns and the table's date within each task
    (no shuffle)."""
    column = CLUSTER_COLUMNS.get(name)
    return df.sortWithinPartitions(*leading, column) if column else df


def _with_reason(reasons: list[Column], failed: Column, label: str) -> None:
    reasons.append(F.when(F.coalesce(failed, F.lit(False)), F.lit(label)))


def annotate(name: str, df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with an array column ``__reasons`` naming every constraint the row
    breaks (empty for a passing row).  Foreign keys are checked against
    ``parents``, the dimension rows the load accepts."""
    key = S.PRIMARY_KEYS[name]
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(key))
    flagged = flag_keys(df, key, repeated, key, "__repeated_key")
    reasons: list[Column] = []
    _with_reason(reasons, F.col(key).isNull(), f"primary_key:{key}:null")
    _with_reason(reasons, F.col("__repeated_key"), f"primary_key:{key}:repeated")
    helper_columns = ["__repeated_key"]
    for child, column, parent, parent_column in S.FOREIGN_KEYS:
        if child != name:
            continue
        used = df.where(F.col(column).isNotNull()).select(column).distinct()
        missing = without_parent(used, column, parents[parent], parent_column)
        flag = f"__missing_{column}"
        flagged = flag_keys(flagged, column, missing, column, flag)
        _with_reason(reasons, F.col(column).isNotNull() & F.col(flag), f"foreign_key:{column}->{parent}")
        helper_columns.append(flag)
    for (table, column), allowed in S.ENUMS.items():
        if table == name:
            _with_reason(reasons, F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)),
                         f"domain:{column}")
    for (table, column), width in S.TEXT_WIDTHS.items():
        if table == name:
            _with_reason(reasons, F.char_length(F.col(column)) > width, f"width:{column}>{width}")
    annotated = flagged.withColumn(REASONS, F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return annotated.drop(*helper_columns)


def passing(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.size(REASONS) == 0).drop(REASONS)


def quarantine_rows(name: str, rejected: DataFrame) -> DataFrame:
    """Rejected rows of one table as (source_table, row_json, broken_constraints)."""
    return rejected.select(
        F.lit(name).alias("source_table"),
        F.to_json(F.struct(*S.TABLES[name].fieldNames()), {"ignoreNullFields": "false"}).alias("row_json"),
        "broken_constraints",
    )


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("broken_constraints", T.StringType()),
])


def load_star(warehouse: Warehouse, raw: Star, run_id: str | None = None) -> DataFrame:
    """All-or-nothing full refresh.  Every constraint of every table is checked
    before any write; if any row violates, nothing is written and the stored
    tables keep their contents.  Otherwise all six are written and then replaced
    by one commit, so a load that stops halfway leaves the old star whole.  One
    row per table: rows_read, violating_rows, rows_loaded."""
    spark = warehouse.spark
    tables = {name: conform(df, name) for name, df in raw.tables().items()}

    def tally(name: str) -> tuple[int, int]:
        row = annotate(name, tables[name], tables).agg(
            F.count(F.lit(1)).alias("read"), F.count_if(F.size(REASONS) > 0).alias("bad")).first()
        return row["read"], row["bad"]

    counts = run_concurrently({name: (lambda n=name: tally(n)) for name in S.TABLES})
    clean = all(bad == 0 for _, bad in counts.values())
    loaded = {name: 0 for name in S.TABLES}
    if clean:
        staged = run_concurrently({name: (lambda n=name: warehouse.stage(n, clustered(n, tables[n]), run_id))
                                   for name in S.TABLES})
        warehouse.commit(list(staged.values()))
        loaded = {name: record["rows"] for name, record in staged.items()}
    return spark.createDataFrame(
        [(name, counts[name][0], counts[name][1], loaded[name]) for name in S.TABLES],
        "table_name string, rows_read bigint, violating_rows bigint, rows_loaded bigint")


def load_star_quarantine(warehouse: Warehouse, raw: Star, run_id: str) -> DataFrame:
    """Quarantining full refresh: passing rows replace each table, violating rows
    go to the ``quarantine`` table with the constraints they break.  Dimensions
    load first; facts are checked against the dimension rows actually loaded.

    Each table is checked and written in one pass; its passing and its rejected
    rows (table ``quarantine_<name>``) share one commit under ``run_id``.  Running
    again with the same run id skips the tables an interrupted attempt finished,
    checks included, and redoes the rest, so the final tables equal those of one
    uninterrupted run and no row is written twice.  One row per table: rows_read,
    rows_loaded, rows_quarantined."""
    spark = warehouse.spark
    tables = {name: conform(df, name) for name, df in raw.tables().items()}
    loaded: dict[str, DataFrame] = {}

    def check_and_load(name: str) -> DataFrame:
        if not warehouse.written_by(name, run_id):
            checked = annotate(name, tables[name], loaded).select(
                *S.TABLES[name].fieldNames(), F.array_join(REASONS, ",").alias("broken_constraints"),
                (F.size(REASONS) == 0).alias("accepted"))
            rejected = T.StructType([*S.TABLES[name].fields, T.StructField("broken_constraints", T.StringType())])
            warehouse.commit(warehouse.stage_split(
                clustered(name, checked, "accepted"), "accepted", (name, f"quarantine_{name}"),
                (S.TABLES[name], rejected), run_id))
        return warehouse.read(name)

    # Dimensions first, together; then the facts, checked against the loaded dimensions.
    for stage in (S.DIMENSIONS, S.FACTS):
        loaded |= run_concurrently({name: (lambda n=name: check_and_load(n)) for name in stage})

    def all_quarantined() -> DataFrame:
        result = spark.createDataFrame([], QUARANTINE_SCHEMA)
        for name in S.TABLES:
            result = result.unionByName(quarantine_rows(name, warehouse.read(f"quarantine_{name}")))
        return result

    warehouse.write_once("quarantine", run_id, all_quarantined)
    counts = [(name, warehouse.row_count(name), warehouse.row_count(f"quarantine_{name}")) for name in S.TABLES]
    return spark.createDataFrame(
        [(name, passed + rejected, passed, rejected) for name, passed, rejected in counts],
        "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")
