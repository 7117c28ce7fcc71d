"""Structured Streaming versions of the reports and checks, for order and stock
files that keep arriving in a landing folder.

Fact files are read as a stream with the declared schema; dimensions are
static tables joined to every micro-batch.  No watermark is used: duplicates
and repeated order ids may arrive far apart, so the state keeps every key it
has seen, on local disk whatever the session's own state store is.

* Row-level alerts (orphans, low stock, deduplicated orders) append to Parquet
  with the exactly-once file sink.
* Where nearly every order has a key of its own, looking up each key in the state costs
  more than all other work. ``pass_on_once`` and ``add_counts`` keep no such state: they
  compare or count a whole micro-batch at once and add the outcome to a stored table.
* Running counts (duplicate groups, the issues behind the scorecard) grow with the
  orders, so a micro-batch only appends the counts it changed.  Counts never fall:
  the largest one written for a key is its current one, and a replayed batch, which
  writes the same counts again, changes nothing.
* The region report has few groups.  Every micro-batch stores it whole as a new
  version of a warehouse table, so a replayed batch rewrites the same content.

Progress lives in the checkpoint folder: a stopped query restarted with the
same checkpoint continues where it stopped, losing and repeating nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart import schema as S
from starmart.functions import decimal_quotient, priced
from starmart.operators import quality
from starmart.operators.reports import (
    AVERAGE_ORDER_VALUE,
    REVENUE,
    low_stock_alerts,
    name_region_month_groups,
    region_month_ids,
    with_region_month_ids,
)
from starmart.session import STREAMING_STATE_CONF
from starmart.sources.warehouse import Warehouse


def file_stream(spark: SparkSession, landing: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of one star table arriving in ``landing``, read with the
    declared schema."""
    reader = spark.readStream.schema(S.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def orphan_alerts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each arriving order whose product is NULL or missing from the catalogue."""
    catalogue = products.select("product_id").distinct()
    return orders.join(catalogue, "product_id", "left_anti").select(
        "order_id", "order_date", "product_id", "store_id", "customer_id")


def stock_alerts(counts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each arriving stock count below its product's reorder level."""
    return low_stock_alerts(counts, products, stores, ordered=False)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Each distinct order row once: a row equal in all columns (NULL equal to
    NULL) to one already passed is dropped however late it arrives."""
    return orders.dropDuplicates(orders.columns)


def duplicate_groups(orders: DataFrame) -> DataFrame:
    """Running duplicate groups: rows equal in the compared columns, with counts."""
    return quality.duplicate_orders(orders)


def pass_on_once(orders: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Add each distinct order row to the stored table ``name`` once, like ``distinct_orders``,
    however late it is delivered again; ``Warehouse.read_added`` reads the table.

    A micro-batch is compared with the stored rows of its own dates. Files that hold only
    other dates are skipped, so old orders cost nothing while recent ones arrive."""
    schema, columns = orders.schema, orders.columns

    def store(batch: DataFrame, epoch: int) -> None:
        run_id, day = f"{checkpoint}#{epoch}", F.col("order_date")
        first, last = batch.agg(F.min(day), F.max(day)).first()
        passed = warehouse.read_added(name, schema, but_run=run_id).where(day.isNull() | day.between(first, last))
        both = passed.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
        warehouse.add(name, both.groupBy(*columns).agg(F.min("new").alias("new")).where("new").select(columns), run_id)

    writer = orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return start_query(orders.sparkSession, writer, available_now)


def add_counts(rows: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Count equal rows of a stream. Every micro-batch adds its own counts to the stored
    table ``name``, whatever came before; ``added_counts`` sums them up."""
    def store(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias(BATCH_COUNT))
        warehouse.add(name, counts, f"{checkpoint}#{epoch}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return start_query(rows.sparkSession, writer, available_now)


BATCH_COUNT = "rows_in_batch"


def added_counts(warehouse: Warehouse, name: str, keys: T.StructType, count: str) -> DataFrame:
    """How often each row with the columns ``keys`` has come so far, as column ``count``."""
    stored = warehouse.read_added(name, T.StructType([*keys, T.StructField(BATCH_COUNT, T.LongType())]))
    return stored.groupBy(*keys.names).agg(F.sum(BATCH_COUNT).alias(count))


REGION_IDS = ("store_group", "month_group")


def region_totals(orders: DataFrame, stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Running revenue, units and distinct order ids per report group, keyed by
    compact store-group and month-group ids.

    Revenue and units add up every row; the order count adds one per first
    sighting of a (group, order id) pair, found by a deduplicating branch of
    the same stream, so an order id repeated in a later file counts once.  The
    deduplication state holds three numbers per pair."""
    store_groups, month_groups = region_month_ids(stores, dates)
    lines = priced(orders).select("order_id", "order_date", "store_id", "quantity", "total_amount")
    lines = with_region_month_ids(lines, store_groups, month_groups)
    every_row = lines.select(*REGION_IDS, "total_amount",
                             F.col("quantity").cast(T.LongType()).alias("quantity"),
                             F.lit(0).cast(T.LongType()).alias("first_sightings"))
    firsts = lines.dropDuplicates([*REGION_IDS, "order_id"]).select(
        *REGION_IDS, F.lit(None).cast(S.MONEY).alias("total_amount"),
        F.lit(None).cast(T.LongType()).alias("quantity"),
        F.lit(1).cast(T.LongType()).alias("first_sightings"))
    return every_row.unionByName(firsts).groupBy(*REGION_IDS).agg(
        F.sum("first_sightings").alias("order_count"),
        F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"))


def region_report_finisher(stores: DataFrame, dates: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function turning running totals into the sales-by-region columns."""
    store_groups, month_groups = region_month_ids(stores, dates)

    def finish(totals: DataFrame) -> DataFrame:
        named = name_region_month_groups(totals, store_groups, month_groups)
        return named.select(
            "order_count", "total_revenue", "units_sold",
            decimal_quotient(F.col("total_revenue"), F.col("order_count"), 6, AVERAGE_ORDER_VALUE)
            .alias("average_order_value"),
            *S.REGION_GROUP)

    return finish


ISSUE_KEY = ("check_name", *S.DUPLICATE_KEY)


ISSUE_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()), *(S.FACT_ORDERS[c] for c in S.DUPLICATE_KEY)])
# One order alone is no duplicate yet.
IS_ISSUE = "check_name <> 'duplicate_orders' or rows > 1"


def issue_rows(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows to count for the scorecard, keyed by check: orphans and NULL totals under
    one key each, duplicate candidates under the compared columns, priced orders of
    Inactive customers under the customer id."""
    empty = {c: F.lit(None).cast(S.FACT_ORDERS[c].dataType) for c in S.DUPLICATE_KEY}

    def keyed(df: DataFrame, check: str, keep: tuple[str, ...]) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"),
                         *[F.col(c) if c in keep else empty[c].alias(c) for c in S.DUPLICATE_KEY])

    catalogue = products.select("product_id").distinct()
    inactive_ids = quality.inactive_records(customers).select("customer_id").distinct()
    parts = [
        keyed(orders.join(catalogue, "product_id", "left_anti"), "orphaned_products", ()),
        keyed(orders.where(F.col("total_amount").isNull()), "null_totals", ()),
        keyed(orders, "duplicate_orders", S.DUPLICATE_KEY),
        keyed(priced(orders).join(inactive_ids, "customer_id", "left_semi"),
              "inactive_with_sales", ("customer_id",)),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def issue_counts(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Running counts of ``issue_rows``.  Only rows that are issues are kept,
    so the result stays as small as the problems it reports."""
    counts = issue_rows(orders, products, customers).groupBy(*ISSUE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(IS_ISSUE)


def start_query(spark: SparkSession, writer: DataStreamWriter, available_now: bool, output: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its state on disk. A query takes over the session's settings
    when it starts, so the session gets its own back at once."""
    before = {key: spark.conf.get(key, None) for key in STREAMING_STATE_CONF}
    try:
        for key, value in STREAMING_STATE_CONF.items():
            spark.conf.set(key, value)
        return (writer.trigger(availableNow=True) if available_now else writer).start(output)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def append_changes(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append to the Parquet files in ``output`` the running counts that each micro-batch
    changed; ``current_counts`` reads them."""
    def store(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return start_query(counts.sparkSession, writer, available_now)


def current_counts(spark: SparkSession, output: str, count: str) -> DataFrame:
    """The latest value of column ``count`` for each key that ``append_changes`` wrote."""
    changes = spark.read.parquet(output)
    keys = [c for c in changes.columns if c != count]
    return changes.groupBy(*keys).agg(F.max(count).alias(count))


def finish_scorecard(issues: DataFrame, customers: DataFrame) -> DataFrame:
    """The five scorecard rows from the running issue counts and the static
    customer table."""
    spark = issues.sparkSession
    by_check = issues.groupBy("check_name").agg(
        F.sum("rows").alias("row_total"), F.count(F.lit(1)).alias("keys"))
    inactive_ids = issues.where(F.col("check_name") == "inactive_with_sales").select("customer_id")
    inactive = quality.inactive_records(customers).join(inactive_ids, "customer_id", "left_semi")
    static = (quality.missing_emails(customers).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("missing_emails").alias("check_name"), "n")
              .unionByName(inactive.agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("inactive_with_sales").alias("check_name"), "n")))
    streamed = by_check.select(
        "check_name",
        F.when(F.col("check_name") == "duplicate_orders", F.col("keys"))
        .otherwise(F.col("row_total")).alias("n")).where(
        F.col("check_name").isin("orphaned_products", "null_totals", "duplicate_orders"))
    checks = spark.createDataFrame([(c, i) for i, c in enumerate(quality.CHECKS)],
                                   "check_name string, position int")
    found = streamed.unionByName(static)
    return (checks.join(found, "check_name", "left")
            .select("check_name", F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("issue_count"),
                    "position")
            .orderBy("position").drop("position"))


def append_to_folder(df: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return start_query(df.sparkSession, writer, available_now, output)


def maintain_table(df: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
                   finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation as warehouse table
    ``name``: every micro-batch stores ``finish(result)`` as a new version."""
    def store(result: DataFrame, epoch: int) -> None:
        warehouse.write(name, finish(result), run_id=f"{checkpoint}#{epoch}")

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    return start_query(df.sparkSession, writer, available_now)
