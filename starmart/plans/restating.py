"""The stored sales summary, kept up to date from the orders that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import decimal_quotient, priced
from starmart.operators.reports import AVERAGE_ORDER_VALUE, REVENUE, with_calendar, with_store
from starmart.plans.deliveries import ORDERS_PER_PART, order_range
from starmart.plans.publishing import SUMMARY, SUMMARY_SCHEMA
from starmart.sources.warehouse import Warehouse

RANGES = "sales_summary_ranges"
FIGURES = ("order_count", "total_revenue", "units_sold")
RANGES_SCHEMA = ("id_range string, digest string, region string, channel string, brand string, year int, month_name string, "
                 "order_count bigint, total_revenue decimal(20,2), units_sold bigint")


def restate_sales_summary(warehouse: Warehouse, orders: DataFrame, stores: DataFrame, dates: DataFrame,
                          orders_per_range: int = ORDERS_PER_PART) -> DataFrame:
    """Make the stored ``sales_summary`` equal ``sales_by_region`` over ``orders`` and return
    every group that moved, with its figures before and after.

    The summary is stored once more per range of order ids. An order id lies in one range
    only, so even distinct orders add up over ranges. Each range has a digest of its lines
    with the names they are reported under: a row count and two sums of row hashes, which
    need no sorting and count repeats. Only ranges whose digest changed are grouped anew;
    of all others the orders are read but not shuffled. Both tables change together, and
    restating the same orders moves nothing."""
    lines = with_calendar(with_store(priced(orders), stores, "region", "channel", "brand"), dates, "order_date", "year", "month_name") \
        .select(order_range(orders_per_range).alias("id_range"), "order_id", "total_amount", "quantity", *S.REGION_GROUP)
    # Nulls get a mark of their own, as a hash passes over them.
    shown = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in lines.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *shown).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    digests = lines.groupBy("id_range").agg(F.concat_ws(" ", F.count("*").cast("string"), *sums).alias("digest"))
    warehouse.commit([warehouse.stage("sales_summary_digests", digests)])
    digests = warehouse.read("sales_summary_digests")

    stored = warehouse.read_or_empty(RANGES, RANGES_SCHEMA)
    same = F.broadcast(digests.join(stored.select("id_range", "digest").distinct(), ["id_range", "digest"], "left_semi").select("id_range"))
    changed = F.broadcast(digests.join(same, "id_range", "left_anti"))
    fresh = lines.join(changed, "id_range").groupBy("id_range", "digest", *S.REGION_GROUP).agg(
        F.countDistinct("order_id").alias("order_count"), F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"))
    ranges = stored.join(same, "id_range", "left_semi").unionByName(fresh)

    before = warehouse.read_or_empty(SUMMARY, SUMMARY_SCHEMA)
    staged = warehouse.stage(RANGES, ranges)
    ranges = warehouse.spark.read.schema(RANGES_SCHEMA).parquet(staged["path"])
    summary = ranges.groupBy(*S.REGION_GROUP).agg(
        *(F.sum(c).cast(SUMMARY_SCHEMA[c].dataType).alias(c) for c in FIGURES))
    average = decimal_quotient(F.col("total_revenue"), F.col("order_count"), 6, AVERAGE_ORDER_VALUE)
    warehouse.commit([staged, warehouse.stage(SUMMARY, summary.select(*FIGURES, average.alias("average_order_value"), *S.REGION_GROUP))])
    return moved_figures(before, warehouse.read(SUMMARY))


def moved_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of a sales summary that only one version has or whose figures differ."""
    both = before.withColumn("side", F.lit("old")).unionByName(after.withColumn("side", F.lit("new")))
    groups = both.groupBy(*S.REGION_GROUP).agg(
        *(F.max(F.when(F.col("side") == side, F.struct(*FIGURES))).alias(side) for side in ("old", "new")))
    return groups.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *S.REGION_GROUP, *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in FIGURES for side in ("old", "new")))
