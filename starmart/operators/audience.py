"""Distinct customers of any period and any set of stores, from small daily figures.

Distinct counts cannot be added up: one customer buys on several days. So each day and store
keeps a sketch of its customers, and sketches can be merged. The orders are read once; after
that every period is answered from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import priced

# 2^14 registers: a standard error of 0.8 %, so thousands of figures stay well within 5 %.
PRECISION = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """``order_date``, ``store_id`` and a sketch of the customers with a priced order there
    on that day. Orders without a customer or date are left out; repeated ones change nothing."""
    return (priced(orders).dropna(subset=["customer_id", "order_date"]).groupBy("order_date", "store_id")
            .agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers")))


def customers_between(figures: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated distinct customers from ``start`` to ``end``, both included, of all stores in
    ``figures``; filter the figures for a choice of stores. 0 if there are none."""
    return (figures.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .agg(F.hll_union_agg("customers").alias("customers"))
            .select(F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("active_customers")))


def active_customers_by_region(figures: DataFrame, stores: DataFrame, dates: DataFrame, days: int = 28) -> DataFrame:
    """For each calendar day and region, the estimated number of customers active in the
    ``days`` days that end with it. Unknown stores and stores without a region form the
    region NULL; days and regions without customers are left out.

    Stores are merged into regions first, so only one sketch per day and region is handed on
    to the days whose periods it falls into."""
    regions = stores.select("store_id", "region").distinct()
    daily = figures.join(regions, "store_id", "left").groupBy("order_date", "region").agg(F.hll_union_agg("customers").alias("customers"))
    reached = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    return (daily.select(reached.alias("date_id"), "region", "customers")
            .join(dates.select("date_id").distinct(), "date_id", "left_semi")
            .groupBy("date_id", "region").agg(F.hll_union_agg("customers").alias("customers"))
            .select("date_id", "region", F.hll_sketch_estimate("customers").cast("double").alias("active_customers")))
