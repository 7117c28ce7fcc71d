"""Approximate summaries for dashboards: distinct buyers, order-value quantiles
and best sellers.  Each is one aggregation whose per-task state has a fixed
size, so it costs the same whatever the skew of the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import priced
from starmart.operators.reports import with_store

# HyperLogLog++ relative standard deviation: 1% keeps every region's estimate
# within a few percent of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_region(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customers of priced orders per store region."""
    lines = with_store(priced(orders).select("store_id", "customer_id"), stores, "region")
    return lines.groupBy("region").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast(T.DoubleType())
        .alias("approx_customers"))


EXACT_DISTINCT_CUSTOMERS_BY_REGION_SQL = """
SELECT s.region, COUNT(DISTINCT o.customer_id) AS customers
FROM fact_orders o LEFT JOIN dim_stores s ON o.store_id = s.store_id
WHERE o.total_amount IS NOT NULL
GROUP BY s.region
"""


def approx_order_value_quantiles(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of priced line totals per store region."""
    lines = with_store(priced(orders).select("store_id", "total_amount"), stores, "region")
    quantiles = lines.groupBy("region").agg(
        F.percentile_approx("total_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    money = T.DecimalType(10, 2)
    return quantiles.select("region", F.col("q")[0].cast(money).alias("p50"),
                            F.col("q")[1].cast(money).alias("p90"))


def approx_top_products(orders: DataFrame, limit: int = 100,
                        share_floor: float = 0.0075) -> DataFrame:
    """Best-selling products by units over priced orders.

    Units are summed per product with map-side combining; the total is a scalar
    subquery.  Products above ``share_floor`` of all units are kept, at most
    ``limit`` of them by units, so every product above 1% is present and none
    below 0.5%; the unit figures are exact."""
    lines = priced(orders).select("product_id", "quantity")
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = lines.agg(F.sum("quantity")).scalar()
    heavy = units.where(F.col("units") >= total * F.lit(share_floor))
    top = heavy.orderBy(F.col("units").desc(), F.col("product_id").asc_nulls_first()).limit(limit)
    return top.select("product_id", F.col("units").cast(T.DoubleType()).alias("approx_units"))


EXACT_UNITS_BY_PRODUCT_SQL = """
SELECT product_id, SUM(quantity) AS units,
       SUM(SUM(quantity)) OVER () AS total_units
FROM fact_orders WHERE total_amount IS NOT NULL
GROUP BY product_id
"""
