"""Stock reports over the weekly inventory counts: current position, reorder
candidates, stock-outs and low-stock totals for the inventory dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import latest_by_date_and_id
from starmart.operators.reports import low_stock_alerts, with_store


def current_stock_position(inventory: DataFrame) -> DataFrame:
    """The latest count of every store and product pair (NULLs as their own
    values): the latest snapshot date wins, a NULL date losing to any date, then
    the largest inventory id.  All six columns of the chosen row."""
    return latest_by_date_and_id(inventory, ["store_id", "product_id"], "snapshot_date", "inventory_id")


CURRENT_STOCK_POSITION_SQL = """
SELECT inventory_id, snapshot_date, store_id, product_id, quantity_on_hand, quantity_on_order
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id
                                 ORDER BY snapshot_date DESC NULLS LAST, inventory_id DESC) AS rn
    FROM fact_inventory
) AS ranked
WHERE rn = 1
"""


def reorder_candidates(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Store and product pairs whose latest count is below the product's reorder
    level with nothing on order, and how many units would restore the level."""
    current = current_stock_position(inventory)
    levels = (products.where(F.col("reorder_level").isNotNull())
              .select("product_id", "product_name", "reorder_level"))
    short = (current.join(levels, "product_id", "inner")
             .where((F.col("quantity_on_hand") < F.col("reorder_level"))
                    & (F.col("quantity_on_order") == 0)))
    short = with_store(short, stores, "store_name")
    return short.select(
        "store_id", "store_name", "product_id", "product_name", "snapshot_date",
        "quantity_on_hand", "reorder_level",
        (F.col("reorder_level") - F.col("quantity_on_hand")).cast(T.IntegerType())
        .alias("suggested_quantity"),
    )


REORDER_CANDIDATES_SQL = f"""
SELECT c.store_id, s.store_name, c.product_id, p.product_name, c.snapshot_date,
       c.quantity_on_hand, p.reorder_level,
       CAST(p.reorder_level - c.quantity_on_hand AS INTEGER) AS suggested_quantity
FROM ({CURRENT_STOCK_POSITION_SQL}) AS c
JOIN dim_products p ON c.product_id = p.product_id
LEFT JOIN dim_stores s ON c.store_id = s.store_id
WHERE p.reorder_level IS NOT NULL AND c.quantity_on_hand < p.reorder_level
  AND c.quantity_on_order = 0
"""


def stockout_rate_by_region(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Share of stock counts with nothing (or less) on hand, per store region
    and snapshot date; NULL when no count in the group has a quantity."""
    counts = with_store(inventory.select("snapshot_date", "store_id", "quantity_on_hand"),
                        stores, "region")
    grouped = counts.groupBy("region", "snapshot_date").agg(
        F.count("quantity_on_hand").alias("counts"),
        F.count_if(F.col("quantity_on_hand") <= 0).alias("stockouts"),
    )
    return grouped.select(
        "region", "snapshot_date", "counts", "stockouts",
        F.when(F.col("counts") > 0, F.col("stockouts").cast(T.DoubleType()) / F.col("counts"))
        .alias("stockout_rate"),
    )


STOCKOUT_RATE_BY_REGION_SQL = """
SELECT s.region, i.snapshot_date,
       COUNT(i.quantity_on_hand) AS counts,
       COUNT(*) FILTER (WHERE i.quantity_on_hand <= 0) AS stockouts,
       CASE WHEN COUNT(i.quantity_on_hand) > 0
            THEN CAST(COUNT(*) FILTER (WHERE i.quantity_on_hand <= 0) AS DOUBLE)
                 / COUNT(i.quantity_on_hand) END AS stockout_rate
FROM fact_inventory i LEFT JOIN dim_stores s ON i.store_id = s.store_id
GROUP BY s.region, i.snapshot_date
"""


def low_stock_by_region_date(inventory: DataFrame, products: DataFrame,
                             stores: DataFrame) -> DataFrame:
    """Low-stock alert count and total shortfall per store region and snapshot date."""
    alerts = low_stock_alerts(inventory, products, stores, ordered=False)
    return alerts.groupBy("region", "snapshot_date").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("shortfall").cast(T.LongType()).alias("total_shortfall"),
    )
