"""Successive stock counts of a store and product: what came or went unexplained between
them, and how long stock stayed low.

A usable count names its store, product, date and quantity; of several on one date the one
with the largest id holds. So a store and product have at most one count and one daily sales
total per day, and the ordered windows below stay small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import priced

PAIR = ["store_id", "product_id"]


def usable_counts(inventory: DataFrame) -> DataFrame:
    """(store_id, product_id, snapshot_date, quantity_on_hand), one row per date."""
    keys = [*PAIR, "snapshot_date"]
    return (inventory.dropna(subset=[*keys, "quantity_on_hand"]).groupBy(*keys)
            .agg(F.max_by("quantity_on_hand", "inventory_id").alias("quantity_on_hand")))


USABLE_COUNTS_SQL = """
SELECT store_id, product_id, snapshot_date, quantity_on_hand FROM fact_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL AND quantity_on_hand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, snapshot_date ORDER BY inventory_id DESC) = 1
"""


def reconcile_stock(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Every usable count beside the one before it: both quantities, the units sold in
    between, and ``unexplained_units`` (above 0 for goods received, below 0 for losses).

    Sales are summed per day first. Counts and daily sales then run through one window with
    a running total, whose difference between two counts is what was sold; no count is
    joined with a range of orders."""
    sales = (priced(orders).dropna(subset=[*PAIR, "order_date"]).groupBy(*PAIR, F.col("order_date").alias("day"))
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold")))
    counts = usable_counts(inventory).withColumnRenamed("snapshot_date", "day")
    events = sales.withColumn("quantity_on_hand", F.lit(None).cast("int")) \
        .unionByName(counts.withColumn("sold", F.lit(0).cast("bigint")))
    # A day's sales come before its count.
    until = Window.partitionBy(*PAIR).orderBy("day", F.col("quantity_on_hand").isNotNull())
    counted = events.withColumn("sold", F.sum("sold").over(until.rowsBetween(Window.unboundedPreceding, 0))) \
        .where("quantity_on_hand is not null")
    before = Window.partitionBy(*PAIR).orderBy("day")
    pairs = counted.select(*PAIR, F.lag("day").over(before).alias("from_date"), F.col("day").alias("to_date"),
                           F.lag("quantity_on_hand").over(before).alias("opening_quantity"),
                           (F.col("sold") - F.lag("sold").over(before)).alias("units_sold"),
                           F.col("quantity_on_hand").alias("counted_quantity"))
    return pairs.where("from_date is not null").withColumn(
        "unexplained_units", F.col("counted_quantity") - F.col("opening_quantity") + F.col("units_sold"))


RECONCILE_STOCK_SQL = f"""
WITH counts AS (
    SELECT *, lag(snapshot_date) OVER w AS from_date, lag(quantity_on_hand) OVER w AS opening
    FROM ({USABLE_COUNTS_SQL}) AS u
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
)
SELECT c.store_id, c.product_id, c.from_date, c.snapshot_date AS to_date, c.opening AS opening_quantity,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units_sold, c.quantity_on_hand AS counted_quantity,
       CAST(c.quantity_on_hand - c.opening + coalesce(sum(o.quantity), 0) AS BIGINT) AS unexplained_units
FROM counts c
LEFT JOIN fact_orders o ON o.store_id = c.store_id AND o.product_id = c.product_id AND o.total_amount IS NOT NULL
                       AND o.order_date > c.from_date AND o.order_date <= c.snapshot_date
WHERE c.from_date IS NOT NULL
GROUP BY c.store_id, c.product_id, c.from_date, c.snapshot_date, c.opening, c.quantity_on_hand
"""


def low_stock_spells(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Unbroken runs of usable counts below the product's reorder level: first and last low
    date, the date of the next count (NULL while the spell lasts), number of counts and
    lowest stock. Weeks without a count do not end a spell; a product without a level is
    never low."""
    levels = products.groupBy("product_id").agg(F.max("reorder_level").alias("reorder_level"))
    low = F.coalesce(F.col("quantity_on_hand") < F.col("reorder_level"), F.lit(False))
    in_order = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    counts = usable_counts(inventory).join(levels, "product_id", "left").withColumn("low", low)
    # Low counts belong together if as many other counts lie before them.
    spells = counts.select(*PAIR, "snapshot_date", "quantity_on_hand", "low", F.lead("snapshot_date").over(in_order).alias("next_date"),
                           F.count(F.when(~F.col("low"), 1)).over(in_order).alias("spell")).where("low")
    return spells.groupBy(*PAIR, "spell").agg(
        F.min("snapshot_date").alias("start_date"), F.max("snapshot_date").alias("last_low_date"),
        F.max_by("next_date", "snapshot_date").alias("end_date"), F.count("*").alias("low_counts"),
        F.min("quantity_on_hand").alias("lowest_on_hand")).drop("spell")


LOW_STOCK_SPELLS_SQL = f"""
WITH counts AS (
    SELECT u.*, coalesce(u.quantity_on_hand < p.reorder_level, false) AS low
    FROM ({USABLE_COUNTS_SQL}) AS u LEFT JOIN dim_products p ON u.product_id = p.product_id
), numbered AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY store_id, product_id, low ORDER BY snapshot_date) AS island,
           lead(snapshot_date) OVER w AS next_date, coalesce(NOT lead(low) OVER w, true) AS last_low
    FROM counts WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
)
SELECT store_id, product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS last_low_date,
       max(CASE WHEN last_low THEN next_date END) AS end_date, count(*) AS low_counts, min(quantity_on_hand) AS lowest_on_hand
FROM numbered WHERE low GROUP BY store_id, product_id, island
"""
