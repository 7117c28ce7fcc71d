"""Planning from stock and sales: a review of every product, demand forecasts, and
transfers between stores that come before any new order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import priced
from starmart.operators.inventory import current_stock_position
from starmart.operators.reports import REVENUE

# Shares of revenue, in percent, below which a product is in class A or B.
CLASS_A, CLASS_B = 80, 95
# Revenue steps per power of ten within which products are ranked together.
STEPS = 256


def revenue_classes(revenue: DataFrame) -> DataFrame:
    """(product_id, revenue_class) of the products with revenue above 0 in ``revenue``
    (product_id, revenue), best sellers first, ties by product id.

    Products are ranked within narrow steps of revenue; what lies above a step comes from
    one sum per step. So no task ever ranks the whole catalogue."""
    selling = revenue.where("revenue > 0").withColumn("step", F.floor(F.log10("revenue") * STEPS))
    steps = selling.groupBy("step").agg(F.sum("revenue").alias("step_revenue"))
    # One row per step: a bounded series, so a single ordered window is fine.
    downwards = Window.orderBy(F.desc("step"))
    steps = steps.select("step", F.sum("step_revenue").over(Window.partitionBy()).alias("total"), F.coalesce(
        F.sum("step_revenue").over(downwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    better = Window.partitionBy("step").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    before = (F.col("above") + F.coalesce(F.sum("revenue").over(better), F.lit(0))) * 100
    return selling.join(steps, "step").select(
        "product_id", F.when(before < F.col("total") * CLASS_A, "A").when(before < F.col("total") * CLASS_B, "B")
        .otherwise("C").alias("revenue_class"))


def product_stock_review(products: DataFrame, orders: DataFrame, inventory: DataFrame,
                         as_of: dt.date | str, days: int = 90) -> DataFrame:
    """Each product's revenue and units sold in the ``days`` days up to ``as_of``, its units
    on hand in all stores, how many days those last at that pace (NULL without sales), and
    its revenue class: A for the best sellers with 80 % of revenue, B up to 95 %, else C."""
    end = F.lit(as_of).cast("date")
    sold = (priced(orders).where(F.col("order_date").between(F.date_sub(end, days - 1), end))
            .groupBy("product_id").agg(F.sum("total_amount").cast(REVENUE).alias("revenue"),
                                       F.sum("quantity").alias("units_sold"))
            .join(products.select("product_id").distinct(), "product_id"))
    on_hand = current_stock_position(inventory).groupBy("product_id").agg(F.sum("quantity_on_hand").alias("units_on_hand"))
    review = (products.select("product_id", "product_name").join(sold, "product_id", "left")
              .join(on_hand, "product_id", "left").join(revenue_classes(sold), "product_id", "left"))
    held, units = (F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()) for c in ("units_on_hand", "units_sold"))
    return review.select(
        "product_id", "product_name", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        units.alias("units_sold"), held.alias("units_on_hand"),
        F.when(units > 0, held.cast("double") * days / units).alias("days_of_cover"),
        F.coalesce("revenue_class", F.lit("C")).alias("revenue_class"))


PRODUCT_STOCK_REVIEW_SQL = """
WITH sold AS (
    SELECT product_id, SUM(total_amount) AS revenue, SUM(quantity) AS units
    FROM fact_orders
    WHERE total_amount IS NOT NULL AND order_date > DATE '{as_of}' - {days} AND order_date <= DATE '{as_of}'
    GROUP BY product_id
), latest AS (
    SELECT product_id, quantity_on_hand FROM fact_inventory
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                               ORDER BY snapshot_date DESC NULLS LAST, inventory_id DESC) = 1
), held AS (
    SELECT product_id, SUM(quantity_on_hand) AS units FROM latest GROUP BY product_id
), ranked AS (
    SELECT s.product_id, SUM(revenue) OVER () AS total,
           SUM(revenue) OVER (ORDER BY revenue DESC, s.product_id ROWS UNBOUNDED PRECEDING) - revenue AS before
    FROM sold s SEMI JOIN dim_products p ON s.product_id = p.product_id
    WHERE revenue > 0
)
SELECT p.product_id, p.product_name, CAST(COALESCE(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold, CAST(COALESCE(h.units, 0) AS BIGINT) AS units_on_hand,
       CASE WHEN s.units > 0 THEN CAST(COALESCE(h.units, 0) AS DOUBLE) * {days} / s.units END AS days_of_cover,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM dim_products p
LEFT JOIN sold s ON p.product_id = s.product_id
LEFT JOIN held h ON p.product_id = h.product_id
LEFT JOIN ranked r ON p.product_id = r.product_id
"""


def product_stock_review_sql(as_of: str, days: int) -> str:
    return PRODUCT_STOCK_REVIEW_SQL.format(as_of=as_of, days=days)


def forecast_demand(orders: DataFrame, products: DataFrame, cutoff: dt.date | str, weeks: int = 4,
                    recent_weeks: int = 8, long_weeks: int = 26) -> DataFrame:
    """Expected units per product in each of the ``weeks`` weeks from ``cutoff``, at least 0.

    A product's mean over ``long_weeks`` is steadier than a recent one but lags behind the
    trend. So it is scaled by how all products together moved from the long to the recent
    period. Only priced orders dated before ``cutoff`` are used."""
    start = F.lit(cutoff).cast("date")
    past = priced(orders).where((F.col("order_date") < start) & (F.col("order_date") >= F.date_sub(start, 7 * long_weeks)))
    recent = F.when(F.col("order_date") >= F.date_sub(start, 7 * recent_weeks), F.col("quantity"))
    demand = past.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum(recent).alias("recent"))
    whole = demand.agg((F.sum("recent") / recent_weeks).alias("now"), (F.sum("units") / long_weeks).alias("usual"))
    trend = whole.select(F.when((F.col("usual") > 0) & (F.col("now") > 0), F.col("now") / F.col("usual")).otherwise(1.0)).scalar()
    week = F.explode(F.array(*[F.date_add(start, 7 * i) for i in range(weeks)]))
    expected = F.greatest(F.coalesce("units", F.lit(0)) / long_weeks * trend, F.lit(0.0))
    return (products.select("product_id").join(demand, "product_id", "left")
            .select("product_id", week.alias("week_start"), expected.alias("forecast_units")))


def plan_stock_transfers(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Who sends how many units of a product to whom, within a region, so that low stock
    with nothing on order is covered from stock above the reorder level elsewhere.

    Surpluses and needs of a product and region are each laid end to end along one line,
    by store id. Every stretch between two ends has one giver and one receiver: that is a
    transfer. So there are fewer transfers than stores taking part."""
    levels = products.select("product_id", "reorder_level")
    regions = stores.where("region is not null").select("store_id", F.lower(F.trim("region")).alias("area"))
    above = F.col("quantity_on_hand").cast("long") - F.col("reorder_level")
    balance = current_stock_position(inventory).join(levels, "product_id").join(regions, "store_id").select(
        "product_id", "area", "store_id", (above > 0).alias("gives"), F.abs(above).alias("units"), "quantity_on_order")
    balance = balance.where("units > 0 and (gives or quantity_on_order = 0)")
    group = ["product_id", "area"]  # at most one row per store
    side = Window.partitionBy(*group, "gives").orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0)
    line = Window.partitionBy(*group).orderBy("end", "gives", "store_id")
    onwards = line.rowsBetween(0, Window.unboundedFollowing)
    stretches = balance.withColumn("end", F.sum("units").over(side)).select(
        "product_id", F.first(F.when(F.col("gives"), F.col("store_id")), ignorenulls=True).over(onwards).alias("from_store_id"),
        F.first(F.when(~F.col("gives"), F.col("store_id")), ignorenulls=True).over(onwards).alias("to_store_id"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).alias("quantity"))
    return stretches.where("quantity > 0 and from_store_id is not null and to_store_id is not null")
