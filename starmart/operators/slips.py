"""Orders probably keyed twice with one slip, which an exact duplicate check misses."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import key_text

COMPARED = ("order_date", "store_id", "quantity", "total_amount")
# What the keys leave out; the one without the quantity has no total either.
FILED = ("order_date", "store_id", "quantity")
DAYS_APART = 3


def miskeyed_orders(orders: DataFrame) -> DataFrame:
    """Pairs of orders of one product and customer, dated at most three days apart, that
    differ in exactly one of date, store, quantity and total; with the column's name and both
    values as text. A total is not compared where the quantity differs, as it follows from it.

    Most customers order a product once; only the other orders are looked at further. Each is
    filed under keys that leave out the date, the store, or quantity and total, so only orders
    that agree on the others ever meet. The key that leaves out the date has a stretch of days
    instead, and each order is filed under its own stretch and the next. A best seller's or a
    counter account's orders thus fall apart by day, store and amount."""
    complete = orders.select("order_id", "product_id", "customer_id", *COMPARED) \
        .dropna(subset=["order_id", "product_id", "customer_id", "order_date"])
    repeated = complete.groupBy("product_id", "customer_id").count().where("count > 1").drop("count")
    rows = complete.join(repeated, ["product_id", "customer_id"], "left_semi").distinct()
    stretch = F.floor(F.unix_date("order_date") / (DAYS_APART + 1))

    def filed(column: str, later: bool = False) -> Column:
        others = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in COMPARED
                  if c != column and (column, c) != ("quantity", "total_amount")]
        if column == "order_date":
            others.append((stretch + int(later)).cast("string"))
        return F.struct(F.lit(column).alias("column"), F.lit(later).alias("later"),
                        F.xxhash64("product_id", "customer_id", F.lit(column), *others).alias("key"))

    entries = rows.withColumn("entry", F.explode(F.array(*map(filed, FILED), filed("order_date", True)))) \
        .select(*rows.columns, "entry.*")
    a, b = entries.alias("a"), entries.where("not later").alias("b")

    def same(column: str) -> Column:
        return F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))

    def only(column: str) -> Column:
        """Whether just this column differs; dates are taken in order, all others by order id."""
        equal = [same(c) for c in COMPARED if c != column and (column, c) != ("quantity", "total_amount")]
        taken = F.datediff("b.order_date", "a.order_date").between(1, DAYS_APART) if column == "order_date" \
            else ~same(column) & (F.col("a.order_id") < F.col("b.order_id"))
        return (F.col("a.column") == ("quantity" if column == "total_amount" else column)) & taken & reduce(and_, equal)

    # The keys are hashes, so the columns themselves decide.
    matches = a.join(b, ["key", "column"]).where(
        same("product_id") & same("customer_id") & (F.col("a.order_id") != F.col("b.order_id"))
        & reduce(lambda x, y: x | y, map(only, COMPARED))) \
        .withColumn("column", F.when((F.col("column") == "quantity") & same("quantity"), "total_amount").otherwise(F.col("column")))

    def value(side: str) -> Column:
        return F.coalesce(*(F.when(F.col("column") == c, key_text(F.col(f"{side}.{c}"))) for c in COMPARED))

    swapped = F.col("a.order_id") > F.col("b.order_id")
    return matches.select(
        F.least("a.order_id", "b.order_id").alias("first_order_id"), F.greatest("a.order_id", "b.order_id").alias("second_order_id"),
        F.col("column").alias("differing_column"), F.when(swapped, value("b")).otherwise(value("a")).alias("first_value"),
        F.when(swapped, value("a")).otherwise(value("b")).alias("second_value")).distinct()


MISKEYED_ORDERS_SQL = """
WITH pairs AS (
    SELECT a.order_id AS first_order_id, b.order_id AS second_order_id, a, b,
           a.order_date <> b.order_date AS d, a.store_id IS DISTINCT FROM b.store_id AS s,
           a.quantity IS DISTINCT FROM b.quantity AS q, a.total_amount IS DISTINCT FROM b.total_amount AS t
    FROM fact_orders a JOIN fact_orders b ON a.product_id = b.product_id AND a.customer_id = b.customer_id
     AND a.order_id < b.order_id AND abs(a.order_date - b.order_date) <= 3
), named AS (
    SELECT *, CASE WHEN d AND NOT s AND NOT q AND NOT t THEN 'order_date' WHEN s AND NOT d AND NOT q AND NOT t THEN 'store_id'
                   WHEN q AND NOT d AND NOT s THEN 'quantity' WHEN t AND NOT d AND NOT s AND NOT q THEN 'total_amount' END AS col
    FROM pairs
)
SELECT DISTINCT first_order_id, second_order_id, col AS differing_column,
       CASE col WHEN 'order_date' THEN a.order_date::VARCHAR WHEN 'store_id' THEN a.store_id::VARCHAR
                WHEN 'quantity' THEN a.quantity::VARCHAR ELSE a.total_amount::VARCHAR END AS first_value,
       CASE col WHEN 'order_date' THEN b.order_date::VARCHAR WHEN 'store_id' THEN b.store_id::VARCHAR
                WHEN 'quantity' THEN b.quantity::VARCHAR ELSE b.total_amount::VARCHAR END AS second_value
FROM named WHERE col IS NOT NULL
"""
