"""Stored tables that follow deliveries: customer history and incremental order loads.

Both are kept in parts, so a delivery reads and rewrites only those it touches: closed
customer versions lie by the day they ended, orders by ranges of their ids, which rise with
the order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions.stored import store
from starmart.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"
CUSTOMER_HISTORY_SCHEMA = T.StructType([*S.DIM_CUSTOMERS.fields, T.StructField("valid_from", T.DateType()),
                                        T.StructField("valid_to", T.DateType())])
CURRENT = "current"
ORDERS, ORDER_CONFLICTS = "orders_by_id", "order_conflicts"
ORDERS_PER_PART = 1_000_000


def update_customer_history(warehouse: Warehouse, delivery: DataFrame, delivered_on: dt.date | str) -> DataFrame:
    """Bring the stored history up to a full delivery of the customers, one row per id, and
    return all versions.

    A customer that is new or differs in any column gets a version from ``delivered_on``;
    the version it replaces ends the day before, as does that of a customer no longer
    delivered. A version replaced on the day it began was never in force and goes.
    Deliveries come in the order of their dates; repeating the last one changes nothing."""
    columns = S.DIM_CUSTOMERS.fieldNames()
    day = F.lit(delivered_on).cast("date")
    part = F.coalesce(F.col("valid_to").cast("string"), F.lit(CURRENT))
    ending = warehouse.spark.range(1).select(F.date_sub(day, 1).cast("string")).first()[0]
    touched = [CURRENT, ending]
    history = warehouse.read_parts(CUSTOMER_HISTORY, CUSTOMER_HISTORY_SCHEMA, part, touched)
    current = history.where("valid_to is null").select("customer_id", F.struct(*columns).alias("old"), "valid_from")
    new = delivery.select("customer_id", F.struct(*columns).alias("new"))

    def version(record: str, start, end):
        return F.struct(*[F.col(f"{record}.{c}") for c in columns], start.alias("valid_from"), end.cast("date").alias("valid_to"))

    same = F.col("old").eqNullSafe(F.col("new"))
    kept = F.when(same, version("old", F.col("valid_from"), F.lit(None))) \
        .when(F.col("old").isNotNull() & (F.col("valid_from") < day), version("old", F.col("valid_from"), F.date_sub(day, 1)))
    begun = F.when(F.col("new").isNotNull() & ~same, version("new", day, F.lit(None)))
    versions = current.join(new, "customer_id", "full").select(
        F.explode(F.array_compact(F.array(kept, begun))).alias("v")).select("v.*")
    versions = history.where("valid_to is not null").unionByName(versions)
    warehouse.commit([warehouse.stage_parts(CUSTOMER_HISTORY, versions, part, touched)])
    return warehouse.read(CUSTOMER_HISTORY)


def order_range(width: int) -> Column:
    """The range of order ids that a row lies in, as text."""
    return F.floor(F.col("order_id") / width).cast("string")


def upsert_orders(warehouse: Warehouse, delivery: DataFrame, orders_per_part: int = ORDERS_PER_PART) -> DataFrame:
    """Apply a delivery of new and corrected orders to the stored ones by order id, and
    return the stored orders.

    Equal rows count as one. An id delivered with one row is added or replaces the stored
    row. One delivered with differing rows is a conflict: its rows go to the table
    ``order_conflicts`` and the stored row stays. Both tables change together; repeating a
    delivery changes neither."""
    columns = S.FACT_ORDERS.fieldNames()
    row = F.struct(*columns)
    # Two extreme rows per id tell whether all are equal, and combine within tasks.
    ids = delivery.groupBy("order_id").agg(F.min(row).alias("least"), F.max(row).alias("most"))
    agreed = F.col("least").eqNullSafe(F.col("most"))
    # Stored, as several jobs read them and would each compare the whole delivery again.
    ids = store(ids.select("least.*", agreed.alias("agreed")), "delivered-orders")
    fresh = ids.where("agreed").select(columns)
    part = order_range(orders_per_part)
    touched = [r[0] for r in fresh.select(part).distinct().collect()]
    disputed_ids = store(ids.where("not agreed").select("order_id"), "disputed-orders")
    disputed = delivery.join(disputed_ids, "order_id", "left_semi").select(columns)
    stored = warehouse.read_parts(ORDERS, S.FACT_ORDERS, part, touched)
    kept = stored.join(fresh.select("order_id"), "order_id", "left_anti").select(columns)
    conflicts = warehouse.read_or_empty(ORDER_CONFLICTS, S.FACT_ORDERS).unionByName(disputed).distinct()
    warehouse.commit([warehouse.stage_parts(ORDERS, kept.unionByName(fresh), part, touched), warehouse.stage(ORDER_CONFLICTS, conflicts)])
    return warehouse.read(ORDERS)
