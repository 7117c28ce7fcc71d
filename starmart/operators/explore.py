"""Lookups, counts, previews and top-k views for quick questions about the star."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import ascending_nulls_first, top_k


def calendar_lookup(dates: DataFrame, day: dt.date | str) -> DataFrame:
    """The calendar row of one day; no row when the day is not in the calendar."""
    return dates.where(F.col("date_id") == F.lit(day).cast("date"))


def calendar_lookup_sql(day: str) -> str:
    return f"SELECT * FROM dim_dates WHERE date_id = DATE '{day}'"


def latest_calendar_day(dates: DataFrame) -> DataFrame:
    """The whole calendar row with the greatest date."""
    return dates.orderBy(F.col("date_id").desc_nulls_last()).limit(1)


LATEST_CALENDAR_DAY_SQL = "SELECT * FROM dim_dates ORDER BY date_id DESC LIMIT 1"


def accounts_missing_email(health: DataFrame) -> DataFrame:
    """Account-health rows whose email is NULL, keeping their revenue figures."""
    return health.where(F.col("missing_email_flag") == 1)


def inactive_accounts_with_revenue(health: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` Inactive account-health rows with positive revenue and the
    smallest customer ids (ties by the other key columns, NULLs first)."""
    keys = [*S.CUSTOMER_GROUP, "missing_email_flag"]
    chosen = health.where((F.col("account_status") == "Inactive") & (F.col("lifetime_revenue") > 0))
    return chosen.orderBy(*ascending_nulls_first(keys)).limit(n)


def count_where(orders: DataFrame, product_id: int) -> DataFrame:
    """In one pass: order rows carrying ``product_id`` and order rows with a NULL total."""
    return orders.agg(
        F.count_if(F.col("product_id") == F.lit(product_id)).alias("orders_with_product"),
        F.count_if(F.col("total_amount").isNull()).alias("orders_with_null_total"),
    )


def count_where_sql(product_id: int) -> str:
    return (f"SELECT COUNT(*) FILTER (WHERE product_id = {int(product_id)}) AS orders_with_product, "
            "COUNT(*) FILTER (WHERE total_amount IS NULL) AS orders_with_null_total FROM fact_orders")


def unreplenished_stock_count(inventory: DataFrame, threshold: int = 15) -> DataFrame:
    """Stock counts below ``threshold`` with nothing on order, over all snapshots."""
    return inventory.agg(F.count_if(
        (F.col("quantity_on_hand") < threshold) & (F.col("quantity_on_order") == 0)
    ).alias("stock_count"))


def unreplenished_stock_count_sql(threshold: int) -> str:
    return ("SELECT COUNT(*) AS stock_count FROM fact_inventory "
            f"WHERE quantity_on_hand < {int(threshold)} AND quantity_on_order = 0")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, view or summary, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def snapshot_count(inventory: DataFrame) -> DataFrame:
    """Number of distinct non-NULL stock-count dates, off-schedule ones included."""
    return inventory.agg(F.countDistinct("snapshot_date").alias("snapshot_count"))


SNAPSHOT_COUNT_SQL = "SELECT COUNT(DISTINCT snapshot_date) AS snapshot_count FROM fact_inventory"


def stores_per_channel(stores: DataFrame) -> DataFrame:
    """Store rows per channel value as stored, NULL its own group."""
    return stores.groupBy("channel").agg(F.count(F.lit(1)).alias("store_count"))


STORES_PER_CHANNEL_SQL = "SELECT channel, COUNT(*) AS store_count FROM dim_stores GROUP BY channel"


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, ties by the other columns in
    table order, ascending with NULLs first."""
    order = [key] + [c for c in df.columns if c != key]
    return df.orderBy(*ascending_nulls_first(order)).limit(n)


def preview_sql(table: str, columns: list[str], key: str, n: int) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in [key] + [c for c in columns if c != key])
    return f"SELECT * FROM {table} ORDER BY {order} LIMIT {int(n)}"


def top_sales_by_region(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue groups of a region report or stored summary."""
    return top_k(report, "total_revenue", k, S.REGION_GROUP)


def top_sales_by_category(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue groups of the category report."""
    return top_k(report, "total_revenue", k, S.CATEGORY_GROUP)


def top_shortfalls(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` low-stock alerts with the largest shortfall, ties by the other
    columns in output order."""
    return top_k(alerts, "shortfall", k, [c for c in alerts.columns if c != "shortfall"])


def top_k_sql(inner_sql: str, by: str, tie_breakers: list[str], k: int) -> str:
    order = ", ".join([f"{by} DESC NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in tie_breakers])
    return f"SELECT * FROM ({inner_sql}) AS report ORDER BY {order} LIMIT {int(k)}"

