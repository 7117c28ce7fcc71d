"""Publishing for the dashboard: the stored sales summary (full and incremental
refresh), materialised report tables, SQL views, the quality audit with its
history, and the nightly chain that runs them in order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.operators import inventory, quality, reports
from starmart.plans.concurrency import run_concurrently
from starmart.plans.loading import create_star_schema, load_star_quarantine
from starmart.plans.views import VIEWS
from starmart.sources import Star
from starmart.sources.warehouse import Warehouse

SUMMARY = "sales_summary"
HISTORY = "quality_history"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("order_count", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(20, 2)),
    T.StructField("units_sold", T.LongType()),
    T.StructField("average_order_value", T.DecimalType(24, 6)),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("issue_count", T.LongType()),
])


def report_builders(star: Star, per_customer: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The four reports and five diagnostics, by the name they are published under.
    ``per_customer`` is an already computed ``orders_per_customer`` to share."""
    return {
        "sales_by_region": lambda: reports.sales_by_region(
            star.fact_orders, star.dim_stores, star.dim_dates),
        "sales_by_category": lambda: reports.sales_by_category(
            star.fact_orders, star.dim_products, star.dim_stores),
        "low_stock_alerts": lambda: reports.low_stock_alerts(
            star.fact_inventory, star.dim_products, star.dim_stores, ordered=False),
        "customer_account_health": lambda: reports.customer_account_health(
            star.dim_customers, star.fact_orders, per_customer),
        **diagnostic_builders(star, per_customer),
    }


def diagnostic_builders(star: Star, per_customer: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    return {
        "orphaned_products": lambda: quality.orphaned_products(star.fact_orders, star.dim_products),
        "duplicate_orders": lambda: quality.duplicate_orders(star.fact_orders),
        "missing_emails": lambda: quality.missing_emails(star.dim_customers),
        "null_totals": lambda: quality.null_totals(star.fact_orders),
        "inactive_with_sales": lambda: quality.inactive_with_sales(
            star.dim_customers, star.fact_orders, per_customer),
    }


def refresh_sales_summary(warehouse: Warehouse, star: Star, start: dt.date | str | None,
                          end: dt.date | str | None, run_id: str | None = None) -> DataFrame:
    """Replace the stored ``sales_summary`` with ``sales_by_region`` over priced
    orders dated from ``start`` to ``end`` inclusive; return it read back.
    Groups outside the range vanish; a NULL or reversed range stores no rows."""
    summary = reports.sales_summary(star.fact_orders, star.dim_stores, star.dim_dates, start, end)
    return warehouse.write(SUMMARY, summary, run_id)


def merged_summary(stored: DataFrame, star: Star, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """``stored`` with the (year, month name) groups recomputed that the calendar days
    from ``start`` to ``end`` touch; a reversed or NULL range touches nothing.

    Orders dated outside the calendar form groups without a year; a stored one stays
    unless the range has orders for it."""
    touched = (star.dim_dates.where(F.col("date_id").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
               .select("year", "month_name").distinct())
    kept = stored.join(touched, ["year", "month_name"], "left_anti").select(SUMMARY_SCHEMA.fieldNames())
    fresh = reports.sales_summary(star.fact_orders, star.dim_stores, star.dim_dates, start, end)
    # A group that is both stored and fresh takes the fresh figures.
    both = kept.withColumn("fresh", F.lit(0)).unionByName(fresh.withColumn("fresh", F.lit(1)))
    figures = [c for c in SUMMARY_SCHEMA.fieldNames() if c not in S.REGION_GROUP]
    merged = both.groupBy(*S.REGION_GROUP).agg(F.max(F.struct("fresh", *figures)).alias("latest"))
    return merged.select(*[f"latest.{c}" for c in figures], *S.REGION_GROUP)


def merge_sales_summary(warehouse: Warehouse, star: Star, start: dt.date | str | None,
                        end: dt.date | str | None) -> DataFrame:
    """Incremental refresh of the stored summary by one date range (``merged_summary``).
    Merging the same range twice gives the same table."""
    stored = warehouse.read_or_empty(SUMMARY, SUMMARY_SCHEMA)
    return warehouse.write(SUMMARY, merged_summary(stored, star, start, end))


def _store(warehouse: Warehouse, name: str, build: Callable[[], DataFrame],
           run_id: str | None) -> Callable[[], DataFrame]:
    if run_id:
        return lambda: warehouse.write_once(name, run_id, build)
    return lambda: warehouse.write(name, build())


def publish_report_tables(warehouse: Warehouse, star: Star, run_id: str | None = None) -> DataFrame:
    """Store the four reports and five diagnostics as tables of the same name,
    replacing earlier contents; count each table as read back.  The nine
    writes are independent and are submitted together."""
    # Account health and inactive customers both start from orders summed per
    # customer; store that once for both.
    per_customer = _store(warehouse, "orders_per_customer", lambda: reports.orders_per_customer(star.fact_orders),
                          run_id)()
    builders = report_builders(star, per_customer)
    run_concurrently({name: _store(warehouse, name, build, run_id) for name, build in builders.items()})
    counts = [(name, warehouse.row_count(name)) for name in builders]
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")


def register_views(warehouse: Warehouse) -> DataFrame:
    """Publish the nine reports and diagnostics as SQL views ``vw_<name>`` over the
    current star tables of the store, replacing earlier definitions.

    The views belong to the store's database, where every session of the catalog finds
    them, and read the tables as they are when queried.  This session also gets them
    under their bare names."""
    spark = warehouse.spark
    for name, query in VIEWS.items():
        view = f"{warehouse.database}.vw_{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query.format(db=warehouse.database)}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW vw_{name} AS SELECT * FROM {view}")
    return spark.createDataFrame([(f"vw_{name}",) for name in VIEWS], "view_name string")


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Tables and views of the analytics database, with their kind."""
    spark = warehouse.spark
    rows = [(t.name, "view" if t.tableType == "VIEW" else "table")
            for t in spark.catalog.listTables(warehouse.database) if not t.isTemporary]
    return spark.createDataFrame(rows, "name string, kind string")


def data_quality_audit(warehouse: Warehouse, star: Star, run_date: dt.date | str,
                       run_id: str | None = None) -> DataFrame:
    """Store the findings of the five checks as tables, then record their
    scorecard for ``run_date`` in the history, replacing that date's rows if
    the audit ran before.  Returns the history rows of ``run_date``."""
    spark = warehouse.spark
    builders = diagnostic_builders(star)
    run_concurrently({check: _store(warehouse, check, build, run_id) for check, build in builders.items()})
    counts = [(check, warehouse.row_count(check)) for check in builders]
    day = F.lit(run_date).cast("date")
    scorecard = spark.createDataFrame(counts, "check_name string, issue_count bigint").select(
        day.alias("run_date"), "check_name", "issue_count")

    def history() -> DataFrame:
        earlier = warehouse.read_or_empty(HISTORY, HISTORY_SCHEMA)
        kept = earlier.where(~F.col("run_date").eqNullSafe(day))
        return kept.unionByName(scorecard)

    stored = (warehouse.write_once(HISTORY, run_id, history) if run_id
              else warehouse.write(HISTORY, history()))
    return stored.where(F.col("run_date") == day)


REQUESTS = "reorder_requests"
REQUESTS_SCHEMA = ("request_date date, store_id bigint, store_name string, product_id bigint, product_name string, "
                   "suggested_quantity int, requested_quantity bigint, status string")


def reorder_requests(warehouse: Warehouse, star: Star, request_date: dt.date | str, pack_size: int) -> DataFrame:
    """Store one pending request per reorder candidate, in whole packs, and return
    those of ``request_date``.

    A rerun recomputes the pending requests of its date.  Requests that have been
    decided stay as they are and their store and product get no second one;
    requests of other dates are parts of their own and keep their files."""
    day, part, touched = F.lit(request_date).cast("date"), F.col("request_date").cast("string"), [str(request_date)]
    kept = warehouse.read_parts(REQUESTS, REQUESTS_SCHEMA, part, touched).where(~F.col("status").eqNullSafe("Pending"))
    decided = kept.select(
        F.col("store_id").alias("decided_store"), F.col("product_id").alias("decided_product"))
    packs = F.ceil(F.col("suggested_quantity") / pack_size)
    candidates = inventory.reorder_candidates(star.fact_inventory, star.dim_products, star.dim_stores).select(
        day.alias("request_date"), "store_id", "store_name", "product_id", "product_name", "suggested_quantity",
        (packs * pack_size).cast("bigint").alias("requested_quantity"), F.lit("Pending").alias("status"))
    fresh = candidates.join(decided, candidates["store_id"].eqNullSafe(F.col("decided_store"))
                            & (candidates["product_id"] == F.col("decided_product")), "left_anti")
    warehouse.commit([warehouse.stage_parts(REQUESTS, kept.unionByName(fresh), part, touched)])
    return warehouse.read_parts(REQUESTS, REQUESTS_SCHEMA, part, touched)


def nightly_refresh(warehouse: Warehouse, raw: Star, run_date: dt.date | str,
                    summary_start: dt.date | str, summary_end: dt.date | str,
                    run_id: str | None = None) -> DataFrame:
    """Quarantining load, full summary refresh, report tables and quality audit,
    in that order, all on the freshly loaded tables.  Every step commits under
    ``run_id`` (by default a new one, so every run loads the tables anew): if a
    step fails the later ones do not run, and running again with the same id skips
    finished steps.  One row per written table with its
    row count as read back."""
    run_id = run_id or f"nightly-{run_date}-{uuid.uuid4().hex}"
    create_star_schema(warehouse)
    load_star_quarantine(warehouse, raw, run_id)
    star = Star(**{name: warehouse.read(name) for name in S.TABLES})
    warehouse.write_once(SUMMARY, run_id, lambda: reports.sales_summary(
        star.fact_orders, star.dim_stores, star.dim_dates, summary_start, summary_end))
    publish_report_tables(warehouse, star, run_id)
    data_quality_audit(warehouse, star, run_date, run_id)
    written = [*S.TABLES, "quarantine", SUMMARY, *report_builders(star), HISTORY]
    return warehouse.spark.createDataFrame(
        [(name, warehouse.row_count(name)) for name in written],
        "table_name string, row_count bigint")
