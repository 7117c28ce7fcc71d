"""Runnable jobs: each reads the star from a folder of Parquet tables and returns
one report, check or derived table as a lazy DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame`` so a scheduler
can run any of them the same way; parameters take the defaults below.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart import __version__
from starmart import schema as S
from starmart.operators import (accounts, approx, audience, baskets, causes, constraints, discovery, explore, inventory, planning,
                                prepare, quality, reports, slips, stock_history)
from starmart.plans import cleaning, loading, publishing
from starmart.sources import read_star, read_table
from starmart.sources.star import table_path
from starmart.sources.warehouse import Warehouse

# Default parameters of the jobs.
CALENDAR_DAY = "2025-01-01"
SUSPECT_PRODUCT_ID = 999999
SUMMARY_START, SUMMARY_END = "2025-01-01", "2026-12-31"
FULL_CALENDAR_START, FULL_CALENDAR_END = "2023-01-01", "2025-12-31"
AS_OF, RECENT_DAYS = "2025-12-31", 90
UNREPLENISHED_THRESHOLD = 15
GRID_START = "2025-01-06"
FORECAST_FROM = "2025-12-01"


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.sales_by_region(star.fact_orders, star.dim_stores, star.dim_dates)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.sales_by_category(star.fact_orders, star.dim_products, star.dim_stores)


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.low_stock_alerts(star.fact_inventory, star.dim_products, star.dim_stores)


def customer_account_health(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.customer_account_health(star.dim_customers, star.fact_orders)


def sales_summary(spark: SparkSession, folder: str, start: str = SUMMARY_START,
                  end: str = SUMMARY_END) -> DataFrame:
    star = read_star(spark, folder)
    return reports.sales_summary(star.fact_orders, star.dim_stores, star.dim_dates, start, end)


def sales_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.sales_by_day_of_week(star.fact_orders, star.dim_dates)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.monthly_revenue_trend(star.fact_orders, star.dim_dates)


def gross_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.gross_margin_by_category(star.fact_orders, star.dim_products)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.revenue_reconciliation(star, FULL_CALENDAR_START, FULL_CALENDAR_END)


def current_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.current_stock_position(read_star(spark, folder).fact_inventory)


def reorder_candidates(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return inventory.reorder_candidates(star.fact_inventory, star.dim_products, star.dim_stores)


def stockout_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return inventory.stockout_rate_by_region(star.fact_inventory, star.dim_stores)


def low_stock_by_region_date(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return inventory.low_stock_by_region_date(star.fact_inventory, star.dim_products, star.dim_stores)


def orphaned_products(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.orphaned_products(star.fact_orders, star.dim_products)


def orphan_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.orphan_key_profile(star.fact_orders, star.dim_products)


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_orders(read_star(spark, folder).fact_orders)


def duplicate_excess(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_excess(read_star(spark, folder).fact_orders)


def missing_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_emails(read_star(spark, folder).dim_customers)


def null_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_totals(read_star(spark, folder).fact_orders)


def inactive_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.inactive_with_sales(star.dim_customers, star.fact_orders)


def inactive_with_recent_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.inactive_with_recent_sales(star.dim_customers, star.fact_orders, AS_OF, RECENT_DAYS)


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.quality_scorecard(star.fact_orders, star.dim_products, star.dim_customers)


def quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.quality_by_month(star.fact_orders, star.dim_products)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.primary_key_violations(read_star(spark, folder).tables())


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.foreign_key_violations(read_star(spark, folder).tables())


def enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_star(spark, folder).dim_customers
    return constraints.enum_violations(customers, "account_status", S.ACCOUNT_STATUSES)


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    # Read with the types the files have: declared ones would hide, or fail on, what this checks.
    return constraints.type_violations({name: spark.read.parquet(table_path(folder, name)) for name in S.TABLES})


def calendar_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return explore.calendar_lookup(read_star(spark, folder).dim_dates, CALENDAR_DAY)


def latest_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    return explore.latest_calendar_day(read_star(spark, folder).dim_dates)


def accounts_missing_email(spark: SparkSession, folder: str) -> DataFrame:
    return explore.accounts_missing_email(customer_account_health(spark, folder))


def inactive_accounts_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return explore.inactive_accounts_with_revenue(customer_account_health(spark, folder), 5)


def count_where(spark: SparkSession, folder: str) -> DataFrame:
    return explore.count_where(read_star(spark, folder).fact_orders, SUSPECT_PRODUCT_ID)


def unreplenished_stock_count(spark: SparkSession, folder: str) -> DataFrame:
    return explore.unreplenished_stock_count(read_star(spark, folder).fact_inventory,
                                             UNREPLENISHED_THRESHOLD)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    tables = star.tables()
    tables["low_stock_alerts"] = reports.low_stock_alerts(
        star.fact_inventory, star.dim_products, star.dim_stores, ordered=False)
    tables["sales_summary"] = reports.sales_summary(
        star.fact_orders, star.dim_stores, star.dim_dates, SUMMARY_START, SUMMARY_END)
    return explore.row_counts(tables)


def snapshot_count(spark: SparkSession, folder: str) -> DataFrame:
    return explore.snapshot_count(read_star(spark, folder).fact_inventory)


def stores_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    return explore.stores_per_channel(read_star(spark, folder).dim_stores)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return explore.preview(read_star(spark, folder).fact_orders, "order_id", 5)


def top_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_sales_by_region(sales_by_region(spark, folder), 10)


def top_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_sales_by_category(sales_by_category(spark, folder), 10)


def top_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    alerts = reports.low_stock_alerts(star.fact_inventory, star.dim_products, star.dim_stores,
                                      ordered=False)
    return explore.top_shortfalls(alerts, 10)


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return approx.approx_distinct_customers_by_region(star.fact_orders, star.dim_stores)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return approx.approx_order_value_quantiles(star.fact_orders, star.dim_stores)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(read_star(spark, folder).fact_orders)


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.build_date_dimension(read_star(spark, folder).dim_dates)


def build_store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.build_store_dimension(read_star(spark, folder).dim_stores)


def derive_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.derive_labels(read_star(spark, folder).dim_customers)


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return prepare.price_orders(star.fact_orders, star.dim_products)


def weekly_snapshot_grid(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return prepare.weekly_snapshot_grid(star.dim_stores, star.dim_products, GRID_START)


def inject_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.inject_orphan_keys(read_star(spark, folder).fact_orders)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.inject_duplicates(read_star(spark, folder).fact_orders)


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.inject_nulls(read_star(spark, folder).dim_customers)


def plant_and_detect(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return prepare.plant_and_detect(star.fact_orders, star.dim_products, star.dim_customers)


# Jobs that store tables.  Each input folder gets its own warehouse below the
# session's shared folder, so runs over different inputs never mix.
AUDIT_DATE = "2025-12-31"
MERGE_START, MERGE_END = "2024-07-01", "2024-12-31"


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse the jobs keep for one input folder.  The library version is
    part of its name, so restarts resume work of the same code and never pick
    up tables written by another version."""
    return Warehouse.in_shared_folder(spark, f"warehouse-{_tag(folder)}")


def _tag(folder: str) -> str:
    return f"{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}-v{__version__}"


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    return loading.load_star(warehouse_for(spark, folder), read_star(spark, folder))


def load_star_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    run_id = f"quarantine-{uuid.uuid4().hex}"
    return loading.load_star_quarantine(warehouse_for(spark, folder), read_star(spark, folder), run_id)


def refresh_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.refresh_sales_summary(warehouse_for(spark, folder), read_star(spark, folder),
                                            SUMMARY_START, SUMMARY_END)


def top_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.top_sales_by_region(refresh_sales_summary(spark, folder), 5)


def merge_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    warehouse, star = warehouse_for(spark, folder), read_star(spark, folder)
    publishing.refresh_sales_summary(warehouse, star, SUMMARY_START, SUMMARY_END)
    return publishing.merge_sales_summary(warehouse, star, MERGE_START, MERGE_END)


def publish_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.publish_report_tables(warehouse_for(spark, folder), read_star(spark, folder))


def delivered_star(spark: SparkSession, folder: str) -> Warehouse:
    """A store whose star tables are the files of ``folder`` themselves, apart from the
    one that loads write to, so SQL users can query a delivery before it is loaded."""
    warehouse = Warehouse.in_shared_folder(spark, f"delivered-{_tag(folder)}")
    for name, schema in S.TABLES.items():
        warehouse.adopt(name, table_path(folder, name), schema)
    return warehouse


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.register_views(delivered_star(spark, folder))


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = delivered_star(spark, folder)
    loading.create_star_schema(warehouse)
    publishing.register_views(warehouse)
    publishing.refresh_sales_summary(warehouse, read_star(spark, folder), SUMMARY_START, SUMMARY_END)
    return publishing.list_tables(warehouse)


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.data_quality_audit(warehouse_for(spark, folder), read_star(spark, folder),
                                         AUDIT_DATE)


def reorder_requests(spark: SparkSession, folder: str, request_date: str = AUDIT_DATE, pack_size: int = 10) -> DataFrame:
    return publishing.reorder_requests(warehouse_for(spark, folder), read_star(spark, folder), request_date, pack_size)


def nightly_refresh(spark: SparkSession, folder: str, run_date: str = AUDIT_DATE, start: str = FULL_CALENDAR_START,
                    end: str = FULL_CALENDAR_END, run_id: str | None = None) -> DataFrame:
    """Refresh everything from the current raw tables; give the ``run_id`` of a run that
    stopped to go on with it."""
    return publishing.nightly_refresh(warehouse_for(spark, folder), read_star(spark, folder), run_date, start, end, run_id)


def region_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_spelling_variants(read_star(spark, folder).tables())


def customer_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_record_conflicts(read_star(spark, folder).dim_customers)


def calendar_violations(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.calendar_violations(read_star(spark, folder).dim_dates)


def channel_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return reports.channel_mix_by_region(star.fact_orders, star.dim_stores)


def scan_table(spark: SparkSession, folder: str, name: str = "fact_orders") -> DataFrame:
    """Every row and column of one star table, read with its declared schema."""
    return read_table(spark, folder, name)


def price_deviations_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return quality.price_deviations_by_category(star.fact_orders, star.dim_products)


def products_below_cost(spark: SparkSession, folder: str) -> DataFrame:
    return quality.products_below_cost(read_star(spark, folder).dim_products)


def product_stock_review(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    star = read_star(spark, folder)
    return planning.product_stock_review(star.dim_products, star.fact_orders, star.fact_inventory, as_of, days)


def forecast_demand(spark: SparkSession, folder: str, cutoff: str = FORECAST_FROM) -> DataFrame:
    star = read_star(spark, folder)
    return planning.forecast_demand(star.fact_orders, star.dim_products, cutoff)


def plan_stock_transfers(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return planning.plan_stock_transfers(star.fact_inventory, star.dim_products, star.dim_stores)


def clean_star(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the star into a store of its own, apart from the one that loads write to."""
    return cleaning.clean_star(Warehouse.in_shared_folder(spark, f"clean-{_tag(folder)}"), read_star(spark, folder))


def reconcile_stock(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return stock_history.reconcile_stock(star.fact_inventory, star.fact_orders)


def low_stock_spells(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return stock_history.low_stock_spells(star.fact_inventory, star.dim_products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_star(spark, folder).fact_orders)


def miskeyed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return slips.miskeyed_orders(read_star(spark, folder).fact_orders)


def explain_quality_faults(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return causes.explain_quality_faults(star.fact_orders, star.dim_products)


def active_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer figures of each day and store, then answer from them alone."""
    star = read_star(spark, folder)
    figures = warehouse_for(spark, folder).write("daily_customers", audience.daily_customers(star.fact_orders))
    return audience.active_customers_by_region(figures, star.dim_stores, star.dim_dates)


def discover_keys_and_links(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.discover_keys_and_links(read_star(spark, folder).tables())
