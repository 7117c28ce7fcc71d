"""Physical plans have the shape the library relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starmart.plans import jobs, publishing
from starmart.sources import read_star


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


READ_ONLY_JOBS = [
    "sales_by_region", "sales_by_category", "low_stock_alerts", "customer_account_health",
    "sales_by_day_of_week", "monthly_revenue_trend", "gross_margin_by_category",
    "revenue_reconciliation", "current_stock_position", "reorder_candidates",
    "stockout_rate_by_region", "low_stock_by_region_date", "orphaned_products", "orphan_key_profile",
    "duplicate_orders", "quality_scorecard", "quality_by_month", "primary_key_violations",
    "foreign_key_violations", "type_violations", "approx_distinct_customers_by_region",
    "approx_order_value_quantiles", "approx_top_products", "price_orders", "weekly_snapshot_grid",
    "inject_orphan_keys", "inject_duplicates", "plant_and_detect", "build_store_dimension",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, tiny, name):
    text = plan(getattr(jobs, name)(spark, tiny))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_date_range_and_priced_filter_reach_the_scan(spark, tiny):
    text = plan(jobs.sales_summary(spark, tiny))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "IsNotNull(total_amount)" in pushed
    assert "GreaterThanOrEqual(order_date" in pushed and "LessThanOrEqual(order_date" in pushed


def test_scan_reads_only_needed_columns(spark, tiny):
    text = plan(jobs.sales_by_region(spark, tiny))
    orders_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "order_id" in line][0]
    for unused in ("customer_id", "product_id", "unit_price", "discount_pct"):
        assert unused not in orders_scan


def test_bounded_dimensions_are_broadcast(spark, tiny):
    text = plan(jobs.sales_by_region(spark, tiny))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.MULTILINE)) >= 2
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_distinct_order_shuffle_carries_ids_not_names(spark, tiny):
    text = plan(jobs.sales_by_region(spark, tiny))
    partitioning = [line for line in text.splitlines()
                    if "hashpartitioning(" in line and "order_id" in line]
    assert partitioning and all("store_group" in line for line in partitioning)
    for line in partitioning:
        for name in ("region", "channel", "brand", "month_name"):
            assert f"hashpartitioning({name}" not in line and f", {name}#" not in line


@pytest.mark.parametrize("name,group", [("sales_by_day_of_week", "weekday_group")])
def test_other_sales_reports_shuffle_ids_too(spark, tiny, name, group):
    text = plan(getattr(jobs, name)(spark, tiny))
    partitioning = [line for line in text.splitlines()
                    if "hashpartitioning(" in line and "order_id" in line]
    assert partitioning and all(group in line for line in partitioning)
    for line in partitioning:
        for column in ("region", "category", "day_of_week"):
            assert f"{column}#" not in line


def test_low_stock_scan_is_bounded_by_the_highest_reorder_level(spark, tiny):
    text = plan(jobs.low_stock_alerts(spark, tiny))
    assert "LessThan(quantity_on_hand,ScalarSubquery" in text


def test_top_k_is_not_a_full_sort(spark, tiny):
    assert "TakeOrderedAndProject" in plan(jobs.top_sales_by_region(spark, tiny))
    assert "TakeOrderedAndProject" in plan(jobs.top_shortfalls(spark, tiny))


def test_sampling_limits_each_group_before_the_shuffle(spark, tiny):
    assert "WindowGroupLimit" in plan(jobs.weekly_snapshot_grid(spark, tiny))


@pytest.mark.parametrize("name", ["orphaned_products", "quality_by_month", "sales_by_category", "top_sales_by_category"])
def test_orders_are_not_shuffled_by_product(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.1"))
    assert "hashpartitioning(product_id" not in text


@pytest.mark.parametrize("name", ["orphan_key_profile", "foreign_key_violations"])
def test_key_checks_aggregate_before_joining_the_parent(spark, tiny, name):
    tree = plan(getattr(jobs, name)(spark, tiny)).split("\n\n")[0].splitlines()
    first_scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    nearest = next(t for t in reversed(tree[:first_scan]) if "Join" in t or "Aggregate" in t)
    assert "Aggregate" in nearest
    assert "LeftAnti" not in "\n".join(tree)


def test_latest_count_needs_no_window_sort(spark, tiny):
    text = plan(jobs.current_stock_position(spark, tiny))
    assert "Window" not in text and "Sort" not in text
    # The latest row per pair is combined inside each task before the shuffle.
    assert len(re.findall(r"^\(\d+\) HashAggregate", text, re.MULTILINE)) == 2


def test_merging_the_summary_reads_the_orders_once(spark, tiny):
    star = read_star(spark, tiny)
    stored = spark.createDataFrame([], publishing.SUMMARY_SCHEMA)
    text = plan(publishing.merged_summary(stored, star, "2025-01-01", "2025-03-31"))
    assert len(re.findall(r"^Location: .*fact_orders", text, re.MULTILINE)) == 1


def test_product_classes_rank_no_whole_catalogue(spark, tiny):
    windows = re.findall(r"windowspecdefinition\((\S+)", plan(jobs.product_stock_review(spark, tiny)))
    assert any(w.startswith("step#") for w in windows) and not any(w.startswith(("revenue#", "product_id#")) for w in windows)


def test_only_products_a_customer_ordered_again_are_searched_for_slips(spark, data_root):
    assert "LeftSemi" in plan(jobs.miskeyed_orders(spark, f"{data_root}/sf0.1"))
