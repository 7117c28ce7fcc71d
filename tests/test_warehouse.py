"""Stored tables: reloads, summary refresh and merge, loads, restarts and the audit."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.plans import loading, publishing
from starmart.session import shared_folder
from starmart.sources import Star, read_star
from starmart.sources.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reload_matches_columns_by_name_and_is_idempotent(spark, small, warehouse):
    inventory = read_star(spark, small).fact_inventory
    batch = inventory.select(*reversed(inventory.columns), F.lit("x").alias("extra"))
    first = loading.reload_table(warehouse, "fact_inventory", batch)
    second = loading.reload_table(warehouse, "fact_inventory", batch)
    assert first.columns == S.FACT_INVENTORY.fieldNames()
    assert _rows(second) == _rows(inventory)
    assert spark.table(f"{warehouse.database}.fact_inventory").count() == inventory.count()


def test_refresh_replaces_the_whole_summary(spark, small, warehouse):
    star = read_star(spark, small)
    wide = publishing.refresh_sales_summary(warehouse, star, "2023-01-01", "2025-12-31").count()
    narrow = publishing.refresh_sales_summary(warehouse, star, "2025-03-01", "2025-03-31")
    assert 0 < narrow.count() < wide
    assert {r["month_name"] for r in warehouse.read("sales_summary").collect()} <= {"March", None}
    assert publishing.refresh_sales_summary(warehouse, star, "2025-03-31", "2025-03-01").count() == 0


def _clean_star(spark, folder) -> Star:
    """The given star with every constraint-breaking row removed."""
    raw = read_star(spark, folder)
    kept = {}
    for name in S.DIMENSIONS + S.FACTS:
        annotated = loading.annotate(name, raw.tables()[name], kept)
        kept[name] = loading.passing(annotated).cache()
    return Star(**kept)


def test_load_star_is_all_or_nothing(spark, tiny, warehouse):
    dirty = read_star(spark, tiny)
    report = {r["table_name"]: r for r in loading.load_star(warehouse, dirty).collect()}
    assert any(r["violating_rows"] > 0 for r in report.values())
    assert all(r["rows_loaded"] == 0 for r in report.values())
    assert not warehouse.exists("fact_orders")
    clean = _clean_star(spark, tiny)
    report = {r["table_name"]: r for r in loading.load_star(warehouse, clean).collect()}
    assert all(r["violating_rows"] == 0 and r["rows_loaded"] == r["rows_read"] for r in report.values())
    assert warehouse.read("fact_orders").count() == clean.fact_orders.count()
    # A made-up failure while the stock counts are written leaves the old star whole.
    before = {name: warehouse.latest_commit(name)["version"] for name in S.TABLES}
    stop = F.raise_error(F.lit("stop")).cast("int")
    broken = clean.with_tables(fact_inventory=clean.fact_inventory.withColumn("quantity_on_hand", stop))
    with pytest.raises(Exception, match="stop"):
        loading.load_star(warehouse, broken)
    assert {name: Warehouse(spark, warehouse.root).latest_commit(name)["version"] for name in S.TABLES} == before


def test_quarantine_load_splits_every_row(spark, tiny, warehouse):
    raw = read_star(spark, tiny)
    report = loading.load_star_quarantine(warehouse, raw, "run-1").collect()
    for row in report:
        assert row["rows_loaded"] + row["rows_quarantined"] == row["rows_read"]
    quarantine = warehouse.read("quarantine")
    assert quarantine.where(F.col("broken_constraints") == "").count() == 0
    orders = warehouse.read("fact_orders")
    stores = warehouse.read("dim_stores")
    assert orders.where(F.col("store_id").isNotNull()).join(stores, "store_id", "left_anti").count() == 0


def test_restarted_load_equals_one_clean_run(spark, tiny):
    raw = read_star(spark, tiny)
    clean_run = Warehouse(spark, f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}")
    expected = _rows(loading.load_star_quarantine(clean_run, raw, "clean"))
    restarted = Warehouse(spark, f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}")
    inventory = raw.fact_inventory
    # A deliberately failing read, made up for the test: it stops the first
    # attempt part-way through writing the stock counts.
    failing = F.when(F.col("inventory_id") % 97 == 96, F.raise_error(F.lit("stop"))).otherwise(
        F.col("quantity_on_hand"))
    broken = raw.with_tables(fact_inventory=inventory.withColumn("quantity_on_hand", failing.cast("int")))
    try:
        loading.load_star_quarantine(restarted, broken, "nightly")
    except Exception:
        pass
    assert restarted.exists("fact_orders") and not restarted.exists("quarantine")
    orders_version = restarted.latest_commit("fact_orders")["version"]
    again = Warehouse(spark, restarted.root)
    assert _rows(loading.load_star_quarantine(again, raw, "nightly")) == expected
    assert again.latest_commit("fact_orders")["version"] == orders_version
    for name in [*S.TABLES, "quarantine"]:
        assert _rows(again.read(name)) == _rows(clean_run.read(name))


def test_audit_rerun_replaces_its_date(spark, tiny, warehouse):
    star = read_star(spark, tiny)
    first = _rows(publishing.data_quality_audit(warehouse, star, "2025-06-30"))
    publishing.data_quality_audit(warehouse, star, "2025-07-01")
    rerun = _rows(publishing.data_quality_audit(warehouse, star, "2025-06-30"))
    assert first == rerun and len(first) == 5
    history = warehouse.read("quality_history")
    assert history.count() == 10
    assert warehouse.read("orphaned_products").count() == [r for r in first if r[1] == "orphaned_products"][0][2]


def test_views_and_listing(spark, tiny, warehouse):
    star = read_star(spark, tiny)
    loading.reload_table(warehouse, "fact_orders", star.fact_orders)
    loading.create_star_schema(warehouse)
    views = [r["view_name"] for r in publishing.register_views(warehouse).collect()]
    assert len(views) == 9
    publishing.refresh_sales_summary(warehouse, star, "2025-01-01", "2026-12-31")
    listing = {r["name"]: r["kind"] for r in publishing.list_tables(warehouse).collect()}
    for name in [*S.TABLES, "sales_summary"]:
        assert listing[name] == "table"
    for view in views:
        assert listing[view] == "view"
    nulls = star.fact_orders.where(F.col("total_amount").isNull())
    count = "SELECT COUNT(*) FROM {}vw_null_totals"
    assert spark.sql(count.format("")).first()[0] == nulls.count() > 1
    # Views read the tables as they are now, also from another session.
    loading.reload_table(warehouse, "fact_orders", nulls.limit(1))
    assert spark.sql(count.format("")).first()[0] == 1
    assert spark.newSession().sql(count.format(f"{warehouse.database}.")).first()[0] == 1


def test_stores_keep_their_catalog_tables_apart(spark, warehouse):
    other = Warehouse(spark, f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}")
    warehouse.write("numbers", spark.range(3))
    other.write("numbers", spark.range(5))
    assert spark.table(f"{warehouse.database}.numbers").count() == 3


def test_published_tables_and_views_equal_their_queries(spark, tiny, warehouse):
    star = read_star(spark, tiny)
    counts = {r["table_name"]: r["row_count"]
              for r in publishing.publish_report_tables(warehouse, star).collect()}
    for name, table in star.tables().items():
        loading.reload_table(warehouse, name, table)
    publishing.register_views(warehouse)
    builders = publishing.report_builders(star)
    assert set(counts) == set(builders)
    for name, build in builders.items():
        expected = _rows(build())
        assert counts[name] == len(expected)
        assert _rows(warehouse.read(name)) == expected
        assert _rows(spark.table(f"vw_{name}")) == expected


def test_a_reopened_store_publishes_its_tables_to_the_catalog(spark, warehouse):
    warehouse.write("kept", spark.range(2))
    spark.sql(f"DROP TABLE IF EXISTS {warehouse.database}.kept")
    reopened = Warehouse(spark, warehouse.root)
    assert "kept" in reopened.attach()
    assert spark.table(f"{warehouse.database}.kept").count() == 2


def test_star_schema_lists_declared_columns_and_keeps_existing_tables(spark, tiny, warehouse):
    inventory = read_star(spark, tiny).fact_inventory
    loading.reload_table(warehouse, "fact_inventory", inventory)
    before = warehouse.latest_commit("fact_inventory")["version"]
    listing = loading.create_star_schema(warehouse).collect()
    loading.create_star_schema(warehouse)
    assert len(listing) == sum(len(schema.fields) for schema in S.TABLES.values())
    assert [(r["column_name"], r["data_type"]) for r in listing if r["table_name"] == "fact_orders"][:2] == [
        ("order_id", "bigint"), ("order_date", "date")]
    assert warehouse.latest_commit("fact_inventory")["version"] == before
    assert warehouse.read("dim_stores").count() == 0
    assert warehouse.read("fact_inventory").count() == inventory.count()


def test_merging_a_reversed_range_keeps_the_stored_summary(spark, tiny, warehouse):
    star = read_star(spark, tiny)
    stored = publishing.refresh_sales_summary(warehouse, star, "2025-01-01", "2025-12-31")
    expected = _rows(stored)
    assert _rows(publishing.merge_sales_summary(warehouse, star, "2025-06-30", "2025-06-01")) == expected
    assert _rows(publishing.merge_sales_summary(warehouse, star, None, "2025-06-01")) == expected


def test_reorder_requests_keep_decisions_and_other_dates(spark, tiny, warehouse):
    star = read_star(spark, tiny)
    first = publishing.reorder_requests(warehouse, star, "2025-12-30", 10).collect()
    assert first and all(r.status == "Pending" and r.requested_quantity % 10 == 0
                         and 0 <= r.requested_quantity - r.suggested_quantity < 10 for r in first)
    decided = (F.col("store_id") == first[0].store_id) & (F.col("product_id") == first[0].product_id)
    stored = warehouse.read("reorder_requests")
    warehouse.write("reorder_requests", stored.withColumn("status", F.when(decided, "Approved").otherwise(F.col("status"))))
    publishing.reorder_requests(warehouse, star, "2025-12-31", 10)
    again = publishing.reorder_requests(warehouse, star, "2025-12-30", 12).collect()
    assert len(again) == len(first)
    assert [r.requested_quantity for r in again if r.status == "Approved"] == [first[0].requested_quantity]
    assert all(r.requested_quantity % 12 == 0 for r in again if r.status == "Pending")
    assert warehouse.read("reorder_requests").count() == 2 * len(first)
