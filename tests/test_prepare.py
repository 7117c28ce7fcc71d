"""Table-building transforms: reproducible, independent of input splitting, and
planting exactly what the diagnostics then find."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import prepare
from starmart.sources import read_star


def _key_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orphan_injection_rate_and_reproducibility(spark, data_root):
    orders = read_star(spark, f"{data_root}/sf0.1").fact_orders
    planted = prepare.inject_orphan_keys(orders, rate=0.01, sentinel=9999, seed=42)
    total = orders.count()
    assert total >= 100_000 and planted.count() == total
    chosen = planted.where((F.col("product_id") == 9999) & (F.col("unit_price") == 0)
                           & F.col("total_amount").isNull())
    share = chosen.count() / total
    assert abs(share - 0.01) <= 0.002
    resplit = prepare.inject_orphan_keys(orders.repartition(7), rate=0.01, sentinel=9999, seed=42)
    again = resplit.where(F.col("product_id") == 9999).select("order_id", "order_date", "quantity")
    assert _key_rows(again) == _key_rows(chosen.select("order_id", "order_date", "quantity"))
    other_seed = prepare.inject_orphan_keys(orders, seed=7).where(F.col("product_id") == 9999)
    assert _key_rows(other_seed.select("order_id")) != _key_rows(chosen.select("order_id"))


def test_null_injection_blanks_only_the_column(spark, small):
    customers = read_star(spark, small).dim_customers
    blanked = prepare.inject_nulls(customers, "email", rate=0.03, seed=42)
    assert blanked.count() == customers.count()
    assert _key_rows(blanked.drop("email")) == _key_rows(customers.drop("email"))
    newly = blanked.where(F.col("email").isNull()).count() - customers.where(F.col("email").isNull()).count()
    assert 0 < newly < 0.1 * customers.count()
    resplit = prepare.inject_nulls(customers.repartition(5), "email", rate=0.03, seed=42)
    assert _key_rows(resplit) == _key_rows(blanked)


def test_duplicate_injection_appends_copies_under_fresh_ids(spark, small):
    orders = read_star(spark, small).fact_orders
    top = orders.agg(F.max("order_id")).first()[0]
    grown = prepare.inject_duplicates(orders, "order_id", n=15, seed=42)
    assert grown.count() == orders.count() + 15
    copies = grown.where(F.col("order_id") > top)
    assert sorted(r["order_id"] for r in copies.collect()) == list(range(top + 1, top + 16))
    content = [c for c in orders.columns if c != "order_id"]
    assert copies.select(content).join(orders.select(content).distinct(), content, "left_anti").count() == 0
    resplit = prepare.inject_duplicates(orders.repartition(6), "order_id", n=15, seed=42)
    assert _key_rows(resplit.where(F.col("order_id") > top)) == _key_rows(copies)


def test_weekly_grid_shape(spark, small):
    star = read_star(spark, small)
    grid = prepare.weekly_snapshot_grid(star.dim_stores, star.dim_products, "2025-01-06")
    rows = grid.collect()
    dates = sorted({r["snapshot_date"] for r in rows})
    assert dates == [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(13)]
    assert len(rows) == 13 * 10 * 15 == len({tuple(r) for r in rows})
    product_sets = {}
    for r in rows:
        product_sets.setdefault((r["snapshot_date"], r["store_id"]), set()).add(r["product_id"])
    for day in dates:
        sets = [p for (d, _), p in product_sets.items() if d == day]
        assert len(sets) == 10 and all(s == sets[0] for s in sets) and len(sets[0]) == 15
    assert len({frozenset(product_sets[k]) for k in product_sets}) > 1
    resplit = prepare.weekly_snapshot_grid(star.dim_stores.repartition(3), star.dim_products.repartition(5),
                                           "2025-01-06")
    assert _key_rows(resplit) == sorted((tuple(r) for r in rows), key=repr)


def test_derive_labels_pads_digits_and_keeps_the_sign(spark):
    # Ids made up for the test, including a negative and a long one.
    customers = spark.createDataFrame([(-5, None, None, None, None, None, None),
                                       (7, None, None, None, None, None, None),
                                       (123456, None, None, None, None, None, None)], S.DIM_CUSTOMERS)
    labels = {r["customer_id"]: (r["customer_name"], r["email"])
              for r in prepare.derive_labels(customers).collect()}
    assert labels == {
        -5: ("Customer -0005", "customer-5@example.com"),
        7: ("Customer 0007", "customer7@example.com"),
        123456: ("Customer 123456", "customer123456@example.com"),
    }


def test_plant_and_detect_laws(spark, small):
    star = read_star(spark, small)
    report = {r["check_name"]: r for r in prepare.plant_and_detect(
        star.fact_orders, star.dim_products, star.dim_customers).collect()}
    assert list(report) == ["orphaned_products", "duplicate_orders", "missing_emails", "null_totals",
                            "inactive_with_sales"]
    for check in ("orphaned_products", "missing_emails", "null_totals"):
        assert report[check]["issue_count_after"] >= report[check]["issue_count_before"]
    assert report["missing_emails"]["issue_count_after"] == (
        report["missing_emails"]["issue_count_before"] + report["missing_emails"]["planted"])
    assert report["duplicate_orders"]["planted"] == 15
    assert report["null_totals"]["planted"] == 0 and report["inactive_with_sales"]["planted"] == 0
    assert report["orphaned_products"]["planted"] > 0


def test_weekly_grid_with_an_empty_span_plans_nothing(spark, tiny):
    star = read_star(spark, tiny)
    assert prepare.weekly_snapshot_grid(star.dim_stores, star.dim_products, "2025-01-06", span=0).count() == 0
