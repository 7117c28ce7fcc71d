"""Customer history, order loads by id, and repairs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart import schema as S
from starmart.plans import cleaning, deliveries
from starmart.sources import Star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table(spark, name, rows):
    schema = S.TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_customer_versions_follow_deliveries(spark, warehouse):
    def deliver(day, **status):
        rows = [{"customer_id": int(k[1:]), "account_status": v} for k, v in status.items()]
        found = deliveries.update_customer_history(warehouse, table(spark, "dim_customers", rows), day).collect()
        return sorted(((r.customer_id, r.account_status, str(r.valid_from), str(r.valid_to)) for r in found), key=repr)

    deliver("2025-01-01", c1="Active", c2=None, c3="Active")
    expected = [(1, "Active", "2025-01-01", "2025-06-30"), (1, "Inactive", "2025-07-01", "None"), (2, None, "2025-01-01", "None"),
                (3, "Active", "2025-01-01", "2025-06-30"), (4, "active", "2025-07-01", "None")]
    for _ in range(2):
        assert deliver("2025-07-01", c1="Inactive", c2=None, c4="active") == expected
    corrected = deliver("2025-07-01", c1="OnHold", c2=None, c4="active")
    assert [r[1:3] for r in corrected if r[0] == 1] == [("Active", "2025-01-01"), ("OnHold", "2025-07-01")]


def test_orders_are_replaced_by_id_and_conflicts_set_aside(spark, warehouse):
    def deliver(*lines):
        rows = [{"order_id": i, "quantity": q} for i, q in lines]
        stored = deliveries.upsert_orders(warehouse, table(spark, "fact_orders", rows))
        return tuple(sorted(((r.order_id, r.quantity) for r in df.collect()), key=repr)
                     for df in (stored, warehouse.read("order_conflicts")))

    assert deliver((1, 1), (2, 2), (2, 2), (3, 3)) == ([(1, 1), (2, 2), (3, 3)], [])
    for _ in range(2):
        assert deliver((1, 5), (2, 7), (2, None), (4, None), (5, 1), (5, 2)) == (
            [(1, 5), (2, 2), (3, 3), (4, None)], [(2, 7), (2, None), (5, 1), (5, 2)])


def test_a_delivery_leaves_untouched_parts_alone(spark, warehouse):
    def files(delivery):
        rows = [{"order_id": i, "quantity": q} for i, q in delivery]
        stored = deliveries.upsert_orders(warehouse, table(spark, "fact_orders", rows), orders_per_part=100)
        assert warehouse.row_count("orders_by_id") == stored.count()
        return {f.rpartition("=")[2].split("/")[0]: f for f in stored.inputFiles()}, stored

    before, _ = files([(i, 1) for i in range(0, 1000, 10)])
    after, stored = files([(990, 5), (1001, 1)])
    assert len(before) == 10 and {part for part in after if before.get(part) != after[part]} == {"9", "10"}
    assert stored.count() == 101 and stored.where("order_id = 990").first().quantity == 5
    again, _ = files([])
    assert again == after


def test_repairs_are_stored_and_reported(spark, warehouse):
    stores = [{"store_id": i, "region": r, "channel": c, "brand": "  "} for i, (r, c) in enumerate(
        [("North", "Fleet"), ("NORTH", None), (" North", "Online"), ("a", "x"), ("A", "x")])]
    customers = [{"customer_id": 1, "region": "a", "account_status": s} for s in ("Active ", "on hold", "Closed", "Active")]
    customers[2]["region"] = "NORTH"
    product, price = 7, Decimal("12.50")
    orders = [{"order_id": i, "product_id": p, "quantity": q, "unit_price": price, "total_amount": t} for i, p, q, t in [
        (1, product, 1, None), (1, product, 1, price), (2, 8, 1, None), (3, None, 1, None), (4, product, None, None)]]
    given = {"dim_stores": stores, "dim_products": [{"product_id": product}], "dim_customers": customers, "fact_orders": orders,
             "dim_dates": [{"date_id": dt.date(2025, 1, 1)}], "fact_inventory": [{"inventory_id": 1}] * 3}
    report = cleaning.clean_star(warehouse, Star(**{name: table(spark, name, given[name]) for name in S.TABLES}))
    columns = ["table_name", "column_name", "old_value", "new_value", "row_count"]
    # Both "North" and "NORTH" are used twice: the smaller by code point wins.
    assert _rows(report.select(columns)) == sorted([
        ("dim_stores", "region", " North", "NORTH", 1), ("dim_stores", "region", "North", "NORTH", 1),
        ("dim_stores", "region", "A", "a", 1), ("dim_stores", "brand", "  ", None, 5),
        ("dim_customers", "account_status", "Active ", "Active", 1), ("dim_customers", "account_status", "on hold", "OnHold", 1),
        ("dim_customers", None, None, None, 1), ("fact_orders", "total_amount", None, "12.50", 1),
        ("fact_orders", None, None, None, 1), ("fact_inventory", None, None, None, 2)], key=repr)
    assert report.columns == columns
    assert [warehouse.row_count(n) for n in ("fact_orders", "dim_customers", "fact_inventory")] == [4, 3, 1]


def test_a_delivery_is_read_twice_at_most(spark, warehouse):
    # Orders made up for the test.
    orders = spark.range(50).selectExpr(
        "id order_id", "date'2025-01-01' order_date", "1L store_id", "id product_id", "id customer_id", "1 quantity",
        "cast(2 as decimal(10,2)) unit_price", "cast(0 as decimal(4,2)) discount_pct", "cast(2 as decimal(10,2)) total_amount")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert deliveries.upsert_orders(warehouse, orders.mapInArrow(counted, orders.schema)).count() == 50
    assert 50 <= read.value <= 100
