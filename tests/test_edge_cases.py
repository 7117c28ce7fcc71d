"""Hand-computed results on a tiny star built in the test.

All rows below are made up for the test; each order and stock count isolates
one rule: a half-cent tie, a repeated line, an unpriced orphan, a NULL store,
a zero total, a priced orphan with a NULL key, a stale low-stock count, and so on.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starmart import schema as S
from starmart.operators import constraints, prepare
from starmart.sources import Star


@pytest.fixture(scope="module")
def star(spark) -> Star:
    bounds = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2026, 6, 30),)], "date_id date")
    dates = prepare.build_date_dimension(bounds)
    stores = spark.createDataFrame([
        (1, "A North", "A", "North", "Trade"),
        (2, "B South", "B", "South", "Service"),
    ], S.DIM_STORES)
    products = spark.createDataFrame([
        (10, "Brakes Part 010", "Brakes", D("8.00"), D("10.10"), 15),
        (11, "Tools Part 011", "Tools", D("15.00"), D("20.00"), 10),
    ], S.DIM_PRODUCTS)
    customers = spark.createDataFrame([
        (100, "Customer 0100", "Trade", "North", "Active", D("1000.00"), "customer100@example.com"),
        (101, "Customer 0101", "Trade", "North", "Inactive", D("1000.00"), None),
        (102, "Customer 0102", "Trade", "North", "Inactive", D("1000.00"), "customer102@example.com"),
        (103, "Customer 0103", "Trade", "North", "OnHold", D("1000.00"), ""),
        (104, "Customer 0104", "Trade", "North", "Inactive", D("1000.00"), "customer104@example.com"),
    ], S.DIM_CUSTOMERS)
    day = dt.date
    orders = spark.createDataFrame([
        (1, day(2025, 1, 1), 1, 10, 100, 1, D("10.10"), D("0.05"), D("9.60")),
        (2, day(2025, 1, 1), 1, 10, 100, 1, D("10.10"), D("0.05"), D("9.60")),
        (3, day(2025, 1, 31), 1, 10, 101, 2, D("10.10"), D("0.00"), D("20.20")),
        (4, day(2025, 2, 1), 2, 9999, 102, 1, D("0.00"), D("0.00"), None),
        (5, day(2025, 2, 1), 2, 9999, 102, 1, D("0.00"), D("0.10"), None),
        (6, day(2025, 2, 2), None, 11, 104, 1, D("20.00"), D("1.00"), D("0.00")),
        (7, day(2025, 2, 3), 2, None, 100, 1, D("5.00"), D("0.00"), D("5.00")),
        (8, day(2025, 3, 1), 2, 11, 100, 3, D("20.00"), D("0.00"), None),
    ], S.FACT_ORDERS)
    inventory = spark.createDataFrame([
        (1, day(2026, 4, 2), 1, 10, 3, 0),
        (2, day(2026, 4, 9), 1, 10, 15, 0),
        (3, day(2026, 4, 9), 2, 11, 9, 20),
        (4, day(2026, 4, 9), 1, 11, 12, 0),
    ], S.FACT_INVENTORY)
    return Star(stores, products, customers, dates, orders, inventory)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_declared_links_hold(star):
    assert constraints.foreign_key_violations(star.tables()).count() == 0
    assert constraints.primary_key_violations(star.tables()).count() == 0


def test_pricing_rounds_half_up_on_exact_decimals(star):
    priced = prepare.price_orders(star.fact_orders, star.dim_products)
    by_id = {r["order_id"]: (r["unit_price"], r["total_amount"]) for r in priced.collect()}
    assert by_id[1] == (D("10.10"), D("9.60"))
    assert by_id[4] == (D("0.00"), None)
    assert by_id[7] == (D("0.00"), None)
    assert by_id[6] == (D("20.00"), D("0.00"))
