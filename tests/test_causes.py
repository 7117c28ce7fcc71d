"""Planted causes of faulty orders are named, and only by as many conditions as needed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart import schema as S
from starmart.operators.causes import explain_quality_faults


def _orders(spark, rows):
    full = [(i, dt.date(2025, 1 + i % 6, 1 + i % 28), store, product, i, 1 + i % 3, None, None, total)
            for i, (store, product, total) in enumerate(rows)]
    return spark.createDataFrame(full, S.FACT_ORDERS)


def test_single_and_combined_causes(spark):
    rows = []
    for i in range(3000):
        store, product = i % 10, i // 10 % 10
        # Totals are missing only where store 3 sells product 4; store 8 sells an unknown product.
        total = None if (store, product) == (3, 4) else Decimal(i)
        rows.append((store, None if store == 8 and product < 5 else product, total))
    products = spark.createDataFrame([(p,) for p in range(10)] * 2, "product_id long")
    found = {tuple(r) for r in explain_quality_faults(_orders(spark, rows), products).collect()}
    assert ("orphaned_products", "product_id=NULL", 150, 150) in found
    assert ("orphaned_products", "store_id=8", 150, 300) in found
    assert not any("store_id=8," in segment for check, segment, *_ in found if check == "orphaned_products")
    totals = {segment for check, segment, *_ in found if check == "null_totals"}
    assert totals == {"store_id=3", "product_id=4"}  # each has ten times the usual share by itself


def test_tables_without_faults(spark):
    products = spark.createDataFrame([(1,)], "product_id long")
    clean = _orders(spark, [(1, 1, Decimal(5)), (2, 1, Decimal(6))])
    assert explain_quality_faults(clean, products).count() == 0
    assert explain_quality_faults(clean.limit(0), products).count() == 0
