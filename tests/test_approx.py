"""Approximate summaries stay within their stated error against exact SQL."""

from __future__ import annotations

import math

from conftest import duck
from starmart.operators import approx
from starmart.plans import jobs


def test_distinct_customers_within_five_percent(spark, small):
    exact = {r[0]: r[1] for r in duck(small).sql(approx.EXACT_DISTINCT_CUSTOMERS_BY_REGION_SQL).fetchall()}
    estimate = {r["region"]: r["approx_customers"]
                for r in jobs.approx_distinct_customers_by_region(spark, small).collect()}
    assert estimate.keys() == exact.keys()
    for region, count in exact.items():
        assert abs(estimate[region] - count) <= 0.05 * count


def test_quantiles_within_one_percent_of_rank(spark, small):
    con = duck(small)
    values = {}
    for region, total in con.sql(
            "SELECT s.region, o.total_amount FROM fact_orders o "
            "LEFT JOIN dim_stores s ON o.store_id = s.store_id "
            "WHERE o.total_amount IS NOT NULL").fetchall():
        values.setdefault(region, []).append(total)
    result = jobs.approx_order_value_quantiles(spark, small).collect()
    assert {r["region"] for r in result} == values.keys()
    for row in result:
        ordered = sorted(values[row["region"]])
        n = len(ordered)
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert positions, "the estimate must be one of the region's totals"
            nearest = min(abs(p - target) for p in positions)
            assert nearest <= 0.01 * n + 1


def test_top_products_meet_share_bounds(spark, small):
    rows = duck(small).sql(approx.EXACT_UNITS_BY_PRODUCT_SQL).fetchall()
    total = rows[0][2]
    exact = {r[0]: r[1] for r in rows}
    result = {r["product_id"]: r["approx_units"] for r in jobs.approx_top_products(spark, small).collect()}
    assert len(result) <= 100
    for product, units in exact.items():
        if units > 0.01 * total:
            assert product in result
    for product, estimate in result.items():
        assert exact[product] >= 0.005 * total
        assert abs(estimate - exact[product]) <= 0.001 * total
