"""Stock reviews, forecasts and transfers, against SQL, a plain benchmark and their rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import assert_matches_sql, duck
from pyspark.sql import functions as F

from starmart.operators import inventory, planning
from starmart.plans import jobs
from starmart.sources import read_star


def test_stock_review_equals_its_sql(spark, small):
    assert_matches_sql(jobs.product_stock_review(spark, small), small,
                       planning.product_stock_review_sql(jobs.AS_OF, jobs.RECENT_DAYS))


BENCHMARK_ERRORS = """
WITH lines AS (
    SELECT product_id, quantity, (order_date - DATE '2025-12-01') AS day FROM fact_orders WHERE total_amount IS NOT NULL
), usual AS (
    SELECT product_id, GREATEST(SUM(quantity), 0) / 8.0 AS units FROM lines WHERE day BETWEEN -56 AND -1 GROUP BY product_id
), actual AS (
    SELECT product_id, day // 7 AS week, SUM(quantity) AS units FROM lines WHERE day BETWEEN 0 AND 27 GROUP BY ALL
)
SELECT SUM((COALESCE(a.units, 0) - f.forecast_units) ** 2), SUM((COALESCE(a.units, 0) - COALESCE(u.units, 0)) ** 2), COUNT(*)
FROM forecast f
LEFT JOIN usual u ON f.product_id = u.product_id
LEFT JOIN actual a ON f.product_id = a.product_id AND a.week = (f.week_start - DATE '2025-12-01') // 7
"""


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_the_recent_mean(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duck(folder)
    con.register("forecast", jobs.forecast_demand(spark, folder).toPandas().astype({"week_start": "datetime64[s]"}))
    con.execute("CREATE VIEW dated AS SELECT product_id, week_start::DATE AS week_start, forecast_units FROM forecast")
    ours, plain, rows = con.sql(BENCHMARK_ERRORS.replace("FROM forecast f", "FROM dated f")).fetchall()[0]
    assert rows == 4 * con.sql("SELECT COUNT(*) FROM dim_products").fetchall()[0][0]
    assert ours <= plain


def test_forecasts_ignore_later_orders(spark, tiny):
    star = read_star(spark, tiny)
    early = star.fact_orders.where("order_date < '2025-12-01'")
    of = [sorted(map(tuple, planning.forecast_demand(o, star.dim_products, "2025-12-01").collect())) for o in (early, star.fact_orders)]
    assert [r[:2] for r in of[0]] == [r[:2] for r in of[1]]
    assert [r[2] for r in of[0]] == pytest.approx([r[2] for r in of[1]])


def test_transfers_cover_what_they_can(spark, small):
    star = read_star(spark, small)
    area = {r.store_id: r.region.strip(" ").lower() for r in star.dim_stores.collect() if r.region is not None}
    need, surplus = defaultdict(int), defaultdict(int)
    for r in inventory.reorder_candidates(star.fact_inventory, star.dim_products, star.dim_stores).collect():
        if r.store_id in area:
            need[r.product_id, r.store_id] = r.suggested_quantity
    position = inventory.current_stock_position(star.fact_inventory).join(star.dim_products, "product_id")
    for r in position.where(F.col("quantity_on_hand") > F.col("reorder_level")).collect():
        if r.store_id in area:
            surplus[r.product_id, r.store_id] = r.quantity_on_hand - r.reorder_level
    given, received, moved, rows, stores = (defaultdict(int) for _ in range(5))
    stores = defaultdict(set)
    for r in jobs.plan_stock_transfers(spark, small).collect():
        group = (r.product_id, area[r.from_store_id])
        assert r.quantity > 0 and area[r.to_store_id] == group[1]
        given[r.product_id, r.from_store_id] += r.quantity
        received[r.product_id, r.to_store_id] += r.quantity
        moved[group] += r.quantity
        rows[group] += 1
        stores[group] |= {r.from_store_id, r.to_store_id}
    assert all(q <= surplus[k] for k, q in given.items()) and all(q <= need[k] for k, q in received.items())
    assert all(rows[g] < len(stores[g]) for g in rows)
    totals = defaultdict(lambda: [0, 0])
    for side, amounts in enumerate((need, surplus)):
        for (product, store), q in amounts.items():
            totals[product, area[store]][side] += q
    assert moved and dict(moved) == {g: min(t) for g, t in totals.items() if min(t)}
