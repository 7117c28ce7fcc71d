"""Customer counts from daily sketches stay within five percent of exact ones."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck
from starmart.operators import audience
from starmart.plans import jobs
from starmart.sources import read_star

ACTIVE_CUSTOMERS_SQL = """
SELECT d.date_id, s.region, count(DISTINCT o.customer_id) AS customers
FROM (SELECT DISTINCT date_id FROM dim_dates) d
JOIN (SELECT DISTINCT order_date, store_id, customer_id FROM fact_orders WHERE total_amount IS NOT NULL AND customer_id IS NOT NULL) o
  ON o.order_date BETWEEN d.date_id - INTERVAL 27 DAY AND d.date_id
LEFT JOIN dim_stores s ON o.store_id = s.store_id
GROUP BY d.date_id, s.region
"""


def test_every_day_and_region_is_close_to_the_exact_count(spark, small):
    exact = {r[:2]: r[2] for r in duck(small).sql(ACTIVE_CUSTOMERS_SQL).fetchall()}
    found = {tuple(r)[:2]: r["active_customers"] for r in jobs.active_customers_by_region(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - count) <= 0.05 * count for key, count in exact.items())


def test_other_periods_and_stores_from_the_same_figures(spark, small):
    figures = audience.daily_customers(read_star(spark, small).fact_orders).where("store_id % 2 = 0")
    exact = duck(small).sql("SELECT count(DISTINCT customer_id) FROM fact_orders WHERE total_amount IS NOT NULL AND store_id % 2 = 0 "
                            "AND order_date BETWEEN '2024-03-05' AND '2024-09-17'").fetchall()[0][0]
    assert audience.customers_between(figures, "2024-03-05", "2024-09-17").first()[0] == pytest.approx(exact, rel=0.05)
    assert audience.customers_between(figures, "1990-01-01", "1990-12-31").first()[0] == 0


def test_odd_rows(spark):
    day = dt.date(2025, 1, 1)
    orders = spark.createDataFrame([
        (day, 1, 7, 1), (day, 1, 7, 1), (day, 1, None, 1), (None, 1, 8, 1), (day, 1, 9, None), (day, 5, 7, 1),
        (day - dt.timedelta(27), 1, 10, 1), (day - dt.timedelta(28), 1, 11, 1)],
        "order_date date, store_id long, customer_id long, total_amount int")
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "store_id long, region string")
    dates = spark.createDataFrame([(day,), (day,)], "date_id date")
    found = audience.active_customers_by_region(audience.daily_customers(orders), stores, dates).collect()
    assert {(r["region"], round(r["active_customers"])) for r in found} == {("North", 2), (None, 1)} and len(found) == 2
    assert audience.active_customers_by_region(audience.daily_customers(orders.limit(0)), stores, dates).count() == 0
