"""Laws that tie the reports together, checked on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from starmart.plans import jobs
from starmart.sources import read_star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_agree_on_revenue(spark, small):
    figures = {r["source"]: r for r in jobs.revenue_reconciliation(spark, small).collect()}
    assert figures["orders"]["difference"] == 0
    assert figures["sales_by_region"]["difference"] == 0
    assert figures["sales_by_category"]["difference"] == 0
    star = read_star(spark, small)
    priced = star.fact_orders.where(F.col("total_amount").isNotNull())
    outside = priced.where(~F.col("order_date").between("2023-01-01", "2025-12-31")
                           | F.col("order_date").isNull()).agg(F.sum("total_amount")).first()[0] or 0
    assert figures["sales_summary_full"]["difference"] == -outside
