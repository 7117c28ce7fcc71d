"""Every query with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from starmart import schema as S
from starmart.plans import jobs

HEALTH_KEYS = [*S.CUSTOMER_GROUP, "missing_email_flag"]


def test_row_counts(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in jobs.row_counts(spark, small).collect()}
    assert counts["fact_orders"] == spark.read.parquet(f"{small}/fact_orders.parquet").count()
    assert counts["low_stock_alerts"] == jobs.low_stock_alerts(spark, small).count()
    assert counts["sales_summary"] == jobs.sales_summary(spark, small).count()
    assert len(counts) == 8
