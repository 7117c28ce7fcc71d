"""The sales summary restated from changed orders, and sales by the status in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import canonical, duck
from starmart.operators import accounts
from starmart.sources import read_star

SHOWN = ["region", "channel", "brand", "year", "month_name", "order_count", "total_revenue", "units_sold", "average_order_value"]


def test_orders_take_the_status_valid_on_their_day(spark, small):
    customers = read_star(spark, small).dim_customers.select("customer_id").distinct()
    later = F.col("customer_id") % 3 == 0
    opened, ended = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
    first = customers.where("customer_id % 7 > 0").select(
        "customer_id", F.lit("Active").alias("account_status"), F.lit(opened).alias("valid_from"), F.when(later, F.lit(ended)).alias("valid_to"))
    second = customers.where(later & (F.col("customer_id") % 2 == 0)).select(
        "customer_id", F.when(F.col("customer_id") % 4 == 0, "Inactive").alias("account_status"),
        F.lit(ended + dt.timedelta(1)).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    history = first.unionByName(second)
    con = duck(small)
    made = history.toPandas()
    con.register("made", made)
    con.execute("CREATE VIEW customer_history AS SELECT customer_id, account_status, valid_from::DATE AS valid_from, "
                "valid_to::DATE AS valid_to FROM made")
    found = accounts.sales_by_status_in_force(read_star(spark, small).fact_orders, history)
    expected = con.sql(accounts.SALES_BY_STATUS_IN_FORCE_SQL).fetchall()
    assert canonical(found.collect()) == canonical(expected)
    assert len({r[1:4] for r in expected}) > 4
