"""Shared helpers on small rows built in the test, including NULL keys, repeated
keys and ties; every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.functions import decimal_quotient, latest_by, top_k, uniform_draw
from starmart.functions.columns import latest_by_date_and_id
from starmart.functions.keys import flag_keys, without_parent

FACTS = [(1, 10), (2, 11), (3, None), (4, 12), (5, 10), (6, None)]


def _facts(spark):
    return spark.createDataFrame(FACTS, "row_id long, key long")


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "key long")


def _ids(df):
    return sorted(r["row_id"] for r in df.collect())


def test_key_flags_follow_the_keys(spark):
    facts = _facts(spark)
    flags = {r["row_id"]: r["hit"] for r in flag_keys(facts, "key", _keys(spark, [11, None, 11]), "key", "hit").collect()}
    assert flags == {row_id: key in (11, None) for row_id, key in FACTS}


def test_without_parent_keeps_one_row_per_key_even_with_repeated_parents(spark):
    counts = spark.createDataFrame([(10, 2), (11, 1), (None, 2), (13, 5)], "key long, n long")
    parents = spark.createDataFrame([(10,), (10,), (11,)], "id long")
    missing = {(r["key"], r["n"]) for r in without_parent(counts, "key", parents, "id").collect()}
    assert missing == {(None, 2), (13, 5)}


def test_latest_by_prefers_known_dates_then_larger_ids(spark):
    day = dt.date
    counts = spark.createDataFrame([
        (1, day(2025, 1, 6), 7, 100, 5),
        (2, day(2025, 1, 13), 7, 100, 6),
        (3, day(2025, 1, 13), 7, 100, 9),
        (4, None, 7, 100, 1),
        (5, None, 8, None, 2),
        (6, None, 8, None, 3),
    ], "inventory_id long, snapshot_date date, store_id long, product_id long, on_hand int")
    latest = {(r["store_id"], r["product_id"]): r["inventory_id"]
              for r in latest_by(counts, ["store_id", "product_id"], ["snapshot_date", "inventory_id"]).collect()}
    assert latest == {(7, 100): 3, (8, None): 6}
    packed = latest_by_date_and_id(counts, ["store_id", "product_id"], "snapshot_date", "inventory_id")
    assert sorted(map(tuple, packed.collect()), key=repr) == sorted(
        map(tuple, latest_by(counts, ["store_id", "product_id"], ["snapshot_date", "inventory_id"]).collect()),
        key=repr)


def test_decimal_quotient_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([(D("0.05"), 2), (D("-0.05"), 2), (D("1.00"), 3), (D("5.00"), 0)],
                                 "num decimal(20,2), den long")
    result = [r["q"] for r in rows.select(
        decimal_quotient(F.col("num"), F.col("den"), 2, "decimal(10,2)").alias("q")).collect()]
    assert result == [D("0.03"), D("-0.03"), D("0.33"), None]


def test_draws_depend_only_on_row_values(spark):
    rows = spark.range(2000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    one = {(r["a"], r["b"]): r["d"] for r in rows.select("a", "b", uniform_draw(42, "t", "a", "b").alias("d")).collect()}
    other = {(r["a"], r["b"]): r["d"] for r in
             rows.repartition(7).select("a", "b", uniform_draw(42, "t", "a", "b").alias("d")).collect()}
    assert one == other
    assert all(0.0 <= d < 1.0 for d in one.values())
    assert 0.4 < sum(one.values()) / len(one) < 0.6


def test_top_k_breaks_ties_by_the_group_columns(spark):
    report = spark.createDataFrame([(D("5.00"), "b"), (D("5.00"), None), (D("7.00"), "z"), (D("5.00"), "a")],
                                   "total_revenue decimal(20,2), region string")
    assert [r["region"] for r in top_k(report, "total_revenue", 3, ["region"]).collect()] == ["z", None, "a"]
