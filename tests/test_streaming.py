"""Streaming jobs over files that arrive in two deliveries, with a restart in
between, end equal to the batch results."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.session import shared_folder
from starmart.sources import read_star
from starmart.sources.warehouse import Warehouse
from starmart.streaming import orders as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _deliveries(df, parts=4):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == k) for k in (2, 0, 3, 1)]


def _run(spark, table_df, table, start):
    root = f"{shared_folder(spark)}/tests/stream-{uuid.uuid4().hex}"
    landing = f"{root}/landing"
    warehouse = Warehouse(spark, f"{root}/warehouse")
    slices = _deliveries(table_df)
    for delivery in (slices[:2], slices[2:]):
        for part in delivery:
            part.coalesce(1).write.mode("append").parquet(landing)
        stream = streams.file_stream(spark, landing, table, max_files_per_trigger=1)
        start(stream, root, warehouse).awaitTermination()
    return root, warehouse


def test_dedup_passes_each_distinct_row_once(spark, tiny):
    star = read_star(spark, tiny)
    root, _ = _run(spark, star.fact_orders, "fact_orders", lambda s, root, w: streams.append_to_folder(
        streams.distinct_orders(s), f"{root}/out", f"{root}/cp"))
    assert _rows(spark.read.parquet(f"{root}/out")) == _rows(star.fact_orders.distinct())


def test_state_is_kept_on_disk_whatever_the_session_uses(spark, tiny):
    setting = "spark.sql.streaming.stateStore.providerClass"
    usual = spark.conf.get(setting)
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(setting, on_heap)
    try:
        root, _ = _run(spark, read_star(spark, tiny).fact_orders, "fact_orders", lambda s, root, w: streams.append_changes(
            streams.duplicate_groups(s), f"{root}/changes", f"{root}/cp"))
        assert spark.conf.get(setting) == on_heap
    finally:
        spark.conf.set(setting, usual)
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{root}/cp/offsets/0", wholetext=True).first()[0]


def _held_keys(spark, checkpoint):
    """Files in which a stream keeps a state of every key."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(checkpoint).select("path")
    return [row.path for row in found.collect() if "/state/" in row.path]


def test_a_repeated_run_replaces_only_what_it_added_itself(spark, warehouse):
    for run, ids in (("a", 3), ("b", 5), ("b", 4)):
        warehouse.add("ids", spark.range(ids), run)
    assert _rows(warehouse.read_added("ids", "id long")) == sorted([(i,) for i in [*range(3), *range(4)]], key=repr)
    assert warehouse.read_added("ids", "id long", but_run="b").count() == 3
    assert warehouse.read_added("none", "id long").count() == 0


def test_orders_delivered_again_pass_once_without_a_state_of_every_row(spark):
    # Orders made up for the test; the second delivery repeats rows of the first, NULLs included.
    first = spark.range(40).selectExpr(
        "id order_id", "if(id % 7 = 0, null, date'2025-01-01' + cast(id as int)) order_date", "id % 3 store_id",
        "id product_id", "if(id % 5 = 0, null, id) customer_id", "1 quantity", "cast(2 as decimal(10,2)) unit_price",
        "cast(null as decimal(4,2)) discount_pct", "cast(2 as decimal(10,2)) total_amount")
    second = first.where("order_id < 20").unionByName(first.where("order_id < 9").withColumn("quantity", F.lit(2)))
    root = f"{shared_folder(spark)}/tests/stream-{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, f"{root}/warehouse")
    for delivery in (first, second.unionByName(second)):
        delivery.write.mode("append").parquet(f"{root}/landing")
        stream = streams.file_stream(spark, f"{root}/landing", "fact_orders")
        streams.pass_on_once(stream, warehouse, "orders", f"{root}/cp").awaitTermination()
    assert not _held_keys(spark, f"{root}/cp")
    assert _rows(warehouse.read_added("orders", S.FACT_ORDERS)) == _rows(first.unionByName(second).distinct())
