"""Spark session settings the library is tuned for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Streaming state keeps every key ever seen (no watermark can drop late
# duplicates), so it lives in RocksDB on local disk rather than on the heap,
# and checkpoints only the changes of each micro-batch. All partitions of an
# executor share one bounded cache, and nothing is looked up just to count keys.
STREAMING_STATE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions (one store takes a tenth of all orders) and
# coalesces small shuffle partitions; timestamps are pinned to UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **STREAMING_STATE_CONF,
}


def create_session(master: str | None = None, app_name: str = "starmart",
                   shuffle_partitions: int | None = None,
                   extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or, failing
    that, the folder given to ``SparkContext.setCheckpointDir``).

    Stored tables, streaming checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor.  The library never invents a local
    folder: one of the two settings must be present.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running stored jobs")
    return folder.rstrip("/")
