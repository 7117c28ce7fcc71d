"""Intermediate results kept in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import shared_folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the cluster's shared folder."""
    return f"{shared_folder(spark)}/work/{purpose}-{uuid.uuid4().hex}"


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet to the shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without computing
    ``frame`` again, and several readers share one computation."""
    spark = frame.sparkSession
    path = work_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
