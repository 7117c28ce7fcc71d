"""Marking rows of a large table by a set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_parent(df: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` matches no ``parents[parent_column]``; a
    NULL never matches.

    Meant for ``df`` already reduced to one row per key.  A left-anti join would
    be pushed below that reduction by the optimizer and join every raw row; a
    left join with a NULL test stays where it is written, so the join sees one
    row per distinct key."""
    marked = parents.select(F.col(parent_column).alias(column), F.lit(True).alias("__parent")).distinct()
    return df.join(marked, column, "left").where(F.col("__parent").isNull()).drop("__parent")


def flag_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: whether ``column`` is one of the key
    values (NULL matching NULL).  The keys stay a lazy plan, so a later run sees
    those of its own time; Spark sends few keys to every task and shuffles many."""
    key_set = keys.select(F.col(key_column).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(key_set, df[column].eqNullSafe(key_set["__key"]), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__key", "__hit")
