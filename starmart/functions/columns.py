"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_MASK = 0xFFFFFFFF


def priced(orders: DataFrame) -> DataFrame:
    """Orders that carry a total.  Only these count in the sales reports; a zero
    or negative total is still priced."""
    return orders.where(F.col("total_amount").isNotNull())


def decimal_quotient(numerator: Column, denominator: Column, scale: int,
                     dtype: T.DecimalType) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    decimals; NULL when the denominator is zero or NULL.

    Spark divides decimals exactly to at least 15 decimals before rounding, so
    no quotient of these sums can be mis-rounded by the two-step rounding."""
    denom = denominator.cast(T.DecimalType(20, 0))
    return (F.when(denominator != 0, F.round(numerator / denom, scale))
            .cast(dtype))


def key_text(column: Column) -> Column:
    """A key written as text: integers in plain digits, dates as yyyy-MM-dd."""
    return column.cast(T.StringType())


def uniform_draw(seed: int, tag: str, *columns: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each row.

    It is a hash of the seed, a tag naming the purpose and the given columns, so
    it depends only on the row's values: the same on every run and however the
    input is split into partitions or files."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    hashed = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return (F.pmod(hashed, F.lit(LONG_MASK + 1)).cast(T.DoubleType())
            / F.lit(float(LONG_MASK + 1)))


def ascending_nulls_first(names: Iterable[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def top_k(df: DataFrame, by: str, k: int, tie_breakers: Iterable[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, descending, ties broken by
    ``tie_breakers`` ascending with NULLs first.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k
    (TakeOrderedAndProject): every task keeps its own k best rows, so no full
    sort or shuffle of the input happens."""
    return df.orderBy(F.col(by).desc_nulls_last(), *ascending_nulls_first(tie_breakers)).limit(k)


def latest_by(df: DataFrame, keys: Iterable[str], order: Iterable[str]) -> DataFrame:
    """One row per ``keys`` group, all columns kept: the row greatest by the
    ``order`` columns compared left to right, a NULL losing to any value.

    Built on ``max`` over a struct, which combines inside each task before the
    shuffle, so even a group holding a third of all rows is never gathered into
    one task."""
    order = list(order)
    others = [c for c in df.columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select([F.col("__best")[c].alias(c) for c in df.columns])


_ORDER_KEY = T.DecimalType(38, 0)


def latest_by_date_and_id(df: DataFrame, keys: Iterable[str], date_column: str,
                          id_column: str) -> DataFrame:
    """One row per ``keys`` group, all columns kept: the row with the latest
    ``date_column`` (a NULL date losing to any date), then the largest
    ``id_column``, which must be unique.

    The date and id are packed into one exact decimal, days since year one
    above 2^64 ids, so every column is picked with ``max_by`` over fixed-width
    buffers: a hash aggregation that combines inside each task before the
    shuffle, with no per-task sort."""
    keys = list(keys)
    days = F.datediff(F.col(date_column), F.lit("0001-01-01").cast("date")) + 1
    order = (F.coalesce(days, F.lit(0)).cast(_ORDER_KEY) * F.lit(str(2 ** 64)).cast(_ORDER_KEY)
             + F.col(id_column).cast(_ORDER_KEY) + F.lit(str(2 ** 63)).cast(_ORDER_KEY))
    picked = [F.max_by(c, "__order").alias(c) for c in df.columns if c not in keys]
    return df.withColumn("__order", order).groupBy(*keys).agg(*picked).select(df.columns)
