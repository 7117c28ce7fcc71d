"""Repairing the star: one spelling per value, restored order totals, no repeated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.operators.prepare import line_total
from starmart.plans.concurrency import run_concurrently
from starmart.sources import Star
from starmart.sources.warehouse import Warehouse

# Text columns whose values are names shared by many rows.
SHARED_NAMES = ("brand", "region", "channel", "category")


def trimmed(text: Column) -> Column:
    """``text`` without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def common_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """The commonest spelling of each shared name that is written in several ways, as
    (column, lower, spelling), over all tables; ties go to the smallest by code point."""
    used = [df.select(F.lit(c).alias("column"), trimmed(F.col(c)).alias("value"))
            for df in tables.values() for c in df.columns if c in SHARED_NAMES]
    counts = reduce(DataFrame.unionByName, used).where("value is not null").groupBy("column", "value").count()
    best = F.min(F.struct((-F.col("count")).alias("rank"), "value"))
    return (counts.groupBy("column", F.lower("value").alias("lower")).agg(best["value"].alias("spelling"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))


def repair(name: str, df: DataFrame, spellings: DataFrame, products: DataFrame) -> DataFrame:
    """``df`` with a struct column ``given`` of its rows as they were, and repaired columns."""
    texts = [f.name for f in S.TABLES[name].fields if isinstance(f.dataType, T.StringType)]
    fixed = df.select(F.struct(*df.columns).alias("given"), *[trimmed(F.col(c)).alias(c) if c in texts else c for c in df.columns])
    for column in texts:
        if column in SHARED_NAMES:
            known = spellings.where(F.col("column") == column).select(F.col("lower").alias("__lower"), "spelling")
            fixed = fixed.join(known, F.lower(column) == F.col("__lower"), "left") \
                .withColumn(column, F.coalesce("spelling", column)).drop("__lower", "spelling")
    if name == "dim_customers":
        plain = F.lower(F.replace("account_status", F.lit(" "), F.lit("")))
        meant = F.coalesce(*[F.when(plain == s.lower(), s) for s in S.ACCOUNT_STATUSES], F.col("account_status"))
        fixed = fixed.withColumn("account_status", meant)
    if name == "fact_orders":
        catalogue = products.select("product_id").distinct().withColumn("__known", F.lit(True))
        total = line_total(F.col("quantity"), F.col("unit_price"), F.coalesce("discount_pct", F.lit(0).cast("decimal(4,2)")))
        fixed = fixed.join(catalogue, "product_id", "left").withColumn(
            "total_amount", F.coalesce("total_amount", F.when(F.col("__known"), total))).drop("__known")
    return fixed.select("given", *df.columns)


def changes(name: str, repaired: DataFrame) -> DataFrame:
    """How many rows had one value of a column replaced by another."""
    checked = [f.name for f in S.TABLES[name].fields if isinstance(f.dataType, T.StringType) or f.name == "total_amount"]
    cells = F.array(*[F.when(~F.col(f"given.{c}").eqNullSafe(F.col(c)), F.struct(
        F.lit(c).alias("column_name"), F.col(f"given.{c}").cast("string").alias("old_value"),
        F.col(c).cast("string").alias("new_value"))) for c in checked])
    return (repaired.select(F.explode(F.array_compact(cells)).alias("cell"))
            .groupBy(F.lit(name).alias("table_name"), "cell.column_name", "cell.old_value", "cell.new_value")
            .agg(F.count("*").alias("row_count")))


def clean_star(warehouse: Warehouse, star: Star) -> DataFrame:
    """Store all six tables repaired, by one commit, and report what changed.

    Text loses outer spaces, and empty text becomes NULL. Brands, regions, channels and
    categories take their commonest spelling, account statuses their declared one. Missing
    order totals of known products are computed from the line. Rows then equal in all
    columns are kept once. The report has a row per table, column, old and new value; one
    without a column counts the repeated rows that a table lost."""
    tables = star.tables()
    spellings = common_spellings(tables)
    repaired = {name: repair(name, df, spellings, star.dim_products) for name, df in tables.items()}
    staged = run_concurrently({name: (lambda n=name: warehouse.stage(n, repaired[n].drop("given").distinct())) for name in tables})
    warehouse.commit(list(staged.values()))
    has_text = [name for name in tables if name != "fact_inventory"]
    report = reduce(DataFrame.unionByName, [changes(name, repaired[name]) for name in has_text])
    for name, df in tables.items():
        dropped = df.agg((F.count("*") - staged[name]["rows"]).alias("row_count")).where("row_count > 0")
        report = report.unionByName(dropped.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
    return report
