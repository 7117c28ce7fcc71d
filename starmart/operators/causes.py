"""Causes of faulty orders: the few stores, products, customers, months, quantities and
discounts, alone or combined, where faults pile up.

A segment must hold a fixed share of all faults of its kind, so for each choice of columns
only that many segments can qualify. Values too rare for that are dropped before columns are
combined; what is compared afterwards stays small however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.stored import store

ATTRIBUTES = ("order_month", "store_id", "product_id", "customer_id", "quantity", "discount_pct")
FAULTS = ("orphaned_products", "null_totals", "duplicate_orders")
WHOLE = "decimal(38,0)"  # products of two row counts can pass 64 bits


def faults_by_attributes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Number of rows for each combination of the attributes, in all (``row_count``) and with
    each kind of fault: an unknown product, no total, or further rows with the same business
    key.

    Equal rows are counted first, so the window over a business key only sees its few
    discounts."""
    lines = orders.groupBy(*S.DUPLICATE_KEY, "discount_pct").agg(F.count("*").alias("row_count"))
    copies = F.sum("row_count").over(Window.partitionBy(*S.DUPLICATE_KEY))
    n = F.col("row_count")
    combined = (lines.withColumn("copies", copies)
                .groupBy(F.trunc("order_date", "month").alias("order_month"), *ATTRIBUTES[1:])
                .agg(F.sum(n).alias("row_count"), F.sum(F.when(F.col("total_amount").isNull(), n).otherwise(0)).alias("null_totals"),
                     F.sum(F.when(F.col("copies") > 1, n).otherwise(0)).alias("duplicate_orders")))
    known = products.select("product_id", F.lit(True).alias("known")).distinct()
    return combined.join(known, "product_id", "left").select(
        *ATTRIBUTES, n, F.when(F.col("known").isNull(), n).otherwise(0).alias("orphaned_products"), "null_totals", "duplicate_orders")


def _parts(conditions: Column) -> Column:
    """Every choice of one or more of the conditions, in their order."""
    choices = F.sequence(F.lit(1), (F.pow(F.lit(2), F.size(conditions)) - 1).cast("int"))
    return F.transform(choices, lambda chosen: F.filter(
        conditions, lambda _, at: (chosen / F.pow(F.lit(2), at)).cast("int") % 2 == 1))


def explain_quality_faults(orders: DataFrame, products: DataFrame, one_in: int = 20, excess: int = 5) -> DataFrame:
    """Segments with at least one in ``one_in`` faults of a kind and at least ``excess`` times
    the usual share of faulty rows: ``check_name``, ``segment`` (its conditions as text),
    ``faulty_rows`` and ``row_count``.

    A segment is left out if fewer of its conditions name a suspect segment already. NULL is
    a value like others. A kind without faults, and an empty table, give no rows."""
    rows = store(faults_by_attributes(orders, products), "faults")
    totals = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("row_count", *FAULTS))).first()
    found = [check for check in FAULTS if totals[check]]
    enough = {check: -(-totals[check] // one_in) for check in found}

    def frequent(column: str) -> Column:
        """The condition on this column if its value has enough faults of some kind, else NULL.
        At most ``one_in`` values per kind have."""
        sums = rows.where(" + ".join(FAULTS) + " > 0").groupBy(column).agg(*(F.sum(c).alias(c) for c in FAULTS))
        often = [r[0] for r in sums.where(" or ".join(f"{c} >= {n}" for c, n in enough.items()) or "false").select(column).collect()]
        value = F.col(column)
        kept = value.isin([v for v in often if v is not None]) | (value.isNull() & F.lit(None in often))
        return F.when(kept, F.concat(F.lit(f"{column}="), F.coalesce(value.cast("string"), F.lit("NULL"))))

    conditions = F.array_compact(F.array(*(frequent(c) for c in ATTRIBUTES)))
    counts = ("row_count", *FAULTS)
    patterns = rows.groupBy(conditions.alias("conditions")).agg(*(F.sum(c).alias(c) for c in counts)).where(F.size("conditions") > 0)
    segments = (patterns.select(F.explode(_parts(F.col("conditions"))).alias("conditions"), *counts)
                .groupBy("conditions").agg(*(F.sum(c).alias(c) for c in counts)))
    checks = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("faulty_rows"), F.lit(enough.get(c)).cast("long").alias("enough"),
                                F.lit(totals[c]).cast("long").alias("all_faulty")) for c in FAULTS))
    judged = segments.select("conditions", "row_count", F.inline(checks))
    usual = F.col("all_faulty").cast(WHOLE) * F.col("row_count").cast(WHOLE) * excess
    suspect = store(judged.where((F.col("faulty_rows") >= F.col("enough"))
                                 & (F.col("faulty_rows").cast(WHOLE) * F.lit(totals["row_count"]).cast(WHOLE) >= usual)), "suspects")
    simpler = suspect.select("check_name", "conditions", F.explode(_parts(F.col("conditions"))).alias("part")).where("part <> conditions")
    explained = simpler.join(suspect.select("check_name", F.col("conditions").alias("part")), ["check_name", "part"]) \
        .select("check_name", "conditions").distinct()
    return suspect.join(explained, ["check_name", "conditions"], "left_anti").select(
        "check_name", F.array_join("conditions", ", ").alias("segment"), "faulty_rows", "row_count")


_CONDITIONS = ", ".join(
    f"CASE WHEN grouping({c}) = 0 THEN '{c}=' || coalesce(CAST({c} AS VARCHAR), 'NULL') END" for c in ATTRIBUTES)
_SUSPECTS = " UNION ALL ".join(
    f"SELECT '{c}' AS check_name, conditions, {c} AS faulty_rows, row_count FROM segments, totals "
    f"WHERE {c} > 0 AND {c} * 20 >= all_{c} AND {c} * all_rows >= 5 * all_{c} * row_count" for c in FAULTS)

EXPLAIN_QUALITY_FAULTS_SQL = f"""
WITH marked AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, store_id, product_id, customer_id, quantity, discount_pct,
           CAST(product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products) AS INT) AS orphaned_products,
           CAST(total_amount IS NULL AS INT) AS null_totals,
           CAST(count(*) OVER (PARTITION BY {", ".join(S.DUPLICATE_KEY)}) > 1 AS INT) AS duplicate_orders
    FROM fact_orders
), totals AS (
    SELECT count(*) AS all_rows, {", ".join(f"sum({c}) AS all_{c}" for c in FAULTS)} FROM marked
), segments AS (
    SELECT list_filter([{_CONDITIONS}], lambda x: x IS NOT NULL) AS conditions, count(*) AS row_count,
           {", ".join(f"sum({c}) AS {c}" for c in FAULTS)}
    FROM marked GROUP BY CUBE ({", ".join(ATTRIBUTES)})
), suspects AS ({_SUSPECTS})
SELECT check_name, array_to_string(conditions, ', ') AS segment, CAST(faulty_rows AS BIGINT) AS faulty_rows, row_count
FROM suspects s
WHERE len(conditions) > 0 AND NOT EXISTS (
    SELECT 1 FROM suspects t WHERE t.check_name = s.check_name AND len(t.conditions) BETWEEN 1 AND len(s.conditions) - 1
                               AND list_has_all(s.conditions, t.conditions))
"""
