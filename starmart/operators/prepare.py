"""Table-building transforms: dimensions from attributes, labels and prices from
keys, stock-count plans, and planted defects that prove the diagnostics fire.

Random choices come from ``uniform_draw``: a hash of a seed and the row's own
values.  A choice is therefore reproducible for a seed and independent of how
the input is split into files or partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions import uniform_draw
from starmart.operators.quality import CHECKS, quality_scorecard


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """A calendar with one row per day from the first to the last day that
    ``dates`` (any frame with a ``date_id`` column) covers: year, calendar
    quarter, month, full English month name and full weekday name."""
    bounds = dates.agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date_id"))
    return days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        F.month("date_id").alias("month"),
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.date_format("date_id", "EEEE").alias("day_of_week"),
    )


def build_store_dimension(stores: DataFrame) -> DataFrame:
    """One store per (region, brand) pair of the distinct non-NULL regions and
    brands, each sorted by exact string and numbered from 0: id is
    region_position x number_of_brands + brand_position + 1, the name is brand,
    a space and region; the channel is left NULL for the caller.

    Both attribute domains are small, so they travel as two sorted arrays in a
    single aggregated row and the pairs come from exploding them."""
    domains = stores.agg(F.sort_array(F.collect_set("region")).alias("regions"),
                         F.sort_array(F.collect_set("brand")).alias("brands"))
    by_region = domains.select(F.posexplode("regions").alias("r_pos", "region"), "brands")
    pairs = by_region.select("r_pos", "region", F.size("brands").alias("n_brands"),
                             F.posexplode("brands").alias("b_pos", "brand"))
    return pairs.select(
        (F.col("r_pos").cast(T.LongType()) * F.col("n_brands") + F.col("b_pos") + 1).alias("store_id"),
        F.concat_ws(" ", "brand", "region").alias("store_name"),
        "brand", "region",
        F.lit(None).cast(T.StringType()).alias("channel"),
    )


def derive_labels(customers: DataFrame) -> DataFrame:
    """Customer name and email derived from the id by fixed templates:
    'Customer ' and the id zero-padded to at least four digits (a minus sign
    stays in front), and 'customer<id>@example.com'.  Repeated rows are kept."""
    cid = F.col("customer_id")
    digits = F.abs(cid).cast(T.StringType())
    padded = F.when(F.length(digits) >= 4, digits).otherwise(F.lpad(digits, 4, "0"))
    sign = F.when(cid < 0, F.lit("-")).otherwise(F.lit(""))
    return customers.select(
        "customer_id",
        F.concat(F.lit("Customer "), sign, padded).alias("customer_name"),
        F.concat(F.lit("customer"), cid.cast(T.StringType()), F.lit("@example.com")).alias("email"),
    )


def line_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount), exact, rounded half away from zero
    to cents; NULL when any input is NULL or the result overflows decimal(10,2)."""
    gross = quantity.cast(T.DecimalType(10, 0)) * unit_price * (F.lit(1) - discount)
    return F.round(gross, 2).try_cast(S.MONEY)


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order re-priced from the catalogue: the list price (0.00 for an
    unknown or NULL product) and the discounted line total to the cent (NULL for
    unknown products or missing inputs).  Other columns are kept."""
    catalogue = products.select("product_id", F.col("unit_price").alias("__list_price"),
                                F.lit(True).alias("__known"))
    joined = orders.join(catalogue, "product_id", "left")
    known = F.col("__known").isNotNull()
    repriced = {
        "unit_price": F.when(known, F.col("__list_price")).otherwise(F.lit(0).cast(S.MONEY)),
        "total_amount": F.when(known, line_total(F.col("quantity"), F.col("__list_price"),
                                                 F.col("discount_pct"))),
    }
    return joined.select([repriced.get(c, F.col(c)).cast(f.dataType).alias(c)
                          for c, f in zip(orders.columns, S.FACT_ORDERS.fields)])


PRICE_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.store_id, o.product_id, o.customer_id, o.quantity,
       CASE WHEN p.product_id IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE p.unit_price END
           AS unit_price,
       o.discount_pct,
       CASE WHEN p.product_id IS NOT NULL THEN
           CAST(round(CAST(o.quantity AS DECIMAL(18,0)) * p.unit_price * (1 - o.discount_pct), 2)
                AS DECIMAL(10,2))
       END AS total_amount
FROM fact_orders o LEFT JOIN dim_products p ON o.product_id = p.product_id
"""


def _first_per_date(df: DataFrame, key: str, n: int, seed: int, tag: str) -> DataFrame:
    """Per snapshot date, the ``n`` rows with the smallest draw (ties by key).

    ``row_number() <= n`` plans with a per-task group limit before the shuffle,
    so each task sends at most n rows per date however large the input."""
    drawn = df.withColumn("__draw", uniform_draw(seed, tag, "snapshot_date", key))
    ranked = drawn.withColumn("__rank", F.row_number().over(
        Window.partitionBy("snapshot_date").orderBy("__draw", key)))
    return ranked.where(F.col("__rank") <= n).select("snapshot_date", key)


def weekly_snapshot_grid(stores: DataFrame, products: DataFrame, start: dt.date | str,
                         span: int = 90, step: int = 7, n_stores: int = 10,
                         n_products: int = 15, seed: int = 42) -> DataFrame:
    """Stock-count plan: for every date start, start + step, ... before
    start + span, a sample of stores and a sample of products, each without
    replacement, and every store-product pair of the two samples."""
    first = F.lit(start).cast("date")
    if span <= 0 or step <= 0:
        dates = F.array().cast("array<date>")
    else:
        dates = F.sequence(first, F.date_add(first, span - 1), F.make_dt_interval(F.lit(step)))
    schedule = F.explode(dates).alias("snapshot_date")
    store_rows = stores.select("store_id").distinct().select("store_id", schedule)
    product_rows = products.select("product_id").distinct().select("product_id", schedule)
    chosen_stores = _first_per_date(store_rows, "store_id", n_stores, seed, "grid-store")
    chosen_products = _first_per_date(product_rows, "product_id", n_products, seed, "grid-product")
    return chosen_stores.join(chosen_products, "snapshot_date").select(
        "snapshot_date", "store_id", "product_id")


def _orphan_choice(orders: DataFrame, rate: float, seed: int) -> Column:
    return uniform_draw(seed, "orphan-keys", *orders.columns) < F.lit(rate)


def inject_orphan_keys(orders: DataFrame, rate: float = 0.01, sentinel: int = 9999,
                       seed: int = 42) -> DataFrame:
    """Point a random share ``rate`` of orders at the nonexistent product
    ``sentinel``, with price 0.00 and a NULL total; other rows are unchanged."""
    chosen = _orphan_choice(orders, rate, seed)
    changes = {
        "product_id": F.when(chosen, F.lit(sentinel).cast(T.LongType())).otherwise(F.col("product_id")),
        "unit_price": F.when(chosen, F.lit(0).cast(S.MONEY)).otherwise(F.col("unit_price")),
        "total_amount": F.when(chosen, F.lit(None).cast(S.MONEY)).otherwise(F.col("total_amount")),
    }
    return orders.select([changes.get(c, F.col(c)).alias(c) for c in orders.columns])


def inject_duplicates(df: DataFrame, key: str = "order_id", n: int = 15, seed: int = 42) -> DataFrame:
    """All rows plus copies of ``n`` randomly chosen rows whose ``key`` becomes
    m + 1 ... m + n, with m the largest key.  The choice is a distributed top-n
    by draw, so only n rows ever leave the tasks."""
    others = [c for c in df.columns if c != key]
    drawn = df.withColumn("__draw", uniform_draw(seed, "duplicates", *df.columns))
    order = [F.col("__draw")] + [F.col(c).asc_nulls_first() for c in df.columns]
    picked = drawn.orderBy(*order).limit(n)
    largest = df.agg(F.max(key)).scalar()
    copies = picked.select(
        (largest + F.row_number().over(Window.orderBy(*order))).cast(df.schema[key].dataType).alias(key),
        *others)
    return df.unionByName(copies.select(df.columns))


def _null_choice(df: DataFrame, column: str, rate: float, seed: int) -> Column:
    return uniform_draw(seed, f"nulls:{column}", *df.columns) < F.lit(rate)


def inject_nulls(df: DataFrame, column: str = "email", rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Set ``column`` to NULL in a random share ``rate`` of rows."""
    chosen = _null_choice(df, column, rate, seed)
    blanked = F.when(chosen, F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return df.select([blanked.alias(c) if c == column else F.col(c) for c in df.columns])


def plant_and_detect(orders: DataFrame, products: DataFrame, customers: DataFrame,
                     orphan_rate: float = 0.01, sentinel: int = 9999, duplicates: int = 15,
                     null_rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Plant orphans, then duplicates, into the orders and blank emails of the
    customers; report each scorecard check before and after, with the number of
    rows the feeding injection changed or added."""
    planted_orders = inject_duplicates(inject_orphan_keys(orders, orphan_rate, sentinel, seed),
                                       "order_id", duplicates, seed)
    planted_customers = inject_nulls(customers, "email", null_rate, seed)

    unchanged_orphan = (F.col("product_id").eqNullSafe(F.lit(sentinel))
                        & F.col("unit_price").eqNullSafe(F.lit(0).cast(S.MONEY))
                        & F.col("total_amount").isNull())
    orphans_planted = orders.where(_orphan_choice(orders, orphan_rate, seed) & ~unchanged_orphan)
    emails_planted = customers.where(_null_choice(customers, "email", null_rate, seed)
                                     & F.col("email").isNotNull())
    copies = orders.limit(duplicates)
    planted = (orphans_planted.agg(F.count(F.lit(1)).alias("planted"))
               .select(F.lit("orphaned_products").alias("check_name"), "planted")
               .unionByName(copies.agg(F.count(F.lit(1)).alias("planted"))
                            .select(F.lit("duplicate_orders").alias("check_name"), "planted"))
               .unionByName(emails_planted.agg(F.count(F.lit(1)).alias("planted"))
                            .select(F.lit("missing_emails").alias("check_name"), "planted")))
    before = quality_scorecard(orders, products, customers).withColumnRenamed(
        "issue_count", "issue_count_before")
    after = quality_scorecard(planted_orders, products, planted_customers).withColumnRenamed(
        "issue_count", "issue_count_after")
    report = before.join(after, "check_name").join(planted, "check_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check_name"))
    return report.select(
        "check_name", "issue_count_before", "issue_count_after",
        F.coalesce(F.col("planted"), F.lit(0)).cast(T.LongType()).alias("planted"),
    ).orderBy(order)


BUILD_DATE_DIMENSION_SQL = """
WITH days AS (
    SELECT unnest(generate_series(MIN(date_id), MAX(date_id), INTERVAL 1 DAY)) AS d FROM dim_dates
)
SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, dayname(d) AS day_of_week
FROM days
"""

BUILD_STORE_DIMENSION_SQL = """
WITH r AS (
    SELECT region, row_number() OVER (ORDER BY region) - 1 AS r_pos
    FROM (SELECT DISTINCT region FROM dim_stores WHERE region IS NOT NULL) AS x
), b AS (
    SELECT brand, row_number() OVER (ORDER BY brand) - 1 AS b_pos
    FROM (SELECT DISTINCT brand FROM dim_stores WHERE brand IS NOT NULL) AS y
), n AS (
    SELECT COUNT(*) AS n_brands FROM b
)
SELECT CAST(r.r_pos * n.n_brands + b.b_pos + 1 AS BIGINT) AS store_id,
       b.brand || ' ' || r.region AS store_name, b.brand, r.region,
       CAST(NULL AS VARCHAR) AS channel
FROM r CROSS JOIN b CROSS JOIN n
"""

DERIVE_LABELS_SQL = """
SELECT customer_id,
       'Customer ' || CASE WHEN customer_id < 0 THEN '-' ELSE '' END
           || CASE WHEN length(CAST(abs(customer_id) AS VARCHAR)) >= 4
                   THEN CAST(abs(customer_id) AS VARCHAR)
                   ELSE lpad(CAST(abs(customer_id) AS VARCHAR), 4, '0') END AS customer_name,
       'customer' || CAST(customer_id AS VARCHAR) || '@example.com' AS email
FROM dim_customers
"""
