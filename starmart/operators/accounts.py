"""Customer accounts: sales by the status that was in force, and accounts of one company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import priced
from starmart.functions.graph import connected_components
from starmart.functions.stored import store
from starmart.operators.reports import REVENUE


def sales_by_status_in_force(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and revenue per month, by the status a customer had on the day of the order and
    by today's. ``history`` has versions with ``valid_from`` and ``valid_to`` (NULL while
    current) that do not overlap. Orders without a version on their day have ``on_record`` 0.

    Each customer's few versions are folded into one row, so an order meets one row at most
    and picks its version there; the join can split the orders of the counter-sales account."""
    version = F.struct("valid_from", "valid_to", "account_status")
    customers = history.groupBy("customer_id").agg(
        F.collect_list(version).alias("versions"),
        F.max(F.when(F.col("valid_to").isNull(), F.struct("valid_from", "account_status"))).alias("current"))
    then = F.get(F.filter("versions", lambda v: (v["valid_from"] <= F.col("order_date"))
                          & (v["valid_to"].isNull() | (v["valid_to"] >= F.col("order_date")))), 0)
    lines = priced(orders).select("order_id", "order_date", "customer_id", "total_amount").join(customers, "customer_id", "left")
    return lines.select(
        "order_id", "total_amount", F.trunc("order_date", "month").alias("order_month"), then.alias("then"),
        F.col("current.account_status").alias("status_now")) \
        .groupBy("order_month", F.col("then").isNotNull().cast("int").alias("on_record"),
                 F.col("then.account_status").alias("status_then"), "status_now") \
        .agg(F.countDistinct("order_id").alias("order_count"), F.sum("total_amount").cast(REVENUE).alias("total_revenue"))


SALES_BY_STATUS_IN_FORCE_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS order_month, (h.customer_id IS NOT NULL)::INTEGER AS on_record,
       h.account_status AS status_then, c.account_status AS status_now, count(DISTINCT o.order_id) AS order_count,
       sum(o.total_amount)::DECIMAL(20, 2) AS total_revenue
FROM fact_orders o
LEFT JOIN customer_history h ON h.customer_id = o.customer_id AND o.order_date >= h.valid_from
                            AND (h.valid_to IS NULL OR o.order_date <= h.valid_to)
LEFT JOIN customer_history c ON c.customer_id = o.customer_id AND c.valid_to IS NULL
WHERE o.total_amount IS NOT NULL
GROUP BY ALL
"""


def even_text(column: str) -> Column:
    """Lower case, without outer blanks, inner runs of blanks as one; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(column)), " +", " "), F.lit(""))


def name_pieces(name: Column) -> Column:
    """The distinct runs of three successive characters; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(name, at, F.lit(3))))


def similar_names(names: DataFrame, percent: int) -> DataFrame:
    """Pairs of ids (``a``, ``b``) of rows (id, domain, name) with one domain whose names share
    at least ``percent`` of all distinct pieces of both.

    Such names also share one of their rarest pieces: of n pieces, all but ``percent`` n / 100
    rounded up, and one more. Only rows that agree on one of those and the domain meet, so a
    domain of many accounts is not compared with itself as a whole."""
    pieces = names.select("id", "domain", F.explode(name_pieces(F.col("name"))).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    ranked = store(pieces.join(counts, "piece").groupBy("id", "domain")
                   .agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("pieces"))
                   .select("id", "domain", F.transform("pieces", lambda p: p["piece"]).alias("pieces")), "name-pieces")
    size = F.size("pieces")
    rarest = F.slice("pieces", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    keyed = ranked.select("id", "domain", F.explode(rarest).alias("piece"), size.alias("size"))
    a, b = keyed.alias("a"), keyed.alias("b")
    sizes_fit = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    met = a.join(b, ["domain", "piece"]).where((F.col("a.id") < F.col("b.id")) & sizes_fit) \
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    both = met.join(ranked.select(F.col("id").alias("a"), F.col("pieces").alias("of_a")), "a") \
        .join(ranked.select(F.col("id").alias("b"), F.col("pieces").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent).select("a", "b")


def link_customer_accounts(customers: DataFrame, percent: int = 70) -> DataFrame:
    """For each customer id the smallest id of its company.

    Records belong together if they have one id, one name, or one email domain and similar
    names (``similar_names``), and so do those that chains of such records lead to. Case and
    blanks do not matter; missing names and domains match nothing. Records of one name are
    reduced to one before names are compared, so copies cost nothing."""
    email = even_text("email")
    domain = F.when(F.contains(email, F.lit("@")), F.nullif(F.substring_index(email, "@", -1), F.lit("")))
    records = store(customers.select("customer_id", even_text("customer_name").alias("name"), domain.alias("domain")).distinct(), "accounts")
    first = store(records.where("name is not null").groupBy("name").agg(F.min("customer_id").alias("id")), "names")
    same_name = records.join(first, "name").select(F.col("customer_id").alias("a"), F.col("id").alias("b"))
    # A name of several domains is compared in each; its records are linked already.
    named = records.where("domain is not null").select("name", "domain").distinct().join(first, "name")
    named = store(named.withColumn("customer", F.col("id")).withColumn("id", F.xxhash64("name", "domain")), "named")
    owner = named.select("id", "customer")
    alike = similar_names(named.select("id", "domain", "name"), percent)
    similar = alike.join(owner.select(F.col("id").alias("a"), F.col("customer").alias("one")), "a") \
        .join(owner.select(F.col("id").alias("b"), F.col("customer").alias("other")), "b").select("one", "other")
    company = connected_components(same_name.union(similar))
    return records.select("customer_id").distinct().join(company.withColumnRenamed("node", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("company_id"))
