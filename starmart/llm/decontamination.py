"""Benchmark passages inside training texts, found by winnowing.

From both sides, the smallest hash in every window of neighbouring k-grams is kept. A run
of ``span`` equal words holds one whole window on either side, so both sides keep the same
hash of it: no shared run of that length is missed. Matching hashes only name places: the
windows around them are then compared word by word with those of the benchmark, each
distinct one once. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.stored import store
from starmart.llm.shared import numbered

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything but ASCII letters and digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for a null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), lambda w: w != "")


def loose_words_of(text: Column) -> Column:
    """Like ``words_of`` but with all letters in lower case: quicker, the same number of
    words, and equal wherever ``words_of`` is equal. Good for finding candidates."""
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ")))
    return F.filter(F.split(plain, BETWEEN_WORDS), lambda w: w != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it,
    also inside its own lambda functions."""
    return F.get(F.transform(F.array(value), body), 0)


def _gram_hashes(hashes: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on."""
    from_here = F.transform(hashes, lambda x, i: F.xxhash64(F.lit(size), x, *(F.get(hashes, i + j) for j in range(1, size))))
    return F.slice(from_here, 1, F.greatest(F.size(hashes) - size + 1, F.lit(0)))


def _least_in_windows(values: Column, window: int) -> Column:
    """The smallest value of every window of neighbours, each once."""
    from_here = F.transform(values, lambda x, i: F.least(x, *(F.get(values, i + j) for j in range(1, window))))
    return F.array_distinct(F.slice(from_here, 1, F.greatest(F.size(values) - window + 1, F.lit(0))))


def prints_of(hashes: Column, span: int, gram: int, short: list[int]) -> Column:
    """The winnowed k-gram hashes of a text, given those of its words, and for each length in
    ``short`` the hashes of all runs of that many words."""
    winnowed = _let(_gram_hashes(hashes, gram), lambda grams: _least_in_windows(grams, span - gram + 1))
    return F.array_distinct(F.concat(winnowed, *(_gram_hashes(hashes, n) for n in short)))


def placed_prints_of(hashes: Column, span: int, gram: int, short: list[int]) -> Column:
    """Like ``prints_of``, but each print with all its places, and there the first and last
    start of the windows that hold it and their length in words."""
    winnowed = _let(_gram_hashes(hashes, gram), lambda grams: _near_least(grams, span - gram + 1))
    whole = F.transform(winnowed, lambda p: F.struct(p["hash"].alias("hash"), F.greatest(p["at"] - (span - gram), F.lit(0)).alias("from"),
                                                     p["at"].alias("to"), F.lit(span).alias("length")))

    def runs(n: int) -> Column:
        return F.transform(_gram_hashes(hashes, n), lambda x, i: F.struct(
            x.alias("hash"), i.alias("from"), i.alias("to"), F.lit(n).alias("length")))

    return F.concat(whole, *map(runs, short))


def _near_least(grams: Column, window: int) -> Column:
    """The pairs of hash and position that are smallest in some window around them."""
    smallest = F.transform(grams, lambda x, i: F.array_min(F.slice(grams, i + 1, window)))
    return _let(smallest, lambda least: F.filter(
        F.transform(grams, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))),
        lambda p: F.array_contains(F.slice(least, F.greatest(p["at"] - window + 2, F.lit(1)), window), p["hash"])))


def find_contamination(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 6,
                       id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """For each document its id, ``n_words``, ``n_hit`` (words inside any occurrence of
    ``span`` successive words of an item), ``items`` (ids of those items as strings, sorted)
    and ``contaminated``.

    An item of fewer than ``span`` words, but at least one, counts as one short window; a
    null or wordless text has no words and is never hit. Repeated items give one id each
    once; items with a null id hit like others but have no id to list. Every document row
    gives one row, also if its id is null or repeated. An empty benchmark hits nothing; empty
    documents give no rows; texts of any length count whole. Further columns are ignored. If
    a column holds a number for each row that stays the same, name it as ``row_column``."""
    items = benchmark.select(benchmark[item_column].cast("string").alias("item"), words_of(benchmark[item_text_column]).alias("item_words")) \
        .where("size(item_words) > 0").distinct()
    items = store(items.withColumn("length", F.least(F.size("item_words"), F.lit(span))), "items")
    short = sorted(r[0] for r in items.select("length").where(F.col("length") < span).distinct().collect())

    def hashed(words: Column, prints: Callable[[Column], Column]) -> Column:
        return _let(F.transform(words, lambda w: F.xxhash64(w)), prints)

    known = store(items.select(F.explode(hashed(loose_words_of(F.concat_ws(" ", "item_words")), lambda h: prints_of(h, span, gram, short)))
                               .alias("hash")).distinct(), "item-prints")
    starts = F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("length")))
    windows = store(items.select("item", "item_words", "length", starts.alias("start"))
                    .groupBy(F.array_join(F.slice("item_words", F.col("start") + 1, F.col("length")), " ").alias("window"))
                    .agg(F.collect_set("item").alias("owners")), "item-windows")

    # One pass over all texts: the number of words, and whether any print is known.
    rows = documents if row_column else numbered(documents, "row")
    texts = rows.select(F.col(row_column or "row").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    summary = hashed(loose_words_of(F.col("text")), lambda h: F.struct(F.size(h).alias("n_words"), prints_of(h, span, gram, short).alias("prints")))
    printed = texts.select("row", "id", F.explode(F.array(summary)).alias("summary"))
    counted = store(printed.select("row", "id", "summary.n_words", F.explode_outer("summary.prints").alias("hash"))
                    .join(known.withColumn("known", F.lit(True)), "hash", "left")
                    .groupBy("row", "id").agg(F.max("n_words").alias("n_words"), F.max("known").alias("known")), "word-counts")

    # Only candidates are read again, now with places. Their numbers are stored by
    # themselves, so that Spark knows how few they are.
    hit = store(counted.where("known").select("row"), "candidate-rows")
    candidates = store(texts.join(hit, "row", "left_semi").select("row", "text"), "candidates")
    # A hit is extended to the windows that hold it, each once per text, and those are compared.
    around = candidates.select("row", F.explode(hashed(loose_words_of(F.col("text")), lambda h: placed_prints_of(h, span, gram, short))).alias("print")) \
        .select("row", "print.*").join(known, "hash", "left_semi") \
        .select("row", F.explode(F.sequence("from", "to")).alias("start"), "length").distinct() \
        .groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    window = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.array_join(
        F.slice("words", p["start"] + 1, p["length"]), " ").alias("window")))
    found = candidates.select("row", words_of(F.col("text")).alias("words")).join(around, "row") \
        .select("row", F.explode(window).alias("at")).select("row", "at.*").join(windows, "window") \
        .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"),
                            F.sort_array(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items")) \
        .select("row", _covered(F.col("places")).alias("n_hit"), "items")
    return counted.join(found, "row", "left").select(
        F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def _covered(places: Column) -> Column:
    """How many words lie in any of the windows, given by start and length in order."""
    def add(seen: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["n"] + F.greatest(end - F.greatest(seen["end"], place["start"]), F.lit(0))).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda seen: seen["n"])
