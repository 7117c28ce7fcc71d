"""Exact top-k search by inner product over vectors bucketed by length.

Candidates are split into buckets of similar length, and each query first gets a score that
its k-th best result reaches for certain. In a bucket whose longest vector has length l, a
candidate can only matter if its cosine with the query is at least that score divided by
both lengths. Above 1 the bucket is skipped. A high cosine is tested coordinate by
coordinate: the query's largest coordinates confine those of any close enough vector. With
a low one, only candidates long enough for the score remain. Products are then computed for
whatever is left, so nothing is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.stored import store

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
# The longest candidates, from which the first score of each query comes.
SEEDS = 2048
# Local cosine from which coordinates are tested, and how many of them.
COORDINATE_COSINE, COORDINATES = 0.6, 4
SLACK = 1e-9  # for rounding in tests that may only leave out what cannot matter


def scaled_units(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or
    not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    rows = np.zeros((len(vectors), size), np.int64)
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums fit, else in integers."""
    bound = queries.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    if bound < 2 ** 53:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    return queries @ candidates.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, smaller ids first among equals."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _near(query: np.ndarray, directions: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors may have at least this cosine with the query, by its largest
    coordinates alone. A coordinate is the cosine of the angle to its axis; a vector within
    some angle of the query has an angle to the axis within that of the query's own."""
    query, reach = query / np.linalg.norm(query), math.acos(cosine)
    possible = np.ones(len(directions), bool)
    for at in np.argsort(-np.abs(query))[:COORDINATES]:
        angle = math.acos(max(-1.0, min(1.0, query[at])))
        possible &= directions[:, at] >= math.cos(min(math.pi, angle + reach)) - SLACK
        possible &= directions[:, at] <= math.cos(max(0.0, angle - reach)) + SLACK
    return possible


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query, of those that can still matter.
    ``queries`` has id, units, norm and floor; ``candidates`` has id, units and norm."""
    size = max([1, *map(len, queries["units"]), *map(len, candidates["units"])])
    candidates = candidates.sort_values("norm", ascending=False)
    ids, norms, units = candidates["id"].to_numpy(), candidates["norm"].to_numpy(), _matrix(candidates["units"], size)
    directions = units / np.maximum(norms, SLACK)[:, None]
    found: list[tuple[np.ndarray, ...]] = []

    def keep(query_id: int, scores: np.ndarray, of: np.ndarray) -> None:
        other = ids[of] != query_id
        scores, of = scores[other], of[other]
        best = _best(scores, ids[of], k)
        found.append((np.full(len(best), query_id), ids[of][best], scores[best]))

    wanted, query_norms, floors = _matrix(queries["units"], size), queries["norm"].to_numpy(), queries["floor"].to_numpy()
    cosines = np.where(floors > 0, floors / np.maximum(query_norms * norms[0], SLACK), -1.0)
    by_length = []
    for i in np.flatnonzero(cosines <= 1 + SLACK):
        if cosines[i] < COORDINATE_COSINE:
            by_length.append(i)
            continue
        of = np.flatnonzero(_near(wanted[i], directions, min(1.0, cosines[i])))
        keep(queries["id"].iat[i], _products(wanted[i:i + 1], units[of])[0], of)
    for start in range(0, len(by_length), 256):
        part = np.array(by_length[start:start + 256])
        least = np.where(floors[part] > 0, floors[part] / np.maximum(query_norms[part], SLACK), 0) * (1 - SLACK)
        lengths = np.searchsorted(-norms, -least, side="right")
        scores = _products(wanted[part], units[:lengths.max()])
        for i, row, length in zip(part, scores, lengths):
            keep(queries["id"].iat[i], row[:length], np.arange(length))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _in_levels(rows: DataFrame, value: str, size: int, most: int = 16) -> tuple[Column, list[tuple[float, float, int]]]:
    """A number for each row by which of at most ``most`` levels of rising ``value`` it belongs to;
    and of each level its least and greatest value and how many blocks of ``size`` rows it fills."""
    # Each edge is a value that occurs, so no level below the last is empty.
    edges = rows.agg(F.percentile_approx(value, [i / most for i in range(1, most)])).first()[0] if most > 1 else None
    level = sum((F.when(F.col(value) > edge, 1).otherwise(0) for edge in sorted(set(edges or []))), F.lit(0))
    found = rows.groupBy(level.alias("level")).agg(F.min(value), F.max(value), F.count("*")).collect()
    return level, [(least, greatest, -(-count // size)) for _, least, greatest, count in sorted(found)]


def _of_level(values: list[int]) -> Column:
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), F.col("level"))


def _block(blocks: list[int]) -> Column:
    """A row's block, numbered on from those of the levels before its own."""
    return _of_level([sum(blocks[:i]) for i in range(len(blocks))]) + F.pmod(F.xxhash64("id"), _of_level(blocks))


def pair_blocks(asked: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``block`` of candidates and a ``part`` of the queries, each row
    repeated for all blocks of the other side in which a score can reach the query's floor.

    A query only needs candidates of a certain length. So with blocks in order of length, and
    parts in order of the length they need, each query goes to the last blocks and each
    candidate to the first parts."""
    needed = F.when(F.col("floor") > 0, F.col("floor") / F.greatest("norm", F.lit(SLACK))).otherwise(0.0) * (1 - SLACK)
    asked = asked.withColumn("needed", needed)
    length, lengths = _in_levels(candidates, "norm", CANDIDATES_PER_BLOCK)
    # Every part of the queries costs a copy of the candidates, so there are no more than they fill.
    need, needs = _in_levels(asked, "needed", QUERIES_PER_BLOCK, min(16, -(-asked.count() // QUERIES_PER_BLOCK)))
    blocks, parts = [n for *_, n in lengths], [n for *_, n in needs]
    too_short = sum((F.when(F.col("needed") > longest * (1 + SLACK), n).otherwise(0) for _, longest, n in lengths), F.lit(0))
    reached = [sum(n for least, _, n in needs if least <= longest * (1 + SLACK)) for _, longest, _ in lengths]
    return (asked.withColumn("level", need).withColumn("part", _block(parts)).withColumn("first", too_short).where(F.col("first") < sum(blocks))
            .withColumn("block", F.explode(F.sequence(F.col("first").cast("long"), F.lit(sum(blocks) - 1).cast("long"))))
            .drop("needed", "level", "first"),
            candidates.withColumn("level", length).withColumn("block", _block(blocks)).withColumn("parts", _of_level(reached)).where("parts > 0")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("level", "parts"))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """For each query its ``k`` highest inner products with the other vectors, over components
    turned into ``floor(scale * x)``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Equal scores are ranked by smaller id; with fewer than k other vectors all are returned.
    Vectors that are null or hold a null or a component that is not finite take no part, on
    either side. A shorter vector counts as filled up with zeros. Ids must be unique; repeats
    of a whole row count once. Scores must fit 64 bits. Every query meets every block of
    candidates that are long enough, so the work can grow with the product of both counts."""
    spark = vectors.sparkSession

    def prepared(rows: DataFrame) -> DataFrame:
        units = rows.select(rows[id_column].cast("long").alias("id"), scaled_units(rows[vector_column], scale).alias("units"))
        length = F.sqrt(F.aggregate("units", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
        return units.where("id is not null and units is not null").distinct().withColumn("norm", length)

    candidates = store(prepared(vectors), "candidates")
    seeds = spark.sparkContext.broadcast(candidates.orderBy(F.desc("norm"), "id").limit(SEEDS).toPandas())

    def first_scores(batches):
        for batch in batches:
            size = max([1, *map(len, batch["units"]), *map(len, seeds.value["units"])])
            known, ids = _matrix(seeds.value["units"], size), seeds.value["id"].to_numpy()
            floors = []
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                for query_id, row in zip(part["id"], _products(_matrix(part["units"], size), known)):
                    others = row[ids != query_id]
                    floors.append(float(np.partition(others, -k)[-k]) if len(others) >= k else -math.inf)
            yield batch.assign(floor=floors)

    scored = prepared(queries).mapInPandas(first_scores, "id long, units array<long>, norm double, floor double")
    asked, spread_out = pair_blocks(store(scored, "queries"), candidates)

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(queries, candidates, k)

    found = asked.groupBy("block", "part") \
        .cogroup(spread_out.groupBy("block", "part")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
