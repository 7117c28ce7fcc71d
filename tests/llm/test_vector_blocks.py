"""Blocks of vectors meet the queries that need them, and few others."""

from __future__ import annotations

import math
import random

from starmart.llm import vector_search


def test_only_long_enough_candidates_are_handed_on(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 20)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 10)
    draw = random.Random(5)
    candidates = [(i, [1], 1.0 + 99.0 * (i % 10 == 0) + draw.random()) for i in range(1000)]
    # Some queries need length 50 or more, a few any length, as they have no first score yet.
    queries = [(i, [1], 2.0, 100.0 + draw.random()) for i in range(95)] + [(i, [1], 2.0, -math.inf) for i in range(95, 100)]
    asked, shipped = vector_search.pair_blocks(
        spark.createDataFrame(queries, "id long, units array<long>, norm double, floor double"),
        spark.createDataFrame(candidates, "id long, units array<long>, norm double"))
    assert asked.columns == ["id", "units", "norm", "floor", "part", "block"]
    at = {}
    for row in shipped.collect():
        at.setdefault((row["block"], row["part"]), set()).add(row["id"])
    met = {}
    for row in asked.collect():
        met.setdefault(row["id"], []).extend(at.get((row["block"], row["part"]), ()))
    for i, _, norm, floor in queries:
        assert len(met[i]) == len(set(met[i]))
        assert set(met[i]) >= {c for c, _, length in candidates if length * norm >= floor}
    # Without pruning, each candidate would go to all parts.
    parts = len({part for _, part in at})
    assert parts > 5 and sum(map(len, at.values())) < 0.5 * parts * len(candidates)
