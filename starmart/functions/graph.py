"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.stored import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that occurs in ``links`` (two long columns): one row per
    node, with the smallest node of its component.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the
    smallest neighbour, until only stars are left; that takes few rounds even for long
    chains. A round only takes minima per node and joins them back, so a node with very
    many links is combined within tasks and its join can be split. Links of a node to
    itself and repeated links do no harm; rows with a null are ignored."""
    a, b = (F.col(c) for c in links.columns)
    edges = store(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        centre = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = both.join(centre, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        centre = hung.groupBy("node").agg(F.min("to").alias("least"))
        moved = hung.join(centre, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = store(moved.unionByName(centre.select("node", F.col("least").alias("to"))).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
    return edges.select("node", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
