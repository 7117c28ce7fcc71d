"""Merkle manifest of a dataset, and proofs that its documents are unchanged.

Every document is a leaf. The leaves of a source form a tree, and the roots of the sources
form the tree above them, so one digest stands for the whole dataset. The trees are stored
as records that lead from a digest to the digests of its children. To prove leaves, their
requests go down from the root together: each step looks up the records of the nodes that
are still wanted, takes the children that the digits of the leaves' ranks select, and
collects the others. A stretch that many leaves share is walked once. The path comes out
from the top; folding a leaf upwards reads it in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.stored import store

FANOUT_BITS = 4  # of a rank; a node has up to 16 children
FANOUT = 1 << FANOUT_BITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


@dataclass
class Forest:
    """Stored trees. ``levels[h]`` holds the nodes ``h + 1`` steps above the leaves: tree, rank
    among the nodes there, digest, children. ``roots``: tree, height, digest."""

    levels: list[DataFrame]
    roots: DataFrame


@dataclass
class Manifest:
    """The documents' leaves with their places, the trees of the sources, and the one above."""

    leaves: DataFrame  # doc_id, leaf, received_leaf, tree (the source's number), rank
    sources: Forest
    top: Forest


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over fields that tell their own length, so that no two rows look alike."""
    def framed(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(framed(f.cast("string")) for f in fields)), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``place``, from 0, in the given order with nulls first. They are
    sorted in ranges, so no task sees them all; one number per range comes together."""
    ranged = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "ranged")
    part = F.shiftright("at", 33)
    sizes = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return ranged.join(F.broadcast(starts), part == F.col("part")) \
        .withColumn("place", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("at", "part", "start")


def build_forest(leaves: DataFrame) -> Forest:
    """Trees over ``leaves``: tree, rank in it, digest, and ``n``, the number of its leaves."""
    nodes, height, levels, roots = leaves, 0, [], None
    children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
    while True:
        done = nodes.where("n = 1").select("tree", F.lit(height).alias("height"), "digest")
        roots = done if roots is None else roots.unionByName(done)
        nodes = store(nodes.where("n > 1").groupBy(
            "tree", F.shiftright("rank", FANOUT_BITS).alias("rank"), F.ceil(F.col("n") / FANOUT).alias("n"))
            .agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        if nodes.isEmpty():
            return Forest(levels, store(roots, "roots"))
        levels.append(nodes)
        height += 1


def descend(forest: Forest, starts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` leaves (tree, rank, and further columns) with the ``path`` from the top.

    ``starts`` has the tree, height and digest of each root and the path that leads there.
    A segment holds the digests left and right of the node that was taken."""
    found, front = wanted.join(starts.where("height = 0").select("tree", "path"), "tree"), None
    for height in range(len(forest.levels), 0, -1):
        entering = starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        front = entering if front is None else front.unionByName(entering)
        # Equal digests have equal children, so any one record serves.
        records = forest.levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        opened = front.join(records, "digest").select("tree", F.col("rank").alias("parent"), "path", "children")
        below = wanted if height == 1 else wanted.select(
            "tree", F.shiftright("rank", FANOUT_BITS * (height - 1)).alias("rank")).distinct()
        digit = F.col("rank").bitwiseAND(F.lit(FANOUT - 1)).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"))
        front = below.withColumn("parent", F.shiftright("rank", FANOUT_BITS)).join(opened, ["tree", "parent"]) \
            .select(*below.columns, F.get("children", digit).alias("digest"), F.concat("path", F.array(others)).alias("path"))
    return found if front is None else found.unionByName(front.select(found.columns))


def write_manifest(documents: DataFrame, received_column: str = "received_text") -> Manifest:
    """Store the manifest of ``documents`` in the shared folder. ``received_column`` holds the
    text as it was found later; a leaf of it is kept beside the original one."""
    fields = [documents[c] for c in FIELDS]
    changed = ~documents[received_column].eqNullSafe(documents["text"])
    received = F.when(changed, leaf_digest([*fields[:-1], documents[received_column]]))
    hashed = store(documents.select(fields[0].alias("doc_id"), fields[1].alias("source"), leaf_digest(fields).alias("leaf"),
                                    received.alias("received_leaf")), "leaves")
    placed = in_order(hashed, "source", "doc_id", "leaf")
    sources = in_order(placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("n")), "source")
    sources = store(sources.withColumnRenamed("place", "tree"), "sources")
    leaves = store(placed.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
                   .select("doc_id", "leaf", "received_leaf", "tree", (F.col("place") - F.col("first")).alias("rank"), "n"), "placed-leaves")
    forest = build_forest(leaves.select("tree", "rank", F.col("leaf").alias("digest"), "n"))
    top = build_forest(forest.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest",
                                           F.lit(sources.count()).alias("n")))
    return Manifest(leaves.drop("n"), forest, top)


def verify_documents(documents: DataFrame, received_column: str = "received_text") -> DataFrame:
    """Check every document's received text against a manifest of the originals.

    Returns for each row ``doc_id``; the digests ``leaf``, ``subroot`` (of its source),
    ``root`` and ``proof_sha256`` (of all digests beside its path) of the original;
    ``folded_root``, what the received row and that path lead to; and ``verified``, whether
    this is the root. Leaves stand in the order of their ids within a source.

    A null in any field is a value of its own, a null source included. Rows with equal ids
    in a source are ordered by their digests; equal rows give equal leaves but each has a
    path of its own. An empty table gives no rows. Texts of any length count whole; columns
    beyond the five fields and the received text are ignored."""
    manifest = write_manifest(documents, received_column)
    whole = manifest.top.roots.withColumn("path", F.array().cast(PATH))
    subroots = manifest.sources.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "height", "digest")
    starts = store(descend(manifest.top, whole, subroots.withColumnRenamed("height", "own_height").withColumnRenamed("digest", "subroot"))
                   .select(F.col("rank").alias("tree"), F.col("own_height").alias("height"), F.col("subroot").alias("digest"), "path"), "paths")
    proven = descend(manifest.sources, starts, manifest.leaves)
    upwards = F.reverse("path")
    folded = F.aggregate(upwards, F.coalesce("received_leaf", "leaf"),
                         lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    proof = F.sha2(F.array_join(F.flatten(F.transform(upwards, lambda s: F.array(s["left"], s["right"]))), ""), 256)
    roots = manifest.top.roots.select(F.col("digest").alias("root"))
    return proven.join(starts.select("tree", F.col("digest").alias("subroot")), "tree").join(F.broadcast(roots)) \
        .select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
