"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within ``radius`` bits are found without comparing all pairs. Each bit gets a
vector of ``radius + 1`` bits; each non-zero vector of that length defines a mask of the
bits whose vector has an odd product with it. At most ``radius`` differing bits leave some
mask that covers none of them, so every pair within the radius agrees on all bits of at
least one mask: the search misses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.graph import connected_components
from starmart.functions.stored import store
from starmart.llm.shared import let_go, text_slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
HASH_SEED = 42
# Groups with more distinct fingerprints than this are split by further masks.
GROUP_SIZE = 256
# A fingerprint is frequent if more than one in this many rows has it; so there are fewer of them.
FREQUENT = 1000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit integer, over all its word shingles with
    repeats. Shorter texts are one shingle; a text without words has fingerprint 0."""
    words = WORDS.findall(text.translate(CAPITALS))
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s.encode(), HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """The id and ``print`` of each row; a null text has no words."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            prints = [fingerprint(text, shingle_words)
                      for _, texts in text_slices(batch.column(1).to_pylist()) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=[id_column, "print"])

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column])
    return rows.mapInArrow(hash_texts, f"{id_column} long, print long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks (signed) that keep the ``fixed`` bits and, between them, leave out every choice
    of ``radius`` other bits."""
    free = [i for i in range(64) if not fixed >> i & 1]
    vectors = {bit: i % ((1 << radius + 1) - 1) + 1 for i, bit in enumerate(free)}
    masks = [fixed | sum(1 << bit for bit, v in vectors.items() if (v & w).bit_count() & 1)
             for w in range(1, 1 << radius + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, radius: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints in ``prints`` that differ in at most
    ``radius`` bits.

    Fingerprints that agree on a mask form a group and are compared. A group of more than
    ``group_size`` is not compared but split by masks over the bits that its own mask left
    free. Each split halves the free bits, so it ends: few free bits allow few fingerprints."""
    keyed = prints.select("print", F.explode(F.array(*map(F.lit, covering_masks(radius)))).alias("mask"))
    found = None
    while True:
        keyed = store(keyed.select("print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("agreed")), "masked")
        group = ["mask", "agreed"]
        large = store(keyed.groupBy(*group).count().where((F.col("count") > group_size) & (F.bit_count(F.bitwise_not("mask")) > 8))
                      .select(*group), "large-groups")
        some_large = not large.isEmpty()
        small = keyed.join(large, group, "left_anti") if some_large else keyed
        left, right = small.withColumnRenamed("print", "a"), small.withColumnRenamed("print", "b")
        near = left.join(right, group).where((F.col("a") < F.col("b"))
                                             & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
        found = near if found is None else found.unionByName(near)
        if not some_large:
            return found.distinct()
        masks = [r[0] for r in large.select("mask").distinct().collect()]  # bounded by the number of masks
        finer = F.create_map(*(x for m in masks for x in (
            F.lit(m), F.array(*map(F.lit, covering_masks(radius, m % (1 << 64)))))))
        keyed = keyed.join(large, group, "left_semi").select("print", F.explode(finer[F.col("mask")]).alias("mask"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text", group_size: int = GROUP_SIZE) -> DataFrame:
    """For each row its id, its ``fingerprint`` as 16 hex digits, and ``component_id``: the
    smallest id that chains of links reach, where texts whose fingerprints differ in at
    most ``radius`` bits are linked.

    Equal fingerprints are reduced to one before the search and get their component back at
    the end, so large groups of copies cost no comparisons. A null or blank text has the
    fingerprint zero and is linked like any other. Repeated rows give repeated results; an
    empty table gives no rows; further columns are ignored."""
    printed = store(fingerprints(documents, shingle_words, id_column, text_column), "fingerprints")
    distinct = store(printed.groupBy("print").agg(F.min(id_column).alias("first"), F.count("*").alias("n")),
                     "distinct-fingerprints")
    component = connected_components(near_pairs(distinct.select("print"), radius, group_size))
    first = component.join(distinct, component["node"] == distinct["print"]) \
        .groupBy("component").agg(F.min("first").alias("component_id"))
    linked = component.join(first, "component").select(F.col("node").alias("print"), "component_id")
    known = store(distinct.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"), "n"), "known-fingerprints")
    # The few frequent fingerprints go to every task, so their rows need not meet in one.
    frequent = known["n"] * FREQUENT > distinct.agg(F.sum("n")).first()[0]
    often = F.broadcast(known.where(frequent).select("print", F.col("component_id").alias("often_id"), F.lit(True).alias("often")))
    marked = printed.join(often, "print", "left")
    rare = marked.where("often is null").select(printed.columns).join(known.where(~frequent).drop("n"), "print")
    found = marked.where("often").withColumnRenamed("often_id", "component_id").select(rare.columns).unionByName(rare)
    return found.select(id_column, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
