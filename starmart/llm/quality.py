"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one on texts known to be good
(the target), one on all texts (the raw corpus). The log ratio of their probabilities is a
text's importance. A sample without replacement in proportion to importance is then drawn
with the Gumbel top-k rule: add Gumbel noise to each log ratio and keep the k largest sums.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.stored import store
from starmart.llm.shared import MEMO_WORDS, held, text_slices

# Words, and every other visible character by itself.
TOKENS = re.compile(r"\w+|[^\w\s]")
BUCKETS = 10_000
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits of a pair
REPEATED = np.uint64(1 << 63)  # stands for any token that follows itself
# Count that every bucket has in both models before any text is seen.
PRIOR_COUNT = 1.0


class TokenHashes(dict):
    """Hashes of tokens, kept once they are known, up to ``MEMO_WORDS`` of them."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[token] = found = zlib.crc32(token.encode())
        return found


def ngram_buckets(texts: list[str]) -> Iterator[np.ndarray]:
    """The buckets of all single tokens and neighbouring pairs of each whole text. A token
    that follows itself is one event, whatever the token, so that runs of one word stand out."""
    hashes = held("token hashes", TokenHashes)
    for text in texts:
        tokens = TOKENS.findall(text.lower())
        single = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
        pairs = np.where(single[:-1] == single[1:], REPEATED, single[:-1] * MIX + single[1:] + np.uint64(1)) * MIX
        yield (np.concatenate([single * MIX, pairs]) >> np.uint64(32)) % np.uint64(BUCKETS)


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the one column of ``texts``, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0).to_pylist()):
                for buckets in ngram_buckets(part):
                    total += np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    total = np.zeros(BUCKETS)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket; zero if nothing is known to be good."""
    if not target.sum():
        return np.zeros(BUCKETS)
    smooth = [np.log((c + PRIOR_COUNT) / (c.sum() + PRIOR_COUNT * BUCKETS)) for c in (target, raw)]
    return smooth[0] - smooth[1]


def importance_weights(documents: DataFrame, ratio: np.ndarray, id_column: str = "doc_id",
                       text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """For each row its id and ``log_weight``, the log ratio summed over its n-grams; null
    for a text without any token. A ``row_column`` of any type is passed through."""
    passed = [row_column] if row_column else []
    sent = documents.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(sent.value[buckets.astype(np.int64)].sum()) if len(buckets) else None
                       for _, texts in text_slices(batch.column(1).to_pylist()) for buckets in ngram_buckets(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64()), *batch.columns[2:]],
                                             names=[id_column, "log_weight", *passed])

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column], *passed)
    schema = T.StructType([T.StructField(id_column, T.LongType()), T.StructField("log_weight", T.DoubleType()),
                           *(documents.schema[c] for c in passed)])
    return rows.mapInArrow(weigh, schema)


def kth_largest(values: DataFrame, k: int, direct: int = 10_000) -> float | None:
    """The k-th largest value of a one-column frame without nulls, counting repeats; null
    if there are fewer. Counts values in ever narrower ranges, so no task sorts them all."""
    x = F.col(values.columns[0])
    low, high, n = values.agg(F.min(x), F.max(x), F.count(x)).first()
    if k < 1 or n < k:
        return None
    while n > direct and low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((x - low) / step), F.lit(999)) if step else F.lit(0)
        ranges = values.where(x.between(low, high)).groupBy(place.alias("place")) \
            .agg(F.min(x).alias("low"), F.max(x).alias("high"), F.count(x).alias("n")).orderBy(F.desc("place")).collect()
        for r in ranges:
            if k <= r["n"]:
                break
            k -= r["n"]
        if (r["low"], r["high"]) == (low, high):
            break
        low, high, n = r["low"], r["high"], r["n"]
    if low == high:
        return low
    return values.where(x.between(low, high)).orderBy(x.desc()).limit(k).agg(F.min(x)).first()[0]


def resample(documents: DataFrame, good_texts: DataFrame, keep: int | None = None, seed: int = 1,
             id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """Draw ``keep`` rows in proportion to how much more likely their text is under the
    model of ``good_texts`` (one column) than under that of all ``documents``.

    Returns for each row its id, ``log_weight``, ``draw`` (the weight plus Gumbel noise)
    and ``kept``. By default as many rows are kept as have a text that is no less likely
    among the good texts. The noise is a hash of the seed and the id, so a run can be
    repeated. Rows that tie with the last one kept are kept too; a null, empty or blank
    text has a null weight and is never kept. Without any good text all weights are zero.
    A ``row_column`` of any type, such as the whole row, is passed through."""
    texts = documents.select(text_column).where(F.col(text_column).isNotNull())
    ratio = log_ratio(count_ngrams(good_texts), count_ngrams(texts))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 40)) + 0.5) / (1 << 40)
    weighed = store(importance_weights(documents, ratio, id_column, text_column, row_column)
                    .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    if keep is None:
        keep = weighed.where("log_weight >= 0").count()
    last = kth_largest(weighed.where("draw is not null").select("draw"), keep)
    enough = F.lit(keep > 0) if last is None else F.col("draw") >= last
    return weighed.withColumn("kept", F.coalesce(F.col("draw").isNotNull() & enough, F.lit(False)))
