"""Spelling variants of frequent words, found with a bit-sliced position index.

For each place in a word and each letter there, the index holds one bit per vocabulary word.
A word is looked up letter by letter. Four bit sets say which vocabulary words agree with
what has been read so far: without an error, or with one letter replaced, inserted or
deleted; after an insertion or deletion the index is read one place further on or back.
Each step handles a whole block of the vocabulary in a few operations.

Two words of at least six letters that differ by one edit share their first three letters
or, if not, their last three. So the index is built per beginning and per ending.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.stored import store
from starmart.llm.shared import text_slices

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
CAPITALS = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
SHARED = 3  # letters that two near words share at one end
BLOCK = 8192  # words in one index, and words looked up in it by one task
# A form is several times as frequent as its variant, so counts of 64 bits allow 27 steps
# from a word to its root at the least ratio of 5; each round doubles the steps taken.
ROUNDS = 5


def count_words(documents: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0).to_pylist()):
                counts = Counter(WORDS.findall("\n".join(texts).translate(CAPITALS)))
                words = [w for w in counts if len(w) >= shortest]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                                 names=["word", "n"])

    return documents.select(documents[text_column]).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets over a block of words, by place and letter and by length."""

    def __init__(self, words: list[str]):
        self.lengths: dict[int, int] = defaultdict(int)
        self.letters: dict[tuple[int, str], int] = defaultdict(int)
        for i, word in enumerate(words):
            self.lengths[len(word)] |= 1 << i
            for place in enumerate(word):
                self.letters[place] |= 1 << i
        self.everything = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """The words that differ from ``word`` by exactly one edit."""
        exact, replaced, inserted, deleted = self.everything, 0, 0, 0
        here = self.letters.get
        for i, letter in enumerate(word):
            same = here((i, letter), 0)
            # An inserted letter moves what follows one place on; a deleted one, one place back.
            inserted = (inserted | exact) & here((i + 1, letter), 0)
            replaced, deleted = replaced & same | exact & ~same, deleted & here((i - 1, letter), 0) | exact
            exact &= same
        length = self.lengths.get
        return (replaced & length(len(word), 0) | (inserted | exact) & length(len(word) + 1, 0)
                | deleted & length(len(word) - 1, 0))


def look_up(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """For each asked word with near ones among the known: how many, and the most frequent
    one, ties to the first in code-point order."""
    known = known.sort_values("word").sort_values("n", ascending=False, kind="stable")
    words, counts = known["word"].tolist(), known["n"].tolist()
    index, by_ending = PositionIndex(words), asked["ending"].iat[0]
    found = []
    for word in asked["word"]:
        near = index.near(word)
        if by_ending and near:  # pairs with a common beginning are found there
            beginning = near
            for place in enumerate(word[:SHARED]):
                beginning &= index.letters.get(place, 0)
            near &= ~beginning
        if near:
            best = (near & -near).bit_length() - 1
            found.append((word, near.bit_count(), words[best], counts[best]))
    return pd.DataFrame(found, columns=["word", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (word, n; distinct) with near ones: ``n_near`` and the
    most frequent of them with its count, ``form`` and ``form_n``.

    A beginning or ending that very many words share is split into blocks. Every block of
    asked words meets every block of known ones, but only counts and best words leave a task."""
    ends = F.array(F.struct(F.lit(False).alias("ending"), F.substring("word", 1, SHARED).alias("letters")),
                   F.struct(F.lit(True).alias("ending"), F.substring("word", -SHARED, SHARED).alias("letters")))
    keyed = vocabulary.select("word", "n", F.explode(ends).alias("end")).select("word", "n", "end.*")
    blocks = keyed.groupBy("ending", "letters").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    keyed = store(keyed.join(blocks, ["ending", "letters"]), "word-ends")
    own, every = F.pmod(F.xxhash64("word"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asked = keyed.withColumn("part", own).withColumn("block", every)
    known = keyed.withColumn("block", own).withColumn("part", every)
    key = ["ending", "letters", "part", "block"]

    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return look_up(asked, known) if len(asked) and len(known) else pd.DataFrame(columns=["word", "n_near", "form", "form_n"])

    found = asked.groupBy(key).cogroup(known.groupBy(key)).applyInPandas(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"), F.col("form_n"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def group_spellings(documents: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5,
                    text_column: str = "text") -> DataFrame:
    """Every word of at least ``shortest`` letters that occurs ``least`` times or more, with
    its count ``n``; ``n_near``, how many such words one inserted, deleted or replaced letter
    makes of it; its ``form``, the most frequent of those if ``ratio`` times as frequent as
    the word, and ``form_n``; and ``root``, where the forms lead in the end.

    Ties go to the first form in code-point order. A word without a form has nulls there and
    is its own root. A null or empty text has no words; repeated rows count each time; very
    long texts count whole; an empty table gives no rows; further columns are ignored.
    ``shortest`` must be at least 6 and ``ratio`` at least 5."""
    if shortest < 2 * SHARED or ratio < 5:
        raise ValueError("words need at least 6 letters, and forms 5 times the count")
    words = store(count_words(documents, shortest, text_column).where(F.col("n") >= least), "vocabulary")
    frequent = F.col("form_n") >= F.col("n") * ratio
    found = store(words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "forms")
    # Only words with a form have a way to go; all others end it.
    way = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ROUNDS):
        onward = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        way = store(way.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(way, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
