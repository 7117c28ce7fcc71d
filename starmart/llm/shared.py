"""What the operators of this package share: row numbers, slices of text, word memos."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import starmart
from starmart.functions.stored import store

# A task keeps the results of at most this many distinct words; then it starts afresh.
MEMO_WORDS = 400_000
# Characters of text whose words are held as Python objects at one time.
SLICE_CHARS = 1_000_000
# White space that str.split() knows and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")


def share_import_path(spark: SparkSession) -> None:
    """Let Python workers look for this library where the driver found it. That serves local
    runs and machines with the same layout; elsewhere the folder is absent and does no harm."""
    root = str(Path(starmart.__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, root]))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a whole number of their own in the column ``name``, which stays the same
    however often and in whatever parts they are read.

    It comes from a row's file and place there, so nothing is copied. Rows that do not come
    straight from Parquet files are stored first. The list of files, which every reader
    needs anyway, goes to all tasks."""
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        rows = store(rows, "rows")
    path = F.col("_metadata.file_path")
    files = rows.select(path.alias("row_file")).distinct().withColumn("file_number", F.row_number().over(Window.orderBy("row_file")))
    files = F.broadcast(store(files, "files"))
    placed = rows.select(F.struct(*rows.columns).alias("own"), path.alias("row_file"), F.col("_metadata.row_index").alias("place"))
    number = F.shiftleft(F.col("file_number").cast("long"), 36) + F.col("place")
    return placed.join(files, "row_file").select(*(F.col("own")[c].alias(c) for c in rows.columns if c != name), number.alias(name))


def text_slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of whole texts of about ``SLICE_CHARS`` characters, with the
    position of the first one; a null becomes an empty text."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= SLICE_CHARS or i == len(texts) - 1:
            yield start, [t or "" for t in texts[start:i + 1]]
            start, chars = i + 1, 0


def runs_of(text: str) -> list[str]:
    """The runs of a text between white space as Unicode defines it."""
    return SPACES.split(text) if SEPARATORS.search(text) else text.split()


class WordMemo(dict):
    """Values of distinct words, computed once per task for each new word.

    ``compute`` takes the new words, in sorted order unless ``ordered`` is false, and yields
    one value for each.
    When the memo would pass ``limit`` words, only those asked for more than once since the
    last time stay, or none if they are too many. So its memory is bounded, and its results
    never depend on what it holds."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = MEMO_WORDS,
                 ordered: bool = True):
        super().__init__()
        self.compute, self.limit, self.ordered, self.repeated = compute, limit, ordered, set()

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that the words of all these texts have values."""
        distinct = set().union(*texts)
        fresh = distinct.difference(self)
        self.repeated |= distinct - fresh
        if len(self) + len(fresh) > self.limit:
            few = len(self.repeated) + len(fresh) <= 3 * self.limit // 4
            kept = {word: self[word] for word in self.repeated} if few else {}
            self.clear()
            self.update(kept)
            self.repeated, fresh = set(), distinct.difference(kept)
        new = sorted(fresh) if self.ordered else list(fresh)
        self.update(zip(new, self.compute(new)))


_HELD: dict[str, object] = {}


def held(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept in this worker for later tasks with the same key. Workers
    outlive jobs, so anything kept under another key is let go first."""
    if key not in _HELD:
        let_go()
        _HELD[key] = make()
        gc.freeze()  # large and long-lived: the search for garbage need not pass through it each time
    return _HELD[key]


def let_go() -> None:
    """Free what this worker keeps, for tasks that need none of it. Encoders refer to
    themselves, so they stay in memory until garbage is collected."""
    if _HELD:
        _HELD.clear()
        gc.unfreeze()
        gc.collect()
