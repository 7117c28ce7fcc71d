"""Token counts of whole texts for a SentencePiece BPE model.

No piece of such a model holds a word mark behind another character, so no merge crosses
the start of a word, and a text's count is the sum over its words. For most words no merge
is run at all: the pieces whose own text encodes as one token are worked out beforehand,
and a word that equals one of them counts as one. Only the other words are merged.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from starmart.llm.shared import WordMemo, held, text_slices

MARK = "▁"  # stands for a space, and starts a word
RUNS = re.compile(" +[^ ]*")


class PieceCounter:
    """Pieces of one model: their merge order, and which of them encode alone."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        self.scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in self.scores):
            raise ValueError("the model has pieces that span several words")
        self.alone = frozenset(p for p in self.scores if self.merge(p) == 1)

    def merge(self, word: str) -> int:
        """Number of tokens of a word: join the best-scored neighbours, the left ones first
        among equals, until none is left; a character without a piece counts its bytes."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                score = self.scores.get(joined)
                if score is not None:
                    heapq.heappush(queue, (-score, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined \
                    or after[left] != right:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return sum(1 if p in self.scores else len(p.encode()) for p in parts if p is not None)

    def count_words(self, words: list[str]) -> Iterator[int]:
        """Tokens of each word, given without its first mark."""
        for word in words:
            marked = MARK + word
            yield 1 if marked in self.alone else self.merge(marked)


def split_words(text: str) -> list[str]:
    """The words of a text, each without its first space; further spaces before a word
    stay with it, since they may join it. The model puts one space before the text."""
    text = text.replace(MARK, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [run[1:].replace(" ", MARK) for run in RUNS.findall(" " + text)]
    return text.split(" ") if text else []


def _counts(model: bytes) -> WordMemo:
    return WordMemo(PieceCounter(model).count_words)


def count_tokens(documents: DataFrame, model_file: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """For each row its id, the text's length in UTF-8 bytes (``n_bytes``), its number of
    tokens without begin or end marks (``n_tokens``), and whether that passes ``limit``.

    A null text counts as empty. Null ids, repeated rows and empty tables pass through as
    they are; further columns are ignored. The model file is read where the job is started
    and sent to the executors."""
    with open(model_file, "rb") as f:
        model = f.read()
    key, sent = f"counts {hashlib.sha256(model).hexdigest()}", documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = held(key, lambda: _counts(sent.value))
        for batch in batches:
            counts = []
            for _, texts in text_slices(batch.column(1).to_pylist()):
                split = [split_words(text) for text in texts]
                memo.learn(split)
                counts += [sum(map(memo.__getitem__, words)) for words in split]
            tokens = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64()), tokens,
                 pc.greater(tokens, limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column])
    return rows.mapInArrow(count, f"{id_column} long, n_bytes long, n_tokens long, over_limit boolean")
