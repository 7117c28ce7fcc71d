"""Packing of documents into training sequences of fixed capacity, by harmonic classes.

A document that fits k times into a sequence, but not k + 1 times, belongs to class k, and k
documents of the class always fit into one sequence. So sequences are filled by counting
alone, and every task packs the documents it reads without asking any other. What the k
documents leave free is closed with parts of others: the sequences of the longest documents,
where most would stay free, are given up for that. The last tokens of a block go to
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.bpe import WordSplitter
from starmart.llm.shared import WordMemo, held, runs_of, text_slices

# Documents are packed together once so many tokens have come; a longer one stays whole in memory.
BLOCK_TOKENS = 4_000_000
# How common tokenizers cut text into words, and the same for lower-case ASCII text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ASCII_WORDS = re.compile(r"[a-z]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^ \t-\ra-z0-9]+")
# Pieces of text, and words merged, that a worker remembers.
REMEMBERED = 800_000
COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

Piece = tuple[int, int, int]  # a document's number, where the piece starts in it, its length


def pack(lengths: list[int], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that cover documents of the given lengths (1 or more) exactly
    once. Each has ``capacity`` tokens; those at the end have a smaller power of two."""
    classes: dict[int, list[Piece]] = defaultdict(list)
    for i, length in enumerate(lengths):
        full = length // capacity * capacity
        for start in range(0, full, capacity):
            yield [(i, start, capacity)]
        if full < length:
            classes[capacity // (length - full)].append((i, full, length - full))
    room = sum(piece[2] for pieces in classes.values() for piece in pieces) // capacity
    sequences, loose = [], []
    for count in sorted(classes, reverse=True):  # short documents first
        pieces = classes[count]
        kept = min(len(pieces) // count, room - len(sequences))
        sequences += [pieces[i * count:(i + 1) * count] for i in range(kept)]
        loose += pieces[kept * count:]
    rest = sum(piece[2] for piece in loose) - sum(capacity - sum(p[2] for p in s) for s in sequences)
    sizes = [capacity] * (len(sequences) + rest // capacity)
    sizes += [1 << bit for bit in reversed(range(capacity.bit_length())) if rest % capacity >> bit & 1]
    loose.reverse()
    for at, size in enumerate(sizes):
        sequence = sequences[at] if at < len(sequences) else []
        free = size - sum(piece[2] for piece in sequence)
        while free:
            i, start, length = loose.pop()
            taken = min(free, length)
            sequence.append((i, start, taken))
            free -= taken
            if taken < length:
                loose.append((i, start + taken, length - taken))
        yield sequence


def _cuts_words(spec: dict) -> bool:
    """Whether the tokenizer composes and lower-cases text and cuts it into byte-level words
    by the usual pattern, as ``WordSplitter`` and ``ASCII_WORDS`` do."""
    steps = [step for part, members in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))
             for step in (spec.get(part) or {}).get(members, [])]
    return spec["model"]["type"] == "BPE" and [step["type"] for step in steps] == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] \
        and steps[3]["pattern"] == {"Regex": WORDS}


def _encoder(content: bytes) -> tuple[WordMemo, Callable[[str], list[str]]]:
    """Token ids of pieces of text without white space, as little-endian 32-bit integers, and
    a function that cuts a text into such pieces.

    New pieces are mostly known words with other marks or capitals. So they are cut into
    words, and the tokenizer's model merges only words not met before. ASCII texts are cut
    into words at once. Pieces with special strings go through the whole tokenizer."""
    tokenizer, spec = Tokenizer.from_str(content.decode()), json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_whole(runs: list[str]) -> Iterator[bytes]:
        for start in range(0, len(runs), 10_000):
            for found in tokenizer.encode_batch_fast(runs[start:start + 10_000], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    if not _cuts_words(spec):
        return WordMemo(encode_whole, ordered=False), runs_of
    splitter, special = WordSplitter(spec), [token["content"] for token in spec["added_tokens"]]

    def is_plain(text: str) -> bool:
        return not any(s in text for s in special)

    def merge(words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = [token.id for token in model.tokenize(word)]
            yield struct.pack(f"<{len(ids)}I", *ids)

    merged = WordMemo(merge, REMEMBERED, ordered=False)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        odd = [] if is_plain(" ".join(pieces)) else [piece for piece in pieces if not is_plain(piece)]
        whole = dict(zip(odd, encode_whole(odd)))
        parts, spelt = splitter.split(pieces)
        merged.learn([spelt.values()])
        for piece, words in zip(pieces, parts):
            yield whole[piece] if piece in whole else b"".join([merged[spelt[word]] for word in words])

    def cut(text: str) -> list[str]:
        return ASCII_WORDS.findall(text.lower()) if text.isascii() and is_plain(text) else runs_of(text)

    return WordMemo(encode, REMEMBERED, ordered=False), cut


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and pack all documents, each followed by the token ``end_id``, into sequences of
    at most ``capacity`` tokens. ``capacity`` must be a power of two, and the tokenizer one
    that drops white space.

    Returns one row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, the token ``ids`` as little-endian 32-bit integers, ``doc_tokens``, and its
    place: ``sequence_id`` and ``offset``. Every token lies in exactly one piece. A null text
    counts as empty and gives its end token. Null ids stay null, repeated rows are packed
    each, an empty table gives no rows, and further columns are ignored. A task numbers its
    sequences from its own number on, so it can be repeated by itself."""
    if capacity & capacity - 1 or capacity < 1:
        raise ValueError("the capacity must be a power of two")
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    key, sent = f"packing {hashlib.sha256(content).hexdigest()}", documents.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, cut = held(key, lambda: _encoder(sent.value))
        number, waiting, tokens = TaskContext.get().partitionId() << 40, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for sequence in pack([len(ids) // 4 for _, ids in waiting], capacity):
                offset = 0
                for i, start, length in sequence:
                    doc_id, ids = waiting[i]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, number, offset))
                    offset += length
                number += 1
                if len(rows) >= 2000:
                    yield _batch(rows, id_column)
                    rows = []
            if rows:
                yield _batch(rows, id_column)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1).to_pylist()):
                split = list(map(cut, texts))
                memo.learn(split)
                for i, pieces in enumerate(split):
                    found = b"".join(map(memo.__getitem__, pieces)) + end
                    waiting.append((ids[first + i], found))
                    tokens += len(found) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from packed()
                    waiting, tokens = [], 0
        yield from packed()

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column])
    return rows.mapInArrow(place, f"{id_column} long, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def _batch(rows: list[tuple], id_column: str) -> pa.RecordBatch:
    types = [pa.binary() if name == "ids" else pa.int64() for name in ("", *COLUMNS)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[id_column, *COLUMNS])
