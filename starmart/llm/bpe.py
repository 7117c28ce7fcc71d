"""Byte-pair encoding and decoding of whole texts by a walk over a trie of their words.

The tokenizer is a byte-level BPE with word ends, read from a ``tokenizers`` JSON file.
Two facts make the walk possible. First, the last token of each prefix of a word fixes
the encoding of that prefix: strip the token and look at the shorter prefix. Second, a
row of tokens is the encoding of its text exactly when each neighbouring pair is stable,
that is, when no merge crosses the border before both tokens are complete. So the state
of a trie node follows from the states of its ancestors, and a prefix that many words
share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starmart.llm.shared import MEMO_WORDS, WordMemo, held, runs_of, text_slices

SCHEMA = "{id} long, n_tokens long, ids_sha256 string, decoded_sha256 string"
NEVER = 1 << 60
# Words of the tokenizer's own pattern that a worker keeps, beside the runs of text they make up.
KNOWN_WORDS = 500_000
# Marks that often follow a word and never begin a short form such as 's.
MARKS = ".,;:!?)]}\"-"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(moved)}


class WordSplitter:
    """The words of a tokenizer of this kind in runs of text without white space: composed,
    lower-cased, cut by its pattern, which keeps letters together and marks together, and
    spelt in its letters."""

    def __init__(self, spec: dict):
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()

    def split(self, chunks: list[str]) -> tuple[list[list[str]], dict[str, str]]:
        """The words of each run, and how each distinct word is spelt."""
        def cut(run: str) -> list[str]:
            letters = run.rstrip(MARKS)  # mostly a word, or one with marks behind it
            if letters.isalpha():
                return [run] if letters == run else [letters, run[len(letters):]]
            return self.words.findall(run)

        composed = lower_each(unicodedata.normalize("NFC", "\n".join(chunks))).split("\n") if chunks else []
        parts = list(map(cut, composed))
        spelt = {w: w if w.isascii() else "".join(map(self.letters.__getitem__, w.encode())) for w in set().union(*parts)}
        return parts, {w: s.translate(self.letters) if w.isascii() and not w.isprintable() else s for w, s in spelt.items()}


class TrieEncoder:
    """Merge tables of one tokenizer file and the walk over sorted words."""

    def __init__(self, spec: dict, known_words: int = KNOWN_WORDS):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ending: str = model["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in self.vocab.items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s for s, i in added.items()}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") \
            if added else None
        self.splitter = WordSplitter(spec)

        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = self.vocab[left + right]
            a, b = self.vocab[left], self.vocab[right]
            self.merged.setdefault((a, b), (rank, token))
            self.halves.setdefault(token, (a, b, rank))
        self.stable_pairs: dict[tuple[int, int], bool] = {}
        # Tokens by their text: inside a word, and at its end (without the suffix).
        self.inner, self.final = {}, {}
        for text, token in self.vocab.items():
            if not self._whole(token):
                continue
            if self.ending and text.endswith(self.ending):
                self.final[text.removesuffix(self.ending)] = token
            else:
                self.inner[text] = token
        if not self.ending:
            self.final = self.inner
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.known = WordMemo(self.encode_words, known_words)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that have stood at one border of ``token`` while it was built, each
        with the rank of the merge that took it in."""
        edge, taken = [(token, NEVER)], self.halves.get(token)
        while taken:
            edge.append((taken[side], taken[2]))
            taken = self.halves.get(taken[side])
        return edge

    def stable(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their texts stand side by side.

        Merges run in order of rank, equal ranks from the left. A merge across the border
        comes first if its rank is below the one that takes in its left half, and not
        above the one that takes in its right half."""
        known = self.stable_pairs.get((left, right))
        if known is None:
            known = True
            right_edge = self._edge(right, 0)
            for a, a_taken in self._edge(left, 1):
                for b, b_taken in right_edge:
                    crossing = self.merged.get((a, b))
                    if crossing and crossing[0] < a_taken and crossing[0] <= b_taken:
                        known = False
            if len(self.stable_pairs) > 1_000_000:
                self.stable_pairs.clear()
            self.stable_pairs[left, right] = known
        return known

    def _whole(self, token: int) -> bool:
        """Whether the token's own text encodes as this one token."""
        halves = self.halves.get(token)
        return halves is None or (self.stable_before(halves) and self._whole(halves[0]) and self._whole(halves[1]))

    def stable_before(self, halves: tuple[int, int, int]) -> bool:
        """Whether no merge crosses the border of two halves before they are complete."""
        left, right, rank = halves
        return all(not (c := self.merged.get((a, b))) or c[0] == rank and (a, b) == (left, right)
                   or not (c[0] < min(a_taken, rank) and c[0] <= b_taken)
                   for a, a_taken in self._edge(left, 1) for b, b_taken in self._edge(right, 0))

    def _last_token(self, tokens: dict[str, int], word: str, end: int, last: list) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts, given those of all shorter
        prefixes. Only one token fits, so the quickest order serves: short ones first."""
        known = self.stable_pairs
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = tokens.get(word[start:end])
            if token is not None:
                if start == 0:
                    return token, start
                before = last[start][0]
                fits = known.get((before, token))
                if fits or fits is None and self.stable(before, token):
                    return token, start
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Token ids of each word; the words are in sorted order, which visits their trie
        depth first, so the states of the path from the root are all that is kept."""
        last: list = [None]
        before = ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:]
            for end in range(len(last), len(word)):
                last.append(self._last_token(self.inner, word, end, last))
            ids, (token, start) = [], self._last_token(self.final, word, len(word), last)
            while start:
                ids.append(token)
                token, start = last[start]
            ids.append(token)
            yield ids[::-1]
            before = word[:len(last) - 1]

    def encode_words(self, words: list[str]) -> Iterator[tuple[bytes, str]]:
        """Like ``encode_chunks``, for sorted words of the tokenizer's pattern, spelt in its letters."""
        for ids in self.encode_sorted(words):
            yield struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def encode_chunks(self, chunks: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each run of text without white space: its ids as little-endian 32-bit
        integers, and the text that they decode to."""
        parts, spelt = self.splitter.split(chunks)
        self.known.learn([spelt.values()])
        for part in parts:
            found = [self.known[spelt[w]] for w in part]
            yield found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), " ".join([f[1] for f in found]))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: this tokenizer has no decoder, so tokens are set apart by
        one space and keep their word ends."""
        return " ".join(map(self.strings.__getitem__, ids))


def lower_each(text: str) -> str:
    """Lower case, letter by letter: a capital sigma does not look at its neighbours."""
    return text.replace("Σ", "σ").lower()


def _encoder(content: bytes, remembered: int) -> tuple[TrieEncoder, WordMemo]:
    encoder = TrieEncoder(json.loads(content), remembered)
    return encoder, WordMemo(encoder.encode_chunks, min(remembered, MEMO_WORDS))


def encode_texts(encoder: TrieEncoder, memo: WordMemo, texts: list[str]) -> Iterator[tuple[bytes, str]]:
    """Ids and decoded text of each whole text; special strings in a text count as their tokens."""
    split = []
    for text in texts:
        pieces = encoder.added_pattern.split(text) if encoder.added_pattern and "<|" in text else [text]
        split.append([(p, runs_of(p)) for p in pieces])
    memo.learn(chunks for pieces in split for p, chunks in pieces if p not in encoder.added)
    for pieces in split:
        found = []
        for piece, chunks in pieces:
            if piece in encoder.added:
                found.append((struct.pack("<I", encoder.added[piece]), piece))
            else:
                found += [memo[c] for c in chunks]
        yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[0]])


def encode_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text", remembered: int = KNOWN_WORDS) -> DataFrame:
    """Encode each whole text, decode the ids again, and return one row per input row:
    the id, ``n_tokens``, and SHA-256 digests of the ids and of the decoded text.

    A null text counts as empty: no tokens and the digests of nothing. A null id stays
    null, repeated rows give repeated results, an empty table gives no rows, and further
    columns are ignored. The tokenizer file is read where the job is started and sent to
    the executors, which need not have it. A worker remembers at most ``remembered`` words:
    fewer take less memory and more time, and the results are the same."""
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    key, sent = f"encoder {remembered} {hashlib.sha256(content).hexdigest()}", documents.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memo = held(key, lambda: _encoder(sent.value, remembered))
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for _, texts in text_slices(batch.column(1).to_pylist()):
                for ids, decoded in encode_texts(encoder, memo, texts):
                    counts.append(len(ids) // 4)
                    ids_digests.append(hashlib.sha256(ids).hexdigest())
                    text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column])
    return rows.mapInArrow(encode, SCHEMA.format(id=id_column))
