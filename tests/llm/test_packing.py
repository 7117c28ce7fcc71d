"""Packed sequences hold every token once and next to no padding. Texts are made up."""

from __future__ import annotations

import os
import random
import struct
import weakref
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from starmart.llm import packing
from starmart.llm.shared import held, let_go
from test_text_operators import ODD_TEXTS, frame


@pytest.mark.parametrize("seed", range(6))
def test_sequences_cover_all_lengths_without_padding(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([1, 2, 63, 64, 65, 200, draw.randint(1, 64), draw.randint(1, 20)]) for _ in range(draw.choice([1, 3, 500]))]
    covered, whole = defaultdict(int), 0
    for sequence in packing.pack(lengths, 64):
        size = sum(length for _, _, length in sequence)
        assert size <= 64 and size & size - 1 == 0
        for i, start, length in sequence:
            assert length > 0
            covered[i] += length
            whole += length == lengths[i]
    assert [covered[i] for i in range(len(lengths))] == lengths


def test_documents_of_one_class_share_sequences_in_fixed_numbers():
    # 30 documents of class 3 would fill 10 sequences; the long ones close their gaps.
    lengths = [18] * 30 + [50] * 4
    sequences = list(packing.pack(lengths, 64))
    shared = [s for s in sequences if sum(lengths[i] == 18 for i, _, _ in s) == 3]
    assert len(shared) == 10 and all(sum(p[2] for p in s) == 64 for s in shared)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_pieces_join_to_the_tokenizer_s_ids(spark, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + [None, "same text", "same text"]
    rows = packing.pack_documents(frame(spark, texts).repartition(3), file, capacity=64).collect()
    found, used = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, struct.unpack(f"<{r.length}I", r.ids), r.doc_tokens))
        used[r.sequence_id].append((r.offset, r.length))
    for i, e in enumerate(Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = []
        for start, part, total in sorted(found[i]):
            assert start == len(ids) and total == len(e.ids) + 1
            ids += part
        assert ids == [*e.ids, 2]
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and end & end - 1 == 0


def test_known_words_are_not_merged_again_with_other_marks_or_capitals(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, "rb") as f:
        memo, cut = packing._encoder(f.read())
    whole, new = Tokenizer.from_file(file), []
    compute = memo.compute
    monkeypatch.setattr(memo, "compute", lambda pieces: new.extend(pieces) or compute(pieces))
    for text in ["Sorted words", "sorted, WORDS! (words)", "it's 'S ''s -'s a_b'll \x1cx 12ab", "J\u030c \u0130I\u0307 \u00c9t\u00e9,", "a<|endoftext|>B"]:
        pieces = cut(text)
        memo.learn([pieces])
        ids = whole.encode(text, add_special_tokens=False).ids
        assert b"".join(map(memo.__getitem__, pieces)) == struct.pack(f"<{len(ids)}I", *ids)
    assert new.count("sorted") == new.count("words") == 1


def test_workers_free_what_they_kept_even_if_it_refers_to_itself():
    class Encoder:
        def __init__(self):
            self.itself = self

    kept = weakref.ref(held("made up", Encoder))
    assert kept() is held("made up", Encoder)
    let_go()
    assert kept() is None


def test_an_empty_table_gives_no_pieces(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(frame(spark, ["x"]).where("false"), file).collect() == []
    nameless = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.doc_tokens for r in packing.pack_documents(nameless, file).where("start = 0").collect()] == [3, 3]
