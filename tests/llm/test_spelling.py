"""Spelling variants against a comparison of all pairs of words. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import spelling

SCHEMA = "text string, word string, n long, form int"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    found = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return found


@pytest.mark.parametrize("block", [8192, 7])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw, words = random.Random(5), []
    for base in ("aaaaaa", "banana", "stations", "Étoile", "chÀteau", "abcdefgh"):
        variants = [base]
        for _ in range(25):
            word = draw.choice(variants)
            at = draw.randrange(len(word))
            variants.append(draw.choice([word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:]]))
        words += [v for v in variants for _ in range(draw.choice([1, 5, 6, 30, 150, 800]))]
    draw.shuffle(words)
    texts = [" ".join(words[i:i + 40]) for i in range(0, len(words), 40)] + [None, "", "12 ÷×", "word " * 30_000, "x" * 5000]
    rows = [(t, "x", 1, 1) for t in texts]
    found = spelling.group_spellings(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(texts)
    assert any(r[2] not in (r[0], r[1]) for r in expected(texts))


def test_an_empty_table_has_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
