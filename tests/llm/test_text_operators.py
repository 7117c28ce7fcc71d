"""Text operators against their tokenizer libraries, brute force and held-out labels.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from starmart.llm import bpe, decontamination, jobs, language_id, quality, simhash, token_counts
from starmart.functions.graph import connected_components

DOCUMENTS = "doc_id long, text string, id string, print string, hash long, n_words string"
ODD_TEXTS = [
    None, "", " ", "...", "a", "A  b   c ", "\t\n a\r\n", "▁▁ a ▁", "<s> </s> <unk> <0x0A>", "\x00 \x1c x\x1fy \x85 \xa0", "don't I'LL we'VE",
    "Σας ΟΔΟΣ İI ﬁ K", "<|startoftext|> hi<|endoftext|>x <|STARTOFTEXT|>", "日本語テスト ½ ² x²", "é ́x 가", "😀👨‍👩‍👧 !!!???",
    "aaaa " * 300, "a" * 3000, "word " * 20_000, " " * 500]


def frame(spark, texts):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", "x", 1, "x") for i, t in enumerate(texts)], DOCUMENTS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()
    letters = random.Random(1)
    mixed = ["".join(letters.choice("abcde  éñ\t\n'ß%   #tinhe") for _ in range(80)) for _ in range(300)]
    return ODD_TEXTS + mixed + [r.text for r in rows]


def test_encoding_equals_the_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = {}
    for i, e in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        decoded = tokenizer.decode(e.ids, skip_special_tokens=False)
        expected[i] = (len(e.ids), hashlib.sha256(struct.pack(f"<{len(e.ids)}I", *e.ids)).hexdigest(),
                       hashlib.sha256(decoded.encode()).hexdigest())
    found = bpe.encode_documents(frame(spark, texts), vocabulary("word_bpe_49k.json")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_token_counts_equal_the_model(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    expected = {i: (len((t or "").encode()), len(n), len(n) > 50) for i, (t, n) in enumerate(zip(texts, model.encode([t or "" for t in texts])))}
    found = token_counts.count_tokens(frame(spark, texts), vocabulary("piece_bpe_32k.model"), limit=50).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_language_is_right_on_held_out_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = jobs.identify_languages(spark, small).where("held_out").join(documents, "doc_id").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)


def test_language_of_texts_without_letters_is_undetermined(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "x", None)],
                                     "doc_id long, text string, lang string")
    model = language_id.train_language_model(labelled, vocabulary("piece_bpe_32k.model"))
    assert model.languages == ["en", "fr"]
    asked = frame(spark, [None, "", "12 ½ !", "the dog", "le chien", "the dog", "x" * 5000])
    found = {r.doc_id: r for r in language_id.predict_language(asked, model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "fr", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = language_id.train_language_model(labelled.where("doc_id > 3"), vocabulary("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language_id.predict_language(asked, unlabelled).collect()} == {"und"}


def test_forward_sums_count_every_segmentation():
    pieces = ["▁a", "▁", "a", "b", "ab", "▁ab"]
    chance = dict(zip(pieces, (0.1, 0.2, 0.3, 0.05, 0.15, 0.2)))
    # ▁ab; ▁ ab; ▁a b; ▁ a b
    whole = 0.2 + 0.2 * 0.15 + 0.1 * 0.05 + 0.2 * 0.3 * 0.05
    counts = dict.fromkeys(pieces, 0.0)
    for piece, n in language_id.expected_pieces("ab", chance, 3):
        counts[piece] += n
    assert counts["▁ab"] == pytest.approx(0.2 / whole)
    assert counts["b"] == pytest.approx((0.1 * 0.05 + 0.2 * 0.3 * 0.05) / whole)


def segmentation_sum(word, chance):
    """Probability of a word summed over its listed segmentations."""
    if not word:
        return 1.0
    starts = [(chance[word[:n]], n) for n in range(1, len(word) + 1) if word[:n] in chance]
    if word[0] not in chance:
        starts.append((language_id.UNKNOWN_CHARACTER, 1))
    return sum(p * segmentation_sum(word[n:], chance) for p, n in starts)


def test_word_scores_equal_sums_over_listed_segmentations(monkeypatch):
    pieces = ["▁", "a", "b", "ab", "ba", "▁a", "aba", "bb"]
    draw = random.Random(2)
    chances = [{p: draw.uniform(0.01, 0.3) for p in pieces} for _ in range(2)]
    table = np.array([[c[p] for c in chances] for p in pieces] + [[language_id.UNKNOWN_CHARACTER] * 2])
    model = language_id.LanguageModel(["x", "y"], {p: i for i, p in enumerate(pieces)}, table, 3)
    words = sorted({"".join(draw.choices("aabbc", k=draw.randint(1, 12))) for _ in range(60)})
    long = ["ab" * 2500]
    whole = list(language_id.word_log_probabilities(long, model))
    monkeypatch.setattr(language_id, "RESCALE", 4)
    for word, found in zip(words, language_id.word_log_probabilities(words, model)):
        assert found == pytest.approx([math.log(segmentation_sum("▁" + word, c)) for c in chances])
        counts = dict.fromkeys(pieces, 0.0)
        for piece, n in language_id.expected_pieces(word, chances[0], 3):
            counts[piece] += n
        assert sum(n * len(p) for p, n in counts.items()) + word.count("c") == pytest.approx(len(word) + 1)
    assert np.isfinite(whole).all() and list(language_id.word_log_probabilities(long, model))[0] == pytest.approx(whole[0])


def windows(text, span):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(simhash.CAPITALS))
    size = min(span, len(words))
    return words, {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination_equals_comparing_all_windows(spark, seed):
    draw = random.Random(seed)
    words = "a b C d é É Σ σ x1 kK".split()
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 9, 10, 40, 200]))) for _ in range(120)] + ODD_TEXTS
    items = [" ".join(draw.choices(words, k=n)) for n in (4, 5, 0, 12)] + [f"q, {(t or '')[5:60]}. z" for t in texts[:40]] + [None, "", texts[3]]
    ids = [*range(len(items) - 1), 5]  # one id comes twice
    expected = {}
    known = [(i, w) for i, t in zip(ids, items) for w in windows(t, 10)[1]]
    for doc_id, text in enumerate(texts):
        has, _ = windows(text, 10)
        hit, found = set(), set()
        for item, w in known:
            for at in range(len(has) - len(w) + 1):
                if has[at] == w[0] and tuple(has[at:at + len(w)]) == w:
                    hit.update(range(at, at + len(w)))
                    found.add(str(item))
        expected[doc_id] = (len(has), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(list(zip(ids, items)), "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found} == expected


def test_contamination_of_rows_and_items_without_ids_of_their_own(spark):
    documents = spark.createDataFrame([(1, "x a b c"), (1, "y"), (1, "y"), (None, "a b c"), (None, "d e z"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a b c"), (None, "d e")], "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        (1, 4, 3, ["7"], True), (1, 1, 0, [], False), (1, 1, 0, [], False),
        (None, 3, 3, ["7"], True), (None, 3, 2, [], True), (None, 0, 0, [], False)], key=repr)


def test_repetitive_texts_take_work_in_proportion_to_their_length(spark):
    benchmark = spark.createDataFrame([(1, "word " * 1600)], "item_id long, text string")
    started = time.monotonic()
    found = decontamination.find_contamination(frame(spark, ["word " * 16_000, "word " * 9]), benchmark).collect()
    assert {(r.n_words, r.n_hit) for r in found} == {(16_000, 16_000), (9, 0)}
    assert time.monotonic() - started < 60


def test_an_empty_benchmark_hits_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, ["a b", None]), benchmark).collect()
    assert sorted((r.n_words, r.n_hit) for r in found) == [(0, 0), (2, 0)]


def test_fingerprint_equals_its_definition():
    text = "The cat  sat\ton the MAT"
    shingles = ["the cat sat", "cat sat on", "sat on the", "on the mat"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text, 3) % (1 << 64) == expected
    assert simhash.fingerprint("Two words", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("group_size", [256, 4])
def test_near_pairs_misses_none_also_in_split_groups(spark, group_size):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(8)]
    prints = {0, 1, *centres} | {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for c in centres for _ in range(40)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), 3, group_size).collect()
    assert {(r.a, r.b) for r in found} == expected


@pytest.mark.parametrize("frequent", [1000, 3])
def test_near_duplicates_of_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(simhash, "FREQUENT", frequent)
    text = " ".join(f"w{i}" for i in range(400))
    found = simhash.near_duplicates(frame(spark, ["own words here now", None, text, text + " ", "", text.upper(), "x"])).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 1, 2: 2, 3: 2, 4: 1, 5: 2, 6: 6}
    assert {r.doc_id: r.fingerprint for r in found}[4] == "0" * 16


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (None, 3), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 400)}}


def test_quality_keeps_good_documents_and_few_others(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = jobs.select_quality(spark, small).join(labels, "doc_id").collect()
    good, bad = ([r.kept for r in found if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.98 * len(good)
    assert sum(bad) < 0.1 * len(bad)


def test_resampling_keeps_the_number_asked_for(spark):
    texts = ["good words here"] * 5 + ["bad %%% ###"] * 5 + [None, "", " "]
    good = spark.createDataFrame([("good words",)], "text string")
    found = quality.resample(frame(spark, texts), good, keep=4).collect()
    assert sum(r.kept for r in found) == 4
    assert not any(r.kept for r in found if r.log_weight is None)
    assert sum(r.kept for r in quality.resample(frame(spark, texts), good.where("false")).collect()) == 10


def test_kth_largest_counts_ties(spark):
    values = [1.0, 5.0, 5.0, 2.0, 9.0] + [3.0] * 50
    made = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 3, 4, 53, 55):
        assert quality.kth_largest(made, k, direct=2) == sorted(values, reverse=True)[k - 1]
    assert quality.kth_largest(made, 56) is None


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, ["x"]).where("false")
    good = none.select("text")
    model = language_id.train_language_model(none.selectExpr("doc_id", "text", "id as lang"), vocabulary("piece_bpe_32k.model"))
    for result in (bpe.encode_documents(none, vocabulary("word_bpe_49k.json")), simhash.near_duplicates(none),
                   token_counts.count_tokens(none, vocabulary("piece_bpe_32k.model"), 1), quality.resample(none, good),
                   language_id.predict_language(none, model),
                   decontamination.find_contamination(none, spark.createDataFrame([(1, "a b")], "item_id long, text string"))):
        assert result.collect() == []
