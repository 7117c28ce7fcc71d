"""Page extraction, archives, vector search and chat formatting on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid

import pytest

from starmart.llm import conversations, html_text, vector_search, warc
from starmart.session import shared_folder

PAGES = "page_id long, url string, html string, text string, host string"


def frame(spark, pages):
    return spark.createDataFrame([(*p, "x", "x") for p in pages], PAGES)


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain", "plain"), ("<p>one<p>two &lt;3&nbsp;<b>x</b>y<br>z", "one\n\ntwo <3 xy z"), ("<!-- open", ""), ("<a href=\"x", ""),
    ("<nav>menu</nav><div class='post'><p>A long text.</p></div><div class='comments'><p>first!</p></div><footer>f", "A long text."),
    ("<article><h1>T</h1><form>f</form><section><p>much more text</section><aside>no</aside>tail</article>", "T\n\nmuch more text\n\ntail"),
    ("<script>var a='<p>no</p>'</script><ul><li>one<li>two</ul>", "one\n\ntwo"), ("a < b &amp c", "a < b & c")])
def test_main_text(page, text):
    assert html_text.main_text(page, None) == text


STORY, TALK = "<p>A story with many words.</p>", "<p>Talk about it.</p>"


@pytest.mark.parametrize("page", [
    f"<div class='site with-sidebar'><article>{STORY}</article><div class='sidebar'>{TALK}</div></div>",
    f"<div class='with-sidebar'><div id='header'>Site</div><div class='entry'>{STORY}</div></div><div class='ad'>Buy</div>",
    f"<div class='post comments-open'>{STORY}</div><div class='comments'>{TALK * 9}</div>",
    f"<div class='post comments-open'>{STORY}</div><ol class='comments'><li class='comment'><article class='comment-body'>{TALK * 9}</article></ol>",
    f"<main><div class='notice-page text'>{STORY}<span class='share'>Share</span></div><div class='comments'>{TALK * 3}</div></main>",
    f"<article>{STORY}</article><div class='related posts'><article>{TALK}</article></div>"])
def test_a_wrapper_named_after_a_part_is_not_set_aside(page):
    assert html_text.main_text(page, None) == "A story with many words."


@pytest.mark.parametrize("inside", [
    f"<h1>Title</h1><div class='entry'>{STORY * 9}</div>",
    f"<h1>Title</h1><div class='entry'><h2>Part</h2>{STORY * 9}</div><div class='end'>{STORY}</div>",
    f"<div class='head'><h2>Title</h2></div><div class='text'><div class='entry'>{STORY * 9}</div></div>",
    f"<div class='lead'>{STORY}</div><div class='entry'>{STORY * 9}</div>",
    f"<div class='lead'>{STORY}</div><div class='entry'><h2>Part</h2>{STORY * 9}</div>",
    f"<h1>Title</h1><div class='lead'>{STORY}</div><section>{STORY * 4}</section><section>{STORY * 5}</section>"])
def test_title_and_lead_stay_with_the_text(inside):
    page = f"<body><div class='page'><div class='post'>{inside}</div></div><div class='legal'><p>All rights reserved.</p></div></body>"
    assert html_text.main_text(page, None) == "\n\n".join(re.findall("[^<>]+(?=</[hp])", inside))


@pytest.mark.parametrize("page, text", [
    (f"<body><form action='/'><div class='top'><input><nav>Menu</nav></div><article>{STORY * 2}</article></form>", "A story with many words.\n\nA story with many words."),
    (f"<body><form><div>{STORY}</div></form>", "A story with many words."),
    (f"<body><div>{STORY * 3}<form><p>Your name</p><input></form></div>", "\n\n".join(["A story with many words."] * 3)),
    (f"<article><header><nav>Menu</nav><h1>Title</h1><p>By someone</p></header>{STORY}</article>", "Title\n\nA story with many words."),
    (f"<header><h1>Site</h1></header><article>{STORY}</article>", "A story with many words."),
    (f"<article>{'<div class=header-like-sidebar-wide>' * 90}{STORY * 30}<div class=ad><p>Buy this</p></div></article>",
     "\n\n".join(["A story with many words."] * 30))])
def test_forms_headers_and_deep_adverts(page, text):
    assert html_text.main_text(page, None) == text


def test_elements_nested_without_end_are_read():
    assert html_text.main_text("<div class=widget>" * 20_000 + "deep text", None) == "deep text"


def test_pages_of_a_host_are_read_alike(spark):
    def page(i, story, other):
        return f"<div class='story{i}'><p>{story}</p></div><div class='teaser'><p>{other}</p></div>"

    pages = [(i, f"http://h.example/{i}", page(i, "the story " * 30, "short")) for i in range(5)]
    pages += [(5, "http://h.example/5", page(5, "brief", "a long teaser " * 30)), (6, None, page(6, "brief", "long " * 30)),
              (7, "http://h.example/7", None), (8, "none", "")]
    found = {r.page_id: r for r in html_text.extract_main_text(frame(spark, pages)).collect()}
    assert found[5].text == "brief" and found[5].n_chars == 5
    assert found[6].text.startswith("long")
    assert (found[7].text, found[8].text) == ("", "")
    assert html_text.extract_main_text(frame(spark, pages).where("false")).collect() == []


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example/ñ x\r\ny", "é" * 60), (1, None, "é" * 60), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
             (7, "u", "é" * 60), (8, "u", "x\r\n\r\ny" * 50_000)]
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    manifest = warc.write_archives(frame(spark, pages), folder, file_bytes=500).collect()
    assert sum(r.records for r in manifest) == len(pages) and len(manifest) > 1
    found = {r.page_id: r for r in warc.read_archives(spark, folder, with_payload=True).collect()}
    for page_id, _, page in pages:
        payload = (page or "").encode()
        refers_to = 1 if page_id in (3, 7) else None
        r = found[page_id]
        assert tuple(r)[1:5] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)
        assert r.payload == (None if refers_to else page or "")
    again = warc.write_archives(frame(spark, pages), f"{folder}-again", file_bytes=500).collect()
    assert sorted(again) == sorted(manifest)


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "a", "x" * 200), (None, "b", "y" * 200), (None, "c", "y" * 200), (None, None, None), (5, "d", "x" * 200)]
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    assert sum(r.records for r in warc.write_archives(frame(spark, pages), folder).collect()) == 5
    found = {r.url: (r.page_id, r.refers_to, r.payload) for r in warc.read_archives(spark, folder, with_payload=True).collect()}
    assert found == {"a": (None, 5, None), "b": (None, None, "y" * 200), "c": (None, None, "y" * 200),
                     "urn:page:unknown": (None, None, ""), "d": (5, None, "x" * 200)}


def test_no_pages_give_an_empty_archive(spark):
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    assert warc.write_archives(frame(spark, [(1, "u", "x")]).where("false"), folder).collect() == []
    assert warc.read_archives(spark, folder).collect() == []


def brute_force(rows, k, every):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for q, a in usable:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            result += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(result)


@pytest.mark.parametrize("block", [8192, 60])
def test_top_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", block // 4)
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.0, 0.5, -1.0, 2.0]) * (1 + i % 7 * 3) for _ in range(3)]) for i in range(300)]
    rows += [(1000 + i, [float(1 + i % 5), 2.0, 3.0]) for i in range(200)]
    rows += [(2000, None), (2010, [float("nan")]), (2020, [1.0]), (2030, []), (2040, [None, 1.0]), (2050, [float("inf")]), (2060, [1e6, 1.0])]
    made = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, norm int")
    found = vector_search.top_inner_products(made.where("vec_id % 10 = 0"), made, k=7).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 7, 10)


def test_search_with_few_or_no_vectors(spark):
    made = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_inner_products(made.where("vec_id = 1"), made).collect()] == [(1, 1, 2, 8192)]
    assert vector_search.top_inner_products(made.where("false"), made).collect() == []
    assert vector_search.top_inner_products(made.where("false"), made.where("false")).collect() == []


def test_snapshots_collapse_into_the_longest_conversation(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (3, 2, "user", "bye"), (4, 0, "user", "hi"), (4, 1, "assistant", "other"), (5, 0, "user", "hi"), (5, 1, "assistant", "other"),
             (6, 0, "user", None), (7, 0, "user", ""), (7, 1, None, "<|im_end|>"), (8, None, "user", "last"), (8, 3, "user", "first"),
             (8, 3, "user", "first"), (None, 0, "user", "lost")]
    made = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, length int")
    found = {r.conv_id: r for r in conversations.format_conversations(made).collect()}
    assert {i: (r.n_turns, r.n_copies) for i, r in found.items()} == {3: (3, 1), 4: (2, 2), 6: (1, 1), 7: (2, 1), 8: (2, 1)}
    assert found[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert found[7].text.endswith("<|im_start|>unknown\n< |im_end|><|im_end|>\n")
    assert found[8].text.index("first") < found[8].text.index("last")
    assert conversations.format_conversations(made.where("false")).collect() == []
