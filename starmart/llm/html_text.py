"""Main text of web pages by consensus among the pages of a host.

Every page scores its containers by the running text in them and votes for their paths,
written as tags and classes without numbers, so that they are alike on pages made from one
template. Votes are summed per host, and every page is read again with its host's winner.
A page on which a guess by itself would go wrong is thus read like its siblings.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.stored import store

# Comments, elements whose content is not markup, tags, and other declarations. Whatever a
# cut-off page leaves open runs to its end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)([^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+)(?:>|\Z)|<[!?/a-z][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset("body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption hr "
    "address details summary nav header footer aside form fieldset menu dialog html head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag of the first kind ends an open element of the second, up to the nearest container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Elements beside the main text, by tag and by the words in their class, id or role. A name
# may also tell what a wrapper of the whole page contains; ``Named`` tells them apart.
ASIDE_TAGS = frozenset("head nav header footer aside button select menu dialog".split())
TITLES = "titles"  # state inside the header of an article, of which only the headings belong to the text
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert popup modal overlay newsletter subscribe subscription sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer header comment comments disqus reply replies respond share sharing social related "
    "recommended widget pagination pager login signup search toolbar complementary contentinfo".split())
DEEPEST = 60  # containers below this depth count as part of the one there


@dataclass
class Container:
    """One element that may hold the main text."""

    path: str
    parent: Container | None
    depth: int
    in_article: bool  # it or an element around it is marked as the article


@dataclass
class Named:
    """The page, or an element in it with one of ``ASIDE_NAMES``: a sidebar, or perhaps a
    wrapper that has one. A form counts as one, as some pages stand in a form as a whole."""

    parent: Named | None
    only: bool  # each of its names has such a word, as in "comments" but not in "post comments-open"
    around: int  # articles around it that start in its parent
    before: int  # the parent's ``plain`` where this one starts
    articles: int = 0  # articles that start in it but in no named element further in
    holds_article: bool = False
    text: int = 0  # characters in it outside links
    plain: int = 0  # the same without elements in it that are only named so
    aside: bool = False  # whether it stands beside the main text, known when the whole page is read

    def close(self) -> None:
        """Count what is in it for the element around it."""
        self.parent.text += self.text
        self.parent.plain += 0 if self.only else self.plain

    def add_article(self) -> None:
        self.articles += 1
        named = self
        while named is not None and not named.holds_article:
            named.holds_article, named = True, named.parent

    def is_wrapper(self) -> bool:
        """It holds the article, or most of the text in its parent. Comments are often longer
        than what they follow, so an element that is only named so needs far more than there
        is beside it, and hardly any before it."""
        if self.only:
            most = not self.parent.plain or self.plain > max(4 * self.parent.plain, 20 * self.before)
        else:
            most = 2 * self.text > self.parent.plain
        if self.parent.articles > self.around:  # there is an article beside it
            return most and (self.holds_article or self.around > 0)
        return most or self.holds_article


@dataclass
class Block:
    """Text of one paragraph, heading, list item or the like."""

    container: Container
    heading: int = 0  # 1 to 6 for h1 to h6
    parts: list[tuple[Named, str, bool]] = field(default_factory=list)  # where it stands, text, whether it is a link


def read_blocks(page: str) -> list[tuple[Container, str, int, int]]:
    """The blocks of a page outside menus, adverts and the like, in page order: where each
    stands, its text with white space made even, how much of it is running text (less for
    links, nothing for lists of them), and its level if it is a heading, else 0."""
    root = Container("", None, 0, False)
    whole = Named(None, False, 0, 0)
    all_named: list[Named] = []
    # Open elements: tag, container, whether its tag sets it aside, the named element around
    # it, and the number of articles between the two.
    open_elements: list[tuple[str, Container, bool | str, Named, int]] = [("", root, False, whole, 0)]
    blocks, block, links, at = [], Block(root), 0, 0

    def add(text: str) -> None:
        if text and not open_elements[-1][2]:
            text = markup.unescape(text) if "&" in text else text
            named = open_elements[-1][3]
            named.text += 0 if links else len(text.strip())
            named.plain += 0 if links else len(text.strip())
            block.parts.append((named, text, links > 0))

    def end(first: int) -> None:
        while len(open_elements) > first:
            named = open_elements.pop()[3]
            if open_elements and open_elements[-1][3] is not named:
                named.close()

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i][0] in tags:
                end(i)
                return
            if open_elements[i][0] in within:
                return

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found[2] else 1
        if tag == "br":
            add(" ")
        if tag in BLOCKS:
            blocks.append(block)
        if found[2]:
            close((tag,))
        elif tag not in VOID:
            if tag in BLOCKS:
                close(("p",), CONTAINERS)
            if tag in ENDS:
                close(ENDS[tag], CONTAINERS - {"td"} | {"table", "ul", "ol", "dl"})
            _, container, aside, named, around = open_elements[-1]
            names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(found[4])} if "=" in found[4] else {}
            if aside == TITLES and tag in HEADINGS:
                aside = False
            elif not aside and tag == "header" and container.in_article:
                aside = TITLES
            elif tag in ASIDE_TAGS:
                aside = True
            listed = [not ASIDE_NAMES.isdisjoint(re.findall("[a-z]+", name)) for name in " ".join(names.values()).lower().split()]
            if not aside and (tag == "main" or tag == "article" and not any(listed)):
                named.add_article()
                around += 1
            elif not aside and (any(listed) or tag == "form") and tag not in ("body", "html", "article"):
                named, around = Named(named, all(listed), around, named.plain), 0
                all_named.append(named)
            if tag in CONTAINERS and container.depth < DEEPEST:
                classes = sorted(set(re.sub(r"\d+", "", names.get("class", "")).split()))
                container = Container(f"{container.path}>{'.'.join([tag, *classes])}", container, container.depth + 1,
                                      container.in_article or tag in ("article", "main"))
            open_elements.append((tag, container, aside, named, around))
        if tag in BLOCKS:
            block = Block(open_elements[-1][1], int(tag[1]) if tag in HEADINGS and not found[2] else 0)
    add(page[at:])
    blocks.append(block)
    end(1)
    for named in all_named:  # those around it come first
        named.aside = named.parent.aside or not named.is_wrapper()
    found_blocks = []
    for block in blocks:
        parts = [(text, linked) for named, text, linked in block.parts if not named.aside]
        if even := " ".join("".join(text for text, _ in parts).split()):
            linked = sum(len(text) for text, linked in parts if linked)
            found_blocks.append((block.container, even, max(0, len(even) - 3 * linked), block.heading))
    return found_blocks


def around(container: Container) -> list[Container]:
    """The container and all around it, from the outermost on."""
    found = []
    while container is not None and container.path:
        found.append(container)
        container = container.parent
    return found[::-1]


def whole_text(blocks: list[tuple[Container, str, int, int]]) -> Container | None:
    """The innermost container that holds the longest running text of the page and the heading
    above it or, if that may head only a part, the running text next to it; None inside an article."""
    sizes: dict[int, int] = defaultdict(int)
    for container, _, weight, heading in blocks:
        sizes[id(container)] += 0 if heading else weight
    longest = max((b[0] for b in blocks), key=lambda container: sizes[id(container)], default=None)
    if longest is None or longest.in_article or not longest.path:
        return None
    chain = around(longest)
    start = next(i for i, b in enumerate(blocks) if b[0] is longest and b[2] and not b[3]) if sizes[id(longest)] else 0
    # The heading is the last one of the highest level above the text. Links are no headings.
    above = [(heading, -i) for i, (_, _, weight, heading) in enumerate(blocks[:start]) if heading and weight]
    if above:
        level, last = min(above)
        beside = {id(c) for c in around(blocks[-last][0])}
        shared = next((c for c in reversed(chain) if id(c) in beside), None)
        if level == 1 or shared is not longest:
            return shared
    held: dict[int, int] = defaultdict(int)
    for container, _, weight, heading in blocks:
        for c in around(container):
            held[id(c)] += 0 if heading else weight
    # Parts of the whole body need not belong together.
    return next((c for c in reversed(chain) if held[id(c)] > sizes[id(longest)] and not c.path.rpartition(">")[2].startswith("body")), longest)


def score_paths(blocks: list[tuple[Container, str, int, int]]) -> dict[str, int]:
    """Votes of one page: a thousand, shared among its container paths. Text counts for its
    container, for all around it up to the article or ``whole_text``, and half as much for
    each further one."""
    scores: dict[str, float] = defaultdict(float)
    whole = whole_text(blocks)
    for container, _, weight, _ in blocks:
        chain = around(container)
        full = whole is not None and len(chain) >= whole.depth and chain[whole.depth - 1] is whole
        for container in reversed(chain):
            scores[container.path] += weight
            in_article = container.in_article and container.parent is not None and container.parent.in_article
            if not (in_article or full and container.depth > whole.depth):
                weight /= 2
    total = sum(scores.values())
    return {path: round(1000 * score / total) for path, score in scores.items()} if total else {}


def best_path(scores: dict[str, int]) -> str | None:
    """The path with most votes; among equals the outermost, then the first by name."""
    return min(scores, key=lambda path: (-scores[path], path.count(">"), path), default=None)


def main_text(page: str, path: str | None) -> str:
    """The blocks inside containers with the given path, or with the page's own best one if
    it has none of them; the whole page if no container has text."""
    blocks = read_blocks(page)
    for wanted in (path, best_path(score_paths(blocks))):
        inside = [text for container, text, _, _ in blocks
                  if wanted and (container.path == wanted or container.path.startswith(wanted + ">"))]
        if inside:
            return "\n\n".join(inside)
    return "\n\n".join(text for _, text, _, _ in blocks)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """For each page its id, url, main ``text`` with blocks set apart by an empty line, and
    ``n_chars``, the text's code points.

    A null or empty page has an empty text; pages of any length count whole, and an empty
    table gives no rows. Null ids and urls stay null. A page without a host in its url is read by its
    own best container. Repeated rows vote again and give repeated results; further columns
    are ignored."""
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    rows = pages.select(pages[id_column].cast("long").alias("id"), pages[url_column].alias("url"),
                        pages[html_column].alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for where, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                for path, score in score_paths(read_blocks(page.as_py() or "")).items():
                    votes[where, path] += score
            keys = list(votes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"])

    votes = rows.where("host != ''").select("host", "html").mapInArrow(vote, "host string, path string, votes long") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    outer_first = F.struct(F.col("votes"), -F.size(F.split("path", ">")), F.col("path"))
    # Stored, so that Spark knows their size and moves whole pages only if it must.
    winners = store(votes.groupBy("host").agg(F.max_by("path", outer_first).alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", path) for page, path in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, url_column, "text", "n_chars"])

    return rows.join(winners, "host", "left").select("id", "url", "html", "path") \
        .mapInArrow(extract, f"{id_column} long, {url_column} string, text string, n_chars long")
