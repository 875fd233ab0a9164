"""Main text of web pages by minimum-cut labelling of their text blocks.

Every block of text is a node. What a block's tags, names, links and length say
of it becomes a capacity to the terminal "content" or "boilerplate"; blocks that
follow each other or lie close in the document tree are tied by smoothness
edges. The maximum flow between the terminals fills the edges where cutting is
cheapest, and the blocks still reachable from "content" are the main text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope.llm.shared import row_slices
from deployscope.sources.tables import read_table

BLOCK_TAGS = frozenset(
    "html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption address form fieldset details summary dialog menu button select option textarea label hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN_TAGS = frozenset("script style title template noscript svg iframe object canvas".split())
PLAIN_TAGS = frozenset("nav footer aside form menu dialog button select textarea label".split())
#: Words in class, id and role that name what is not the article.
PLAIN_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert newsletter subscribe "
    "signup share sharing social related recommended popular trending sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "pager footer header masthead toolbar widget login search popup modal overlay copyright legal disclaimer contentinfo complementary "
    "dialog alertdialog".split())
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
CONTENT_WORDS = frozenset("article content post entry story main text body".split())

# Log odds that a block is content, added up over what is known of it.
ARTICLE, CONTENT_NAME, BOILERPLATE, ALL_LINKS, LONG_TEXT, SENTENCE = 3.0, 1.5, -6.0, -4.0, 2.0, 0.5
LONG = 200
# Strength of the edges between blocks that follow each other, and between close ones in the tree.
ADJACENT, NEAR = 0.2, 0.6

_NAME = re.compile(r"[A-Z]?[a-z]+")
_OPEN_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_SENTENCE_END = re.compile(r"[.!?…。]['\")»”]*$")


class _Place:
    """An element that holds blocks: its parent, its depth, and what its names say.

    ``plain`` is the element around it, or itself, whose tag or names speak against content. If these are those of a
    form or only names, that element is ``loose``: it may as well wrap the whole article. ``article`` is the nearest article or main.
    """

    __slots__ = ("tag", "parent", "depth", "good", "plain", "loose", "hidden", "article")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: _Place | None):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.good, self.plain, self.loose = (parent.good, parent.plain, False) if parent else (0.0, None, False)
        self.article: _Place | None = self if tag in ("article", "main") else parent and parent.article
        self.hidden = bool(parent and parent.hidden) or "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "")
        if tag in ("html", "body"):
            return
        words = {w.lower() for key in ("class", "id", "role") for w in _NAME.findall(attributes.get(key) or "")}
        if tag in ("article", "main"):
            self.good = ARTICLE
        elif words & CONTENT_WORDS:
            self.good = max(self.good, CONTENT_NAME)
        if self.article:
            words.discard("header")  # an article's header holds its headline
        if tag in PLAIN_TAGS - {"form"} or words & COMMENT_WORDS or tag == "header" and not self.article:
            self.plain = self
        elif (tag == "form" or words & PLAIN_WORDS and tag not in ("article", "main")) and (self.plain is None or self.plain.loose):
            self.plain, self.loose = self, True


class _Blocks(HTMLParser):
    """Text blocks of a page: text, share of it in links, and place."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.place = _Place("html", {}, None)
        self.open: Counter[str] = Counter()  # elements around the current place, by tag
        self.found: list[tuple[str, float, _Place]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.place.hidden:
            self.found.append((text, min(1.0, self.linked / len(text)), self.place))
        self.parts, self.linked = [], 0

    def leave(self) -> None:
        self.open[self.place.tag] -= 1
        self.place = self.place.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN_TAGS:
            self.unseen += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.place.parent and self.place.tag in ("p", "li") and tag in (("li",) if self.place.tag == "li" else BLOCK_TAGS):
                self.leave()
            if tag not in VOID_TAGS:
                self.place = _Place(tag, dict(attrs), self.place)
                self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN_TAGS:
            self.unseen = max(0, self.unseen - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open[tag]:
                while self.place.tag != tag:
                    self.leave()
                self.leave()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def wrappers(blocks: list[tuple[str, float, _Place]]) -> set[_Place]:
    """Loose elements around the page's main article: one with more text than all that nothing speaks against."""
    free, wrapped = 0.0, Counter()
    for text, linked, place in blocks:
        unlinked = len(text) * (1 - linked)
        if place.plain is None:
            free += unlinked
        elif place.plain.loose and place.article and place.article.plain is place.plain:
            wrapped[place.article] += unlinked
    return {article.plain for article, size in wrapped.items() if size > free}


def log_odds(text: str, linked: float, place: _Place, spared: set[_Place]) -> float:
    """How much more likely a block is content than boilerplate, before its neighbours have a say."""
    ending = SENTENCE if _SENTENCE_END.search(text) else 0.0 if place.tag in HEADINGS else -SENTENCE
    own = LONG_TEXT * min(len(text), LONG) / LONG + ALL_LINKS * linked + ending
    return own + (place.good if place.plain is None or place.plain in spared else BOILERPLATE)  # an advert is none of its article


def _distance(a: _Place, b: _Place) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Blocks on the content side of the minimum cut.

    Flow goes from blocks with positive odds to those with negative ones, along
    shortest paths found level by level, until no path is left.
    """
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(odds)
    while True:
        level = {i: 0 for i, x in enumerate(left) if x > 1e-9}
        queue, reached = deque(level), False
        while queue:
            a = queue.popleft()
            reached |= left[a] < -1e-9
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if not reached:
            return [i in level for i in range(len(odds))]
        ways = {i: iter(list(room[i])) for i in level}
        for start in [i for i, depth in level.items() if depth == 0]:
            path = [start]
            while path and left[start] > 1e-9:
                a = path[-1]
                if left[a] < -1e-9:
                    flow = min(left[start], -left[a], *(room[x][y] for x, y in zip(path, path[1:])))
                    left[start] -= flow
                    left[a] += flow
                    for x, y in zip(path, path[1:]):
                        room[x][y] -= flow
                        room[y][x] += flow
                    ways.update((x, iter(list(room[x]))) for x in path)
                    path = [start]
                    continue
                following = next((b for b in ways[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
                if following is None:
                    level[path.pop()] = -1
                else:
                    path.append(following)


def main_text(html: str) -> str:
    """The main text of a page, one line for each block; empty if it has none."""
    page = _Blocks()
    page.feed(_OPEN_TAG.sub("", html))
    page.close()
    page.end_block()
    blocks = page.found
    edges, last = [], {}
    for i, (_, _, place) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT + NEAR / (1 + _distance(blocks[i - 1][2], place))))
        sibling = last.get(place.parent)
        if sibling is not None and sibling != i - 1:
            edges.append((sibling, i, NEAR / 3))
        last[place.parent] = i
    spared = wrappers(blocks)
    kept = content_side([log_odds(*b, spared) for b in blocks], edges)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the page source; a null page has an empty text."""
    rest = [f for f in pages.schema if f.name not in (html, "text")]
    schema = T.StructType([*rest, T.StructField("text", T.StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, html):
                texts = [main_text(h or "") for h in rows.column(html).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in rest), pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*(f.name for f in rest), html).mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
