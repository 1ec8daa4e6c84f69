"""Main text of web pages: the contiguous region with the highest score.

A page is a sequence of words and tags.  Words score positive, tags negative, and one linear scan finds the region with
the largest sum: the article, without what surrounds it.  The weights come from pages whose authors marked the main
text themselves (with ``<article>`` or ``<main>``): how often each kind of word and tag lies inside that text and how
often outside.  Elements that are page furniture by their tag, role or name (menus, footers, adverts, forms, reader
comments) are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import extended, pieces, read_corpus_table

# Attributes may hold '>' between quotes; elements of raw text end at their own end tag only.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|iframe|noembed|noframes|xmp)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot"
    " th thead tr ul".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that a new one of the same kind ends, where the end tag was left out.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("td", "th", "tr"), "option": ("option",), "a": ("a",)}
MARKS = ("article", "main")

# Page furniture by tag, by role, and by words in class names and ids.
FURNITURE_TAGS = frozenset("aside button dialog footer form head header menu nav noscript object search select svg template".split())
FURNITURE_ROLES = frozenset("banner complementary contentinfo dialog alert alertdialog form menu menubar navigation search toolbar".split())
FURNITURE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices"
    " notification overlay pager pagination popup promo promotion recommended related replies respond search share sharing sidebar"
    " signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split())
# 'with-sidebar' names a page's layout, 'entry-header' a part of the article.
LAYOUT_WORDS = frozenset("with without has no".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Furniture that cannot hold an article: one that begins inside shows that the end tag was left out.
NEVER_AROUND = frozenset("footer form header nav".split())

# Scores without labelled pages, as if seen so many times; tags not listed score as "other".
PRIOR_COUNT = 50
WORD_PRIORS = {"text": 1.0, "heading": 1.0, "item": 0.6, "link": -0.7}
TAG_PRIORS = {"other": -0.1, "furniture": -0.5, "li": -0.3, "ul": -0.5, "ol": -0.5, "td": -0.5, "tr": -0.5, "table": -1.0,
              "div": -1.0, "section": -1.0, "article": -8.0, "main": -8.0}
# Highest score of a word, and the range of a tag's score; article and main stay at the author's own boundary.
BEST_WORD, TAG_RANGE = 1.0, (-3.0, -0.05)


class Unit(NamedTuple):
    """A stretch of text, or a tag (``text`` is None): its kind, its words, and whether the author marked it as main text."""

    kind: str
    text: str | None
    words: int
    breaks: bool
    marked: tuple[bool, bool]


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag in FURNITURE_TAGS and not (tag == "header" and in_article):
        return True
    for kind, *values in NAMED.findall(attributes):
        value = "".join(values)
        if kind.lower() == "role":
            if value.strip().lower() in FURNITURE_ROLES:
                return True
            continue
        for name in value.split():
            words = {word.lower() for word in NAME_WORDS.findall(name)}
            found = words & FURNITURE_WORDS
            if found == {"header"} and (in_article or words & ARTICLE_WORDS):
                continue
            if found and not words & LAYOUT_WORDS:
                return True
    return False


class _Page:
    """The open elements at a place in a page."""

    def __init__(self):
        self.open: list[str] = []
        self.count: Counter = Counter()
        self.furniture: int | None = None  # how many elements are open around the furniture that we are in

    def pop_to(self, size: int) -> None:
        for tag in self.open[size:]:
            self.count[tag] -= 1
        del self.open[size:]
        if self.furniture is not None and size <= self.furniture:
            self.furniture = None

    def end(self, tags: tuple[str, ...], through_blocks: bool) -> None:
        """End the innermost element of these; only a block's own end tag reaches through other blocks."""
        if not any(self.count[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place] in tags:
                return self.pop_to(place)
            if self.open[place] in BLOCKS and self.open[place] != "p" and not through_blocks:
                return None

    def begin(self, tag: str, attributes: str) -> bool:
        """Open an element; true if page furniture begins with it."""
        if tag in BLOCKS:
            self.end(("p",), False)
        if tag in ENDED_BY:
            self.end(ENDED_BY[tag], tag == "tr")
        if tag in MARKS and self.furniture is not None and self.open[self.furniture] in NEVER_AROUND:
            self.pop_to(self.furniture)
        begins = self.furniture is None and _is_furniture(tag, attributes, self.count["article"] > 0)
        if tag not in VOID:
            if begins:
                self.furniture = len(self.open)
            self.open.append(tag)
            self.count[tag] += 1
        return begins

    def word_kind(self) -> str:
        if self.count["a"]:
            return "link"
        if any(self.count[tag] for tag in HEADINGS):
            return "heading"
        return "item" if self.count["li"] or self.count["td"] else "text"

    def marked(self) -> tuple[bool, bool]:
        return self.count["article"] > 0, self.count["main"] > 0


def page_units(source: str) -> list[Unit]:
    """The words and tags of a page in order; an element of page furniture is one unit."""
    page, units, end = _Page(), [], 0

    def add_text(text: str) -> None:
        if text and page.furniture is None:
            text = html.unescape(text)
            units.append(Unit(page.word_kind(), text, len(text.split()), False, page.marked()))

    for found in MARKUP.finditer(source):
        add_text(source[end:found.start()])
        end = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        shown = page.furniture is None
        if found["close"]:
            page.end((tag,), tag in BLOCKS)
        elif page.begin(tag, found["attributes"]):
            units.append(Unit("furniture", None, 1, tag in BLOCKS, page.marked()))
            continue
        if shown and page.furniture is None:
            units.append(Unit(tag, " " if tag == "br" else None, 1, tag in BLOCKS, page.marked()))
    add_text(source[end:])
    return units


def _key(unit: Unit) -> str:
    if unit.text is not None and unit.kind in WORD_PRIORS:
        return f"word {unit.kind}"
    return f"tag {unit.kind if unit.kind in TAG_PRIORS else 'other'}"


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """The score of each kind of word and tag, from all pages with an ``<article>`` or ``<main>`` of their own.

    ``pages`` has a column ``html``.  Kinds are few and fixed.  Without such pages the scores are the priors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in pieces(batches):
            for source in batch.column(0):
                units = page_units(source.as_py() or "")
                mark = next((m for m in (0, 1) if any(unit.marked[m] for unit in units)), None)
                if mark is not None:
                    for unit in units:
                        (inside if unit.marked[mark] else outside)[_key(unit)] += unit.words
        keys = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()),
                                          pa.array([outside[k] for k in keys], pa.int64())], ["key", "inside", "outside"])

    seen = {row["key"]: row for row in pages.select("html").mapInArrow(count, "key string, inside long, outside long")
            .groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()}

    def odds(key: str, prior: float) -> float:
        row = seen.get(key, {"inside": 0, "outside": 0})
        # A prior score s stands for e^s sightings inside for each one outside.
        share = PRIOR_COUNT / (1 + exp(prior))
        return log((row["inside"] + PRIOR_COUNT - share) / (row["outside"] + share))

    weights = {f"word {kind}": min(odds(f"word {kind}", prior), BEST_WORD) for kind, prior in WORD_PRIORS.items()}
    low, high = TAG_RANGE
    return weights | {f"tag {kind}": prior if kind in MARKS else min(max(odds(f"tag {kind}", prior), low), high)
                      for kind, prior in TAG_PRIORS.items()}


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; the first one on a tie, empty if no score is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, region = total, (start, place + 1)
    return region


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """The blocks of the page's main text, one a line, white space within them as single spaces."""
    units = page_units(source or "")
    start, end = best_region([weights[_key(unit)] * unit.words for unit in units])
    blocks, current = [], []
    for unit in units[start:end]:
        if unit.breaks:
            blocks.append("".join(current))
            current = []
        elif unit.text:
            current.append(unit.text)
    blocks.append("".join(current))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def with_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with their main text in ``text`` (empty if there is none, or no page); a column of that name is replaced."""
    rows = pages.drop("text")
    place = rows.columns.index("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([main_text(source.as_py(), weights) for source in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return rows.mapInArrow(extract, extended(rows, "text string"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_corpus_table(spark, folder, "pages")
    found = with_main_text(pages.select("page_id", "url", "html"), fit_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
