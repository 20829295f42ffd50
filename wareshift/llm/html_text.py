"""Main text of web pages.

Scripts, styles, menus, headers, footers, sidebars, notices, adverts, forms and
comment sections never count.  On a page with an ``<article>`` or ``<main>`` part,
nothing outside it does.  What is left of every page is compared with the other pages
of its host:

1. Every page is a stream of tokens, and each token begins a suffix of it.
2. The suffixes of a host's pages are sorted, so that those which begin with the same
   ``LEAST_TOKENS`` tokens lie together.  Where such a row of suffixes comes from
   different pages, these tokens are boilerplate; longer repeats are covered by
   the suffixes that begin within them.  Copies and near copies of a page, such as its
   print view or the same page under another url, count as one.
3. A block that boilerplate covers goes.  Of other blocks, only covered runs of
   ``LONG_RUN`` tokens or more go, as sentences may share a phrase by chance; the
   unique runs around them stay.

Paragraphs, headings, lists and tables of an ``<article>`` are its author's words and stay,
on however many pages they are quoted; other text in it, such as a notice or an advert
that no markup names, is judged like that of any page.  Suffixes that no such text
begins with cannot decide anything and are not sorted.

Blocks are joined in page order by an empty line.  Character references are
decoded and white space within a block becomes one space.  A null or empty page
has an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareshift.llm.jaccard import similar_groups
from wareshift.llm.membership import hash_filter, passes
from wareshift.llm.tokens import mix, running_sums, span_hash, word_hashes
from wareshift.session import new_run_folder

LEAST_TOKENS = 8
LONG_RUN = 16
SLICE_PAGES = 256

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold main text.
NEVER = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
         "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
#: Elements that run on in the line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in a class, id or role that mark what is not main text.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
         "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
         "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
         "toolbar", "widget"}
#: Those of them that an article's own heading may carry.
HEADING_MARKS = {"header", "masthead"}
#: Elements inside an article whose id says what they are; elsewhere ids are made from headings.
NAMED_BY_ID = {"div", "ul", "ol"}
#: Elements that end a paragraph left open before them.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
                  "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements that a later one of the same kind or the end of their parent closes.
IMPLIED_END = {"li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody", "tfoot"}
#: Elements that hold the words of an article's author.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "caption", "figcaption", "blockquote",
         "pre"}


class _Open(NamedTuple):
    """An element that has not ended yet."""
    tag: str = ""
    out: bool = False  # left out
    inside: bool = False  # in the main part
    article: bool = False
    prose: bool = False  # in an article's own words


class _Page(HTMLParser):
    """Collects blocks of text, apart for the marked main part and for the rest of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.parts: list[str] = []
        self.marked: list[tuple[str, bool]] = []
        self.rest: list[tuple[str, bool]] = []
        self.has_main = False

    def _state(self) -> _Open:
        return self.open[-1] if self.open else _Open()

    def _end_block(self) -> None:
        block = " ".join("".join(self.parts).split())
        self.parts.clear()
        if block:
            state = self._state()
            (self.marked if state.inside else self.rest).append((block, not state.prose))

    def _end_paragraph(self) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag not in INLINE:
                if self.open[at].tag == "p":
                    del self.open[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in ENDS_PARAGRAPH:
            self._end_paragraph()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        if tag in IMPLIED_END and self.open and self.open[-1].tag == tag:
            self.open.pop()
        _, out, inside, article, prose = self._state()
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        if inside and tag not in NAMED_BY_ID:
            named.pop("id", None)
        words = " ".join(named.get(k, "") for k in ("class", "id", "role")).replace("-", " ").replace("_", " ").split()
        main = tag in ("article", "main") or named.get("role") == "main"
        marks = MARKS - HEADING_MARKS if inside else MARKS
        out = (out or tag in NEVER or "hidden" in named or (tag == "header" and not inside)
               or (tag not in ("html", "body", "article", "main") and not marks.isdisjoint(words)))
        self.has_main |= main and not out
        article = (article or tag == "article") and not out
        self.open.append(_Open(tag, out, (inside or main) and not out, article, article and (prose or tag in PROSE)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._state().out:
            self.parts.append(data)

    def blocks(self, html: str) -> list[tuple[str, bool]]:
        """The blocks of the main part, or of the whole page if it marks none, and whether other pages judge them."""
        self.feed(html)
        self.close()
        self._end_block()
        return self.marked if self.has_main else self.rest


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), SLICE_PAGES):
            yield batch[first:first + SLICE_PAGES]


def _tokens(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, the number of tokens of each block, and where each page begins and ends."""
    tokens, sizes = word_hashes(blocks.flatten(), cased=True)
    ends = np.append(0, np.cumsum(pc.list_value_length(blocks).to_numpy()))
    return tokens, sizes, np.append(0, np.cumsum(sizes))[ends]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        pages = [_Page().blocks(html or "") for html in part.column("html").to_pylist()]
        blocks = pa.array([[block for block, _ in page] for page in pages], pa.list_(pa.string()))
        tokens, _, bounds = _tokens(blocks)
        content = mix(span_hash(running_sums(tokens), bounds[:-1], bounds[1:], bounds[:-1]))
        yield pa.record_batch({
            "id": part.column("id"), "url": part.column("url"), "host": part.column("host"),
            "content": content.view(np.int64), "blocks": blocks,
            "judged": pa.array([[judged for _, judged in page] for page in pages], pa.list_(pa.bool_()))})


def _heads(pages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each suffix with enough tokens: where it begins, the hash of its host and first tokens, its page, and
    whether these tokens touch a judged block."""
    tokens, sizes, bounds = _tokens(pages.column("blocks"))
    counts = np.diff(bounds)
    at = np.flatnonzero(np.repeat(bounds[1:], counts) - np.arange(len(tokens)) >= LEAST_TOKENS)
    page = np.repeat(np.arange(len(pages)), counts)[at]
    head = pages.column("host").to_numpy().view(np.uint64)[page]
    for k in range(LEAST_TOKENS):
        head = mix(head + tokens[at + k])
    judged = np.repeat(pages.column("judged").flatten().to_numpy(zero_copy_only=False).astype(bool), sizes)
    before = np.append(0, np.cumsum(judged))
    return at, head, page, before[at + LEAST_TOKENS] > before[at]


def _suffixes(pages: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``(head, content, judged)`` of the suffixes that judged text begins with, or whose heads pass ``wanted``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            _, head, page, judged = _heads(part)
            kept = judged if wanted is None else passes(wanted, head)
            yield pa.record_batch({"head": head[kept].view(np.int64),
                                   "content": part.column("content").to_numpy()[page[kept]], "judged": judged[kept]})

    return pages.select("host", "content", "blocks", "judged").mapInArrow(
        emit, "head bigint, content bigint, judged boolean")


def _on_several(suffixes: DataFrame, page: str) -> DataFrame:
    """Sorted suffixes that begin like one of another page."""
    alike = Window.partitionBy("head").orderBy(page).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (suffixes.withColumn("_first", F.first(page).over(alike)).withColumn("_last", F.last(page).over(alike))
                    .where("_first < _last").drop("_first", "_last"))


def _boilerplate(pages: DataFrame, folder: str) -> DataFrame:
    """``(content, gone)``: per page content, the heads of judged suffixes that other pages of the host share."""
    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return pages.sparkSession.read.parquet(f"{folder}/{name}")

    wanted = hash_filter(_suffixes(pages.where(F.exists("judged", lambda j: j))).select("head"))
    shared = written(_on_several(_suffixes(pages, wanted).distinct(), "content"), "shared")
    texts = (pages.join(shared.select("content").distinct(), "content", "left_semi")
                  .groupBy("content").agg(F.first(F.array_join("blocks", " ")).alias("text")))
    copies = similar_groups(texts, "content").select("content", F.col("component_id").alias("page"))
    repeated = _on_several(shared.join(copies, "content"), "page").where("judged")
    return written(repeated.groupBy("content").agg(F.collect_set("head").alias("gone")), "boilerplate")


def _left_of(block: str, covered: list[bool]) -> str:
    """``block`` without the boilerplate that covers it or a long run of its tokens."""
    runs = [(gone, len(list(run))) for gone, run in groupby(covered)]
    left, at, tokens = [], 0, block.split(" ")
    for gone, size in runs:
        if not gone or (size < LONG_RUN and len(runs) > 1):
            left += tokens[at:at + size]
        at += size
    return " ".join(left)


def _unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages without the blocks and long runs that boilerplate covers."""
    for part in _slices(batches):
        texts = pc.binary_join(part.column("blocks"), "\n\n").to_pylist()
        hit = np.flatnonzero(part.column("gone").is_valid().to_numpy(zero_copy_only=False))
        if len(hit):
            some = part.take(pa.array(hit))
            at, head, _, _ = _heads(some)
            _, sizes, _ = _tokens(some.column("blocks"))
            covered = np.zeros(int(sizes.sum()), bool)
            at = at[np.isin(head, some.column("gone").flatten().to_numpy().view(np.uint64))]
            for k in range(LEAST_TOKENS):
                covered[at + k] = True
            covered &= np.repeat(some.column("judged").flatten().to_numpy(zero_copy_only=False).astype(bool), sizes)
            runs = iter(np.split(covered, np.cumsum(sizes)[:-1]))
            for row, blocks in zip(hit, some.column("blocks").to_pylist()):
                texts[row] = "\n\n".join(filter(None, [_left_of(block, next(runs).tolist()) for block in blocks]))
        yield pa.record_batch({"id": part.column("id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every row of ``pages``."""
    spark, folder = pages.sparkSession, new_run_folder(pages.sparkSession, "page-text")
    address = F.col(f"`{url}`").cast("string")
    host = F.lower(F.coalesce(F.try_parse_url(address, F.lit("HOST")), F.lit("")))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), address.alias("url"), F.xxhash64(host).alias("host"),
                        F.col(f"`{html}`").cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_parse, f"id {kind}, url string, host bigint, content bigint, blocks array<string>, "
                            "judged array<boolean>").write.parquet(f"{folder}/blocks")
    parsed = spark.read.parquet(f"{folder}/blocks")
    found = parsed.join(_boilerplate(parsed, folder), "content", "left")
    return found.select("id", "url", "host", "blocks", "judged", "gone").mapInArrow(
        _unique_runs, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_column), F.col("url").alias(url), "text")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
