"""Listing pages: their anchors, the first workbook link of each page, and pages without one.

Pages are parsed on executors by a tolerant HTML tokenizer (the standard library's
``html.parser``) inside ``mapInPandas``, one Arrow batch of pages at a time.  Everything after
the anchors is built-in Spark: the first link per page is a ``min_by`` aggregate and the latest
fetch per URL is a ``max_by``, so each is one partial aggregate and one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Link targets are joined to this base by plain concatenation, so "/x" gives "...gov//x".
RELEASE_BASE_URL = "https://www.transit.dot.gov/"
# A workbook link's href ends with exactly this suffix (case-sensitive, no query string).
WORKBOOK_SUFFIX = ".xlsx"
# The period label: the first run of word characters, one space and four digits.
PERIOD_PATTERN = r"(?U)(\w+ \d{4})"

ANCHOR_SCHEMA = "page_id long, position int, href string, link_text string"

# Elements that never hold content, so a start tag opens nothing.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not document text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class _AnchorCollector(HTMLParser):
    """Collects anchors in document order with their href and text nodes.

    Tags inside comments, scripts and styles are never seen as tags.  An open anchor closes at
    its own end tag, at the end tag of an element that encloses it, at the next anchor's start
    tag, or at the end of the document, as a browser's tree builder closes it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.anchors: list[list] = []  # [href, [text nodes]]
        self.open_anchor: list | None = None
        self.raw_depth = 0
        self.text: list[str] = []

    def _flush_text(self) -> None:
        if self.text:
            node = "".join(self.text)
            self.text = []
            if self.open_anchor is not None and self.raw_depth == 0:
                self.open_anchor[1].append(node.strip())

    def _pop_to(self, tag: str) -> None:
        while self.stack:
            top = self.stack.pop()
            if top == "a":
                self.open_anchor = None
            if top in RAW_TEXT_ELEMENTS:
                self.raw_depth = max(self.raw_depth - 1, 0)
            if top == tag:
                return

    def handle_starttag(self, tag, attrs):
        self._flush_text()
        if tag == "a":
            if "a" in self.stack:
                self._pop_to("a")
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
                    break
            self.open_anchor = [href, []]
            self.anchors.append(self.open_anchor)
        if tag in VOID_ELEMENTS:
            return
        if tag == "li" and "li" in self.stack:
            self._pop_to("li")
        self.stack.append(tag)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1] == tag:
            self._pop_to(tag)

    def handle_endtag(self, tag):
        self._flush_text()
        if tag in self.stack:
            self._pop_to(tag)

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._flush_text()

    def close(self):
        super().close()
        self._flush_text()


def parse_anchors(html: str) -> list[tuple[str | None, str]]:
    """``(href, link_text)`` of every anchor of one page, in document order."""
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return [(href, "".join(parts)) for href, parts in parser.anchors]


def _anchor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_id, out_pos, out_href, out_text = [], [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for pos, (href, text) in enumerate(parse_anchors(html), start=1):
                out_id.append(page_id)
                out_pos.append(pos)
                out_href.append(href)
                out_text.append(text)
        yield pd.DataFrame(
            {
                "page_id": pd.Series(out_id, dtype="int64"),
                "position": pd.Series(out_pos, dtype="int32"),
                "href": pd.Series(out_href, dtype="object"),
                "link_text": pd.Series(out_text, dtype="object"),
            }
        )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor of every page with html: ``page_id, position, href, link_text``."""
    return (
        pages.where(F.col("html").isNotNull())
        .select("page_id", "html")
        .mapInPandas(_anchor_batches, ANCHOR_SCHEMA)
    )


def absolute_url(href: Column, base: str = RELEASE_BASE_URL) -> Column:
    return F.concat(F.lit(base), href)


def period_label(text: Column) -> Column:
    """First ``word YYYY`` in the text, the empty string when there is none."""
    return F.regexp_extract(text, PERIOD_PATTERN, 1)


def release_links(pages: DataFrame, base: str = RELEASE_BASE_URL, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """The first anchor per page whose href ends with ``suffix``, made absolute and labelled."""
    links = page_anchors(pages).where(F.col("href").endswith(suffix))
    first = links.groupBy("page_id").agg(
        F.min_by(F.struct("href", "link_text"), F.col("position")).alias("link")
    )
    urls = pages.select("page_id", "url")
    return first.join(urls, "page_id").select(
        "page_id",
        "url",
        absolute_url(F.col("link.href"), base).alias("file_url"),
        F.col("link.link_text").alias("file_name"),
        period_label(F.col("link.link_text")).alias("month_year"),
    )


def pages_without_release_link(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Pages that give no workbook link, with the reason; the other pages go on without them."""
    links = release_links(pages) if links is None else links
    reason = F.when(F.col("html").isNull(), F.lit("no html")).otherwise(F.lit("no xlsx link"))
    return (
        pages.select("page_id", "url", "html")
        .join(links.select("page_id"), "page_id", "left_anti")
        .select("page_id", "url", reason.alias("reason"))
    )


def latest_release_per_url(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Per URL, the most recent fetch (ties: larger page id) and the workbook link it gives."""
    links = release_links(pages) if links is None else links
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("last")
    )
    return latest.select("url", F.col("last.page_id").alias("page_id"), F.col("last.fetched_at").alias("fetched_at")).join(
        links.select("page_id", "file_url", "month_year"), "page_id", "left"
    ).select("url", "page_id", "fetched_at", "file_url", "month_year")
