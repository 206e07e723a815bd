"""Hyperlink extraction from stored web pages.

Pages are parsed with Python's lenient ``html.parser`` inside ``mapInPandas``:
Spark hands each task Arrow batches of pages and the parser runs page by page,
so the work spreads over all executors and no page leaves its task. Only the
parse is Python; filtering and aggregation of links stay in Spark.

Rules: one row per ``a`` element in document order (``pos`` from 0 per page);
tag and attribute names in any case; anchors inside comments or ``script`` /
``style`` elements are not elements; ``href`` has entities decoded, NULL when
absent; ``text`` is the anchor's content when it is exactly one text node,
NULL when empty or when it holds any child element or comment. A new ``a`` start tag
closes an open one, and an anchor left open ends with the page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

LINK_SCHEMA = "page_id BIGINT, pos INT, href STRING, text STRING"


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str | None, str | None]] = []
        self._href: str | None = None
        self._open = False
        self._parts: list[str] = []
        self._child = False

    def _close(self):
        if self._open:
            text = None
            if not self._child and len(self._parts) == 1 and self._parts[0] != "":
                text = self._parts[0]
            self.links.append((self._href, text))
        self._open, self._parts, self._child, self._href = False, [], False, None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close()
            self._open = True
            self._href = next((v if v is not None else "" for k, v in attrs if k == "href"), None)
        elif self._open:
            self._child = True

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self._close()
        elif self._open:
            self._child = True

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        if self._open:
            if self._parts and not self._child:
                self._parts[-1] += data
            else:
                self._parts.append(data)

    def handle_comment(self, data):
        # A comment is a node of its own, so the anchor is more than one text.
        if self._open:
            self._child = True

    def close(self):
        super().close()
        self._close()


def links_of(html: str) -> list[tuple[str | None, str | None]]:
    """(href, text) of every anchor of one page, in document order."""
    parser = _LinkParser()
    parser.feed(html or "")
    parser.close()
    return parser.links


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, pos, hrefs, texts = [], [], [], []
        for row, html in enumerate(batch["html"]):
            for i, (href, text) in enumerate(links_of(html)):
                rows.append(row)
                pos.append(i)
                hrefs.append(href)
                texts.append(text)
        page = batch.drop(columns="html").iloc[rows].reset_index(drop=True)
        yield page.assign(pos=pd.Series(pos, dtype="int32"), href=pd.Series(hrefs, dtype=object),
                          text=pd.Series(texts, dtype=object))


def extract_links(pages: DataFrame, with_url: bool = False) -> DataFrame:
    """``page_id, pos, href, text`` for every anchor of every page, and the page's own ``url`` if asked for."""
    if with_url:
        return pages.select("page_id", "url", "html").mapInPandas(_extract, f"{LINK_SCHEMA}, url STRING")
    return pages.select("page_id", "html").mapInPandas(_extract, LINK_SCHEMA)
