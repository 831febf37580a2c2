"""A small, forgiving HTML reader for landed pages, and Arrow UDFs built on it.

Landed pages are ordinary, often broken HTML (unclosed tags, scripts), which
Spark's XPath functions reject. Each page is read once with the standard
library's ``html.parser`` into a flat list of elements and text nodes; simple
selectors (``tag.class1.class2#id``) then pick elements by tag, classes and
id. Only the page body crosses into Python, in Arrow batches; every later
step (regular expressions, dates, numbers) runs as Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
# a start tag of the key closes an open element of these tags first
IMPLIED_END = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
               "option": {"option"}}


@dataclass
class Element:
    tag: str
    attrs: dict
    index: int
    text_start: int
    text_end: int = -1
    last_descendant: int = -1
    classes: frozenset = field(default_factory=frozenset)


class Page(HTMLParser):
    """Elements in document order plus every text node, each element knowing its text range."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self._open: list[Element] = []
        self._skip = 0
        self.feed(html or "")
        self.close()
        while self._open:
            self._finish(self._open.pop())

    def _finish(self, el: Element) -> None:
        el.text_end = len(self.texts)
        el.last_descendant = len(self.elements) - 1

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        closes = IMPLIED_END.get(tag)
        if closes:
            for i in range(len(self._open) - 1, -1, -1):
                t = self._open[i].tag
                if t in closes:
                    while len(self._open) > i:
                        self._finish(self._open.pop())
                    break
                if t in ("ul", "ol", "table", "div", "body"):
                    break
        a = {k.lower(): (v if v is not None else "") for k, v in attrs}
        el = Element(tag, a, len(self.elements), len(self.texts), classes=frozenset(a.get("class", "").split()))
        self.elements.append(el)
        if tag in VOID:
            self._finish(el)
            return
        self._open.append(el)
        if tag in RAW_TEXT:
            self._skip += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag.lower() not in VOID and self._open and self._open[-1].tag == tag.lower():
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        tag = tag.lower()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                while len(self._open) > i:
                    el = self._open.pop()
                    if el.tag in RAW_TEXT:
                        self._skip -= 1
                    self._finish(el)
                return

    def handle_data(self, data):
        if not self._skip:
            self.texts.append(data)

    # selection

    def select(self, selector: str, within: Element | None = None) -> list[Element]:
        tag, classes, ident = parse_selector(selector)
        lo, hi = (0, len(self.elements) - 1) if within is None else (within.index + 1, within.last_descendant)
        out = []
        for el in self.elements[lo:hi + 1]:
            if tag and el.tag != tag:
                continue
            if ident is not None and el.attrs.get("id") != ident:
                continue
            if classes and not classes <= el.classes:
                continue
            out.append(el)
        return out

    def first(self, selector: str, within: Element | None = None) -> Element | None:
        found = self.select(selector, within)
        return found[0] if found else None

    def text(self, el: Element) -> str:
        return "".join(self.texts[el.text_start:el.text_end])

    def text_nodes(self, el: Element) -> list[str]:
        return self.texts[el.text_start:el.text_end]


_SEL = re.compile(r"^([a-zA-Z0-9]*)((?:\.[\w-]+)*)(?:#([\w-]+))?$")


def parse_selector(selector: str) -> tuple[str, frozenset, str | None]:
    m = _SEL.match(selector.strip())
    if not m:
        raise ValueError(f"unsupported selector: {selector!r}")
    tag = m.group(1).lower()
    classes = frozenset(c for c in m.group(2).split(".") if c)
    return tag, classes, m.group(3)


# ---- per-page extraction helpers (pure Python, run inside Arrow UDFs) ----

def texts_in_container(html: str, container: str | None, selectors: list[str]) -> list[list[str]] | None:
    """For each selector, the texts of its elements inside the first ``container`` (document order)."""
    page = Page(html)
    box = page.first(container) if container else None
    if container and box is None:
        return [[] for _ in selectors]
    return [[page.text(e) for e in page.select(s, box)] for s in selectors]


class TableRows(HTMLParser):
    """Single pass over a page keeping only the cell texts of the first table matching a selector.

    Cheaper than building the whole element list for long result tables; a
    nested table's cells count towards the enclosing cell's text.
    """

    def __init__(self, html: str, selector: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.classes, self.ident = parse_selector(selector)
        self.rows: list[list[str]] | None = None
        self._depth = 0          # table nesting inside the target table (0 = outside)
        self._done = False
        self._cell: list[str] | None = None
        self._skip = 0
        self.feed(html or "")
        self.close()
        self._end_cell()

    def _matches(self, tag, attrs) -> bool:
        a = {k.lower(): (v or "") for k, v in attrs}
        return ((not self.tag or tag == self.tag) and (self.ident is None or a.get("id") == self.ident)
                and self.classes <= frozenset(a.get("class", "").split()))

    def _end_cell(self):
        if self._cell is not None and self.rows:
            self.rows[-1].append("".join(self._cell))
        self._cell = None

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in RAW_TEXT:
            self._skip += 1
        if self._done:
            return
        if self._depth == 0:
            if self._matches(tag, attrs):
                self._depth, self.rows = 1, []
            return
        if tag == "table":
            self._depth += 1
        elif self._depth == 1 and tag == "tr":
            self._end_cell()
            self.rows.append([])
        elif self._depth == 1 and tag in ("td", "th"):
            self._end_cell()
            if self.rows:
                self._cell = []

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in RAW_TEXT and self._skip:
            self._skip -= 1
        if self._done or self._depth == 0:
            return
        if tag == "table":
            self._depth -= 1
            if self._depth == 0:
                self._end_cell()
                self._done = True
        elif self._depth == 1 and tag in ("td", "th", "tr"):
            self._end_cell()

    def handle_data(self, data):
        if self._cell is not None and not self._skip:
            self._cell.append(data)


def table_rows(html: str, table: str) -> list[list[str]] | None:
    """Cell texts of every row of the first table matching ``table``; NULL when absent."""
    return TableRows(html, table).rows


def attribute(html: str, selector: str, name: str) -> str | None:
    """Attribute ``name`` of the first element matching ``selector``; NULL when absent."""
    el = Page(html).first(selector)
    if el is None:
        return None
    return el.attrs.get(name.lower())


def first_text(html: str, selector: str) -> str | None:
    page = Page(html)
    el = page.first(selector)
    return None if el is None else page.text(el)


def anchors(html: str, container: str) -> list[dict]:
    """``(text, href)`` of anchors inside the first ``container``, in document order."""
    page = Page(html)
    box = page.first(container)
    if box is None:
        return []
    return [{"text": page.text(a), "href": a.attrs.get("href")} for a in page.select("a", box)]


def stripped_nodes(html: str, container: str | None = None) -> list[str] | None:
    """Text nodes (trimmed, empty ones dropped) under the first ``container``, or the whole page."""
    page = Page(html)
    if container:
        box = page.first(container)
        if box is None:
            return None
        nodes = page.text_nodes(box)
    else:
        nodes = page.texts
    return [s for s in (n.strip() for n in nodes) if s]


# ---- Arrow (pandas) UDF factories ----

STRINGS = T.ArrayType(T.StringType())


def _safe(fn, body):
    """Read one page; a page the reader cannot handle gives NULL instead of failing the job."""
    if body is None:
        return None
    try:
        return fn(body)
    except (ValueError, TypeError, AssertionError, IndexError, KeyError, RecursionError):
        return None


def _map(fn, series: pd.Series) -> pd.Series:
    return pd.Series([_safe(fn, b) for b in series], dtype=object)


def attribute_udf(selector: str, name: str):
    @F.pandas_udf(T.StringType())
    def run(body: pd.Series) -> pd.Series:
        return _map(lambda b: attribute(b, selector, name), body)

    return run


def first_text_udf(selector: str):
    @F.pandas_udf(T.StringType())
    def run(body: pd.Series) -> pd.Series:
        return _map(lambda b: first_text(b, selector), body)

    return run


ANCHORS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]))


def anchors_udf(container: str):
    @F.pandas_udf(ANCHORS)
    def run(body: pd.Series) -> pd.Series:
        return _map(lambda b: anchors(b, container), body)

    return run


def text_nodes_udf(container: str | None = None):
    @F.pandas_udf(STRINGS)
    def run(body: pd.Series) -> pd.Series:
        return _map(lambda b: stripped_nodes(b, container), body)

    return run


def html_text(body: Column, container: str | None = None, sep: str = " ") -> Column:
    """Visible text of a page (or of its first ``container``), text nodes joined with ``sep``."""
    return F.array_join(text_nodes_udf(container)(body), sep)
