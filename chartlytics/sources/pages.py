"""Stored chart web pages: extract the chart week and its ranked rows.

The markup is parsed per page in a Python worker (mapInPandas, Arrow
batches), because the fields are defined by element position and nesting,
which a regular expression cannot follow. The worker only emits raw cell
text; dates and numbers are typed by Spark expressions afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlytics.functions import leading_int

ROW_CLASS = "o-chart-results-list-row-container"
ITEM_CLASS = "o-chart-results-list__item"
TITLE_ID = "title-of-a-story"
LABEL_CLASS = "c-label"
RESULTS_CLASS = "chart-results"
TAGLINE_CLASS = "c-tagline"
# Child positions (1-based) of the last-week, peak and weeks-on-chart cells.
CELL_POSITIONS = {"last_week": 4, "peak_position": 5, "weeks_on_chart": 6}

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input",
    "link", "meta", "param", "source", "track", "wbr",
}

# The page parser runs in Python workers; shipping this module's code with the
# task means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_SCHEMA = (
    "page_id bigint, chart string, fetched_at timestamp, tagline string, pos int, "
    "song string, artist string, last_week string, peak_position string, weeks_on_chart string"
)


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: _Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list[_Node]:
        return [c for c in self.children if isinstance(c, _Node)]

    def descendants(self) -> Iterator[_Node]:
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


def _text(node: _Node) -> str:
    """All text below the node, in document order, entities decoded."""
    out: list[str] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(_Node(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _child_position(node: _Node) -> int:
    siblings = node.parent.elements() if node.parent is not None else [node]
    return siblings.index(node) + 1


def _previous_element(node: _Node) -> _Node | None:
    if node.parent is None:
        return None
    siblings = node.parent.elements()
    i = siblings.index(node)
    return siblings[i - 1] if i > 0 else None


def _first_text(nodes: Iterator[_Node]) -> str:
    for node in nodes:
        return _text(node)
    return ""


def extract_page(html: str) -> tuple[str | None, list[dict[str, str]]]:
    """The tagline text and the raw cell texts of each chart row of one page (entities decoded)."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.root
    tagline = None
    for node in root.descendants():
        if TAGLINE_CLASS in node.classes() and _has_ancestor_class(node, RESULTS_CLASS):
            tagline = _text(node)
            break
    rows = []
    for row in root.descendants():
        if row.tag != "div" or ROW_CLASS not in row.classes():
            continue
        inside = list(row.descendants())
        fields = {
            "song": _first_text(
                n for n in inside if n.tag == "h3" and n.attrs.get("id") == TITLE_ID
            ),
            "artist": _first_text(
                n
                for n in inside
                if n.tag == "span"
                and LABEL_CLASS in n.classes()
                and (prev := _previous_element(n)) is not None
                and prev.tag == "h3"
                and prev.attrs.get("id") == TITLE_ID
            ),
        }
        for name, position in CELL_POSITIONS.items():
            fields[name] = _first_text(
                n
                for n in inside
                if n.tag == "span"
                and n.parent is not None
                and ITEM_CLASS in n.parent.classes()
                and _child_position(n.parent) == position
            )
        rows.append(fields)
    return tagline, rows


def _has_ancestor_class(node: _Node, cls: str) -> bool:
    parent = node.parent
    while parent is not None:
        if cls in parent.classes():
            return True
        parent = parent.parent
    return False


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cells = ["song", "artist", *CELL_POSITIONS]
    for pages in batches:
        out: list[dict] = []
        for page_id, chart, fetched_at, html in zip(
            pages["page_id"], pages["chart"], pages["fetched_at"], pages["html"]
        ):
            tagline, rows = extract_page(html)
            page = {"page_id": page_id, "chart": chart, "fetched_at": fetched_at, "tagline": tagline}
            if not rows:
                out.append({**page, "pos": None, **{c: None for c in cells}})
            for pos, fields in enumerate(rows):
                out.append({**page, "pos": pos, **fields})
        frame = pd.DataFrame(
            out, columns=["page_id", "chart", "fetched_at", "tagline", "pos", *cells]
        )
        frame["pos"] = frame["pos"].astype("Int32")
        frame["page_id"] = frame["page_id"].astype("Int64")
        yield frame


def page_week(tagline: Column) -> Column:
    """The chart week of a 'Week of Month d, yyyy' tagline, as yyyy-MM-dd; null otherwise."""
    text = F.regexp_extract(tagline, r"^\s*Week of\s+(.*?)\s*$", 1)
    return F.date_format(F.try_to_date(text, "MMMM d, yyyy"), "yyyy-MM-dd")


def page_rows(pages: DataFrame) -> DataFrame:
    """Typed rows of every stored page with status 200, with the page's fetched_at.

    Columns: page_id, chart, fetched_at, date, this_week, song, artist,
    last_week, peak_position, weeks_on_chart.
    """
    raw = (
        pages.where(F.col("status") == 200)
        .select("page_id", "chart", "fetched_at", "html")
        .mapInPandas(_extract_batches, RAW_SCHEMA)
    )

    def cell(name: str) -> Column:
        # Tabs and newlines are layout, not content; spaces are kept.
        return F.translate(F.col(name), "\n\t", "")

    return raw.select(
        "page_id",
        "chart",
        "fetched_at",
        page_week(F.col("tagline")).alias("date"),
        (F.col("pos") + 1).alias("this_week"),
        cell("song").alias("song"),
        cell("artist").alias("artist"),
        leading_int(cell("last_week")).alias("last_week"),
        leading_int(cell("peak_position")).alias("peak_position"),
        leading_int(cell("weeks_on_chart")).alias("weeks_on_chart"),
    )


def extract_chart_pages(pages: DataFrame) -> DataFrame:
    """Chart week and ranked entries of every stored page with status 200.

    One row per chart row in page order; this_week is its position from 1.
    Texts have tabs and newlines deleted and entities decoded; a missing
    field is ''. Numbers are the leading integer of the text ('-' gives null).
    A page without rows gives one row whose rank and fields are null.
    Columns: page_id, chart, date, this_week, song, artist, last_week,
    peak_position, weeks_on_chart.
    """
    return page_rows(pages).drop("fetched_at")


def page_documents(pages: DataFrame) -> DataFrame:
    """One chart document per stored page with a readable week, entries in rank order.

    Rows are gathered per page only (a page holds one chart). A page without
    rows gives an empty document. Columns: page_id, chart, fetched_at, date, data.
    """
    entry = F.when(
        F.col("this_week").isNotNull(),
        F.struct(
            "this_week",
            F.struct(
                "song", "artist", "this_week", "last_week", "peak_position", "weeks_on_chart"
            ).alias("e"),
        ),
    )
    return (
        page_rows(pages)
        .where(F.col("date").isNotNull())
        .groupBy("page_id", "chart", "fetched_at", "date")
        .agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
        .select(
            "page_id",
            "chart",
            "fetched_at",
            "date",
            F.transform("_rows", lambda r: r["e"]).alias("data"),
        )
    )
