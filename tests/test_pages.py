"""Extracting chart weeks and rows from stored chart pages (markup made up for the test)."""

from __future__ import annotations

import datetime

from chartlytics.sources.pages import extract_chart_pages, extract_page, page_documents

PAGES_SCHEMA = "page_id bigint, chart string, url string, fetched_at timestamp, status int, html string"


def row(title, artist, last="-", peak="1", weeks="12 wks", nested=""):
    return (
        '<div class="o-chart-results-list-row-container"><ul>'
        '<li class="o-chart-results-list__item">'
        f'<h3 id="title-of-a-story">{title}{nested}</h3><span class="c-label">{artist}</span></li>'
        '<li></li><li><img src="x.png"></li>'
        f'<li class="o-chart-results-list__item"><span>{last}</span></li>'
        f'<li class="o-chart-results-list__item"><span>{peak}</span></li>'
        f'<li class="o-chart-results-list__item"><span>{weeks}</span></li>'
        "</ul></div>"
    )


def page(rows, heading="Week of January 4, 2020"):
    head = f'<p class="c-tagline">{heading}</p>' if heading is not None else ""
    return f'<html><body><div class="chart-results">{head}{"".join(rows)}</div></body></html>'


def test_example_page():
    tagline, rows = extract_page(page([row("Snow &amp; Ice", "Ann")]))
    assert tagline == "Week of January 4, 2020"
    assert rows == [{"song": "Snow & Ice", "artist": "Ann", "last_week": "-",
                     "peak_position": "1", "weeks_on_chart": "12 wks"}]


def test_pages_to_rows(spark):
    t = datetime.datetime(2020, 1, 5)
    missing_cell = row("Gap", "Bo").replace('<li class="o-chart-results-list__item"><span>1</span></li>', "<li></li>")
    pages = spark.createDataFrame([
        (1, "pulse-100", "u", t, 200, page([
            row("\n\tSnow\t\n", "\tAnn\n", last="4", peak="2", weeks="\n3 wks"),
            row(" Lead", "Cy", nested="<ul><li>x</li></ul>"),
            missing_cell,
        ])),
        (2, "pulse-100", "u", t, 200, page([], heading="Week of March 7, 2020")),
        (3, "pulse-100", "u", t, 200, page([row("A", "B")], heading=None)),
        (4, "pulse-100", "u", t, 503, "<html>busy</html>"),
    ], PAGES_SCHEMA)
    got = [tuple(r) for r in extract_chart_pages(pages).orderBy("page_id", "this_week").collect()]
    assert got == [
        (1, "pulse-100", "2020-01-04", 1, "Snow", "Ann", 4, 2, 3),
        (1, "pulse-100", "2020-01-04", 2, " Leadx", "Cy", None, 1, 12),
        (1, "pulse-100", "2020-01-04", 3, "Gap", "Bo", None, None, 12),
        (2, "pulse-100", "2020-03-07", None, None, None, None, None, None),
        (3, "pulse-100", None, 1, "A", "B", None, 1, 12),
    ]
    docs = {r.page_id: r for r in page_documents(pages).collect()}
    assert set(docs) == {1, 2}
    assert [e.this_week for e in docs[1].data] == [1, 2, 3] and list(docs[2].data) == []


def test_page_ingest_merge_rules(spark, scratch):
    from chartlytics.plans.jobs import run_page_ingest
    from chartlytics.schemas import CHART_ARCHIVE

    t = datetime.datetime(2020, 1, 5)
    later = t + datetime.timedelta(hours=1)
    pages = spark.createDataFrame([
        (1, "pulse-100", "u", t, 200, page([row("Old", "A")])),
        (2, "pulse-100", "u", later, 200, page([row("New", "A"), row("Two", "B")])),
        (3, "pulse-100", "u", later, 200, page([row("Tie", "C")])),
        (4, "pulse-100", "u", later, 503, page([row("Busy", "D")])),
        (5, "pulse-100", "u", later, 200, page([], heading="Week of January 11, 2020")),
        (6, "pulse-100", "u", later, 200, page([row("NoHeading", "E")], heading=None)),
    ], PAGES_SCHEMA)
    stored = spark.createDataFrame([
        ("pulse-100", "2020-01-04", [("Stored", "S", 1, None, 1, 1)], "p1", t),
        ("pulse-100", "2020-01-11", [("Replaced", "S", 1, None, 1, 1)], "p2", t),
        ("pulse-100", "2019-12-28", [("Keep1", "S", 1, None, 1, 1)], "p3", t),
        ("pulse-100", "2019-12-28", [("Keep2", "S", 1, None, 1, 1)], "p4", later),
    ], CHART_ARCHIVE)
    merged = {r.date: [e.song for e in r.data] for r in run_page_ingest(spark, pages, stored, scratch).collect()}
    assert merged == {"2020-01-04": ["Tie"], "2020-01-11": [], "2019-12-28": ["Keep2"]}
