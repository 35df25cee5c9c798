"""Small chart_files rows built by the tests, including odd and broken documents.

All names, titles and paths here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession

from chartlytics.schemas import CHART_FILES


def entry(song, artist, this_week, last_week=None, peak=None, weeks=1, **extra):
    e = {"song": song, "artist": artist, "this_week": this_week, "last_week": last_week,
         "peak_position": peak if peak is not None else this_week, "weeks_on_chart": weeks}
    e.update(extra)
    return e


def document(date, entries) -> str:
    return json.dumps({"date": date, "data": entries}, ensure_ascii=False)


class Landing:
    """Builds chart_files rows with increasing landing times."""

    def __init__(self, start=datetime.datetime(2020, 1, 1, 12, 0, 0)):
        self.rows: list[tuple] = []
        self.clock = start
        self.next_id = 1

    def land(self, chart, week, content, suffix=".json", at=None):
        self.clock = at or (self.clock + datetime.timedelta(minutes=1))
        fid = self.next_id
        self.next_id += 1
        stamp = self.clock.strftime("%Y%m%dT%H%M%S")
        path = f"landing/{chart}/{week}/{stamp}-{fid}{suffix}"
        size = len(content.encode("utf-8")) if content is not None else 0
        self.rows.append((fid, chart, path, self.clock, size, content))
        return path

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, CHART_FILES)

    def dicts(self) -> list[dict]:
        names = [f.name for f in CHART_FILES.fields]
        return [dict(zip(names, r)) for r in self.rows]


def dirty_landing() -> Landing:
    """One valid chart plus every kind of broken or odd document."""
    lz = Landing()
    good = [
        entry("Snow", "Ann", 1, 4, 1, 3),
        entry("Zed", "Zoe", 2, None, 2, 1),
        entry("  ", None, 3),
        entry("\t Snow ", "", 4),
        entry(1999, "Prince Tester", "7"),
        entry("Spaced", "X", " 7 "),
        entry("Frac", "X", 3.7),
        entry("Bool", "X", True),
        entry("TextFrac", "X", "3.7"),
        entry("Dash", "X", "-"),
        entry("Null", "X", None),
        entry("Zero", "X", 0, 5),
        entry("Over", "X", 101, 90),
        entry("LastDash", "X", 9, "-"),
        entry('a "b", c', "Quoted, Inc.", 10, 12, 3, 4, is_new=True),
        entry("Ünïcödé", "Ärtist", 11, 11),
    ]
    good.append({"artist": "Missing Song", "this_week": 12})
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", good))
    lz.land("pulse-100", "2020-01-04", "captured for the archive", suffix=".txt")
    lz.land("pulse-100", "2020-01-11", "")
    lz.land("pulse-100", "2020-01-11", document("2020-01-11", good)[:40])
    lz.land("pulse-100", "2020-01-11", json.dumps([{"date": "2020-01-11", "data": []}]))
    lz.land("pulse-100", "2020-01-11", json.dumps({"date": "2020-01-11", "data": None}))
    lz.land("pulse-100", "2020-01-11", json.dumps({"date": "2020-01-11", "data": [entry("A", "B", 1), None]}))
    lz.land("pulse-100", "2020-01-11", json.dumps({"date": "2020-01-11", "data": [entry("A", "B", 1), 5]}))
    lz.land("pulse-100", "2020-01-11", json.dumps({"date": "2020-01-11", "data": 5}))
    lz.land("pulse-100", "2020-01-18", json.dumps({"date": "2020-01-18"}))
    lz.land("pulse-100", "2020-01-25", json.dumps({"date": "2020-01-25", "data": []}))
    lz.land("folk-ee", "2020-01-04", document("2020-1-4", [entry("Unpadded", "Y", 1)]))
    for bad in ["2020-02-30", "2020", "2020-001-04", "0000-01-04", None]:
        lz.land("folk-ee", "2020-02-01", document(bad, [entry("BadDate", "Y", 1)]))
    lz.land("folk-ee", "2020-03-07", json.dumps({"data": [entry("NoDate", "Y", 1)]}))
    return lz
