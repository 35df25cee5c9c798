"""Straightforward Python renderings of the chart rules, used as test oracles.

They read rows into memory and loop, which is only sensible for test-sized
input; the library computes the same results as Spark jobs.
"""

from __future__ import annotations

import datetime
import json
import re

WHITESPACE = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
INT_RANGE = range(-(2**31), 2**31)


def valid_document(content):
    """The parsed document, or None when the text is not a valid chart document."""
    if content is None:
        return None
    text = content.strip(" \t\n\r")
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    data = doc["data"] if "data" in doc else []
    if not isinstance(data, list) or not all(isinstance(e, dict) for e in data):
        return None
    return doc


def lenient_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if v in INT_RANGE else None
    if isinstance(v, float):
        i = int(v)
        return i if i in INT_RANGE else None
    if isinstance(v, str):
        t = v.strip(" \t\n\r\x0b\x0c")
        if re.fullmatch(r"[+-]?[0-9]+", t):
            i = int(t)
            return i if i in INT_RANGE else None
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def clean(v):
    if v is None or v == "":
        return "Unknown"
    return v.strip(WHITESPACE)


def parse_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = map(int, s.split("-"))
    if y < 1:
        return None
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def date_text(doc):
    return text(doc["date"]) if "date" in doc else ""


def documents(files):
    """(chart, path, week, landed_at, doc) of every valid .json file."""
    out = []
    for row in files:
        path = row["path"]
        if path is None or not path.endswith(".json"):
            continue
        doc = valid_document(row["content"])
        if doc is not None:
            out.append((row["chart"], path, path.split("/")[-2], row["landed_at"], doc))
    return out


def current(files):
    best = {}
    for chart, path, week, landed, doc in documents(files):
        key = (chart, week)
        if key not in best or (landed, path) > best[key][:2]:
            best[key] = (landed, path, doc)
    return [(k[0], v[1], k[1], v[0], v[2]) for k, v in best.items()]


def typed_rows(chart, path, doc):
    ds = date_text(doc)
    day = parse_day(ds)
    if day is None:
        return []
    rows = []
    for e in doc.get("data", []) or []:
        tw = lenient_int(e.get("this_week"))
        if tw is None:
            continue
        rows.append(
            (chart, path, ds, clean(text(e.get("song"))), clean(text(e.get("artist"))), tw,
             lenient_int(e.get("last_week")), lenient_int(e.get("peak_position")),
             lenient_int(e.get("weeks_on_chart")), day.year, day.month)
        )
    return rows


def entries_table(files):
    out = []
    for chart, path, _week, _landed, doc in current(files):
        out.extend(typed_rows(chart, path, doc))
    return out


def filter_valid_entries(files):
    out = []
    for chart, path, _week, _landed, doc in documents(files):
        out.extend(typed_rows(chart, path, doc))
    return out


def is_rank_one(v):
    return v is True or (not isinstance(v, (str, bool)) and isinstance(v, (int, float)) and v == 1)


def weekly_number_ones(files):
    """(chart, date, song, artist, week, path) of each current document's first rank-one entry."""
    out = []
    for chart, path, week, _landed, doc in current(files):
        date = text(doc.get("date"))
        for e in doc.get("data", []) or []:
            if is_rank_one(e.get("this_week")):
                out.append((chart, date, text(e.get("song")), text(e.get("artist")), week, path))
                break
    return out


def distinct_number_ones(files):
    firsts = {}
    for chart, date, song, artist, week, path in sorted(
        weekly_number_ones(files), key=lambda r: (r[4], r[0], r[5])
    ):
        if not song or not artist:
            continue
        key = (song.strip(WHITESPACE).lower(), artist.strip(WHITESPACE).lower())
        firsts.setdefault(key, (song, artist, chart, date))
    return list(firsts.values())
