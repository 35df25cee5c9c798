"""Year-end charts, careers, counters and survival compared with plain loops over small random charts."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from chartlytics.operators import history
from chartlytics.plans.jobs import run_year_end_charts
from chartlytics.schemas import ENTRIES, ENTRIES_COLUMNS

WEEK = dt.timedelta(days=7)


def entries(seed):
    """Made-up charts with missing weeks, repeated entries, ranks out of range and unpadded dates."""
    draw, rows = random.Random(seed), []
    for chart in ("x", "y"):
        for w in range(130):
            day = dt.date(2018, 12, 1) + w * WEEK
            if draw.random() < 0.2:
                continue
            text = str(day) if draw.random() < 0.8 else f"{day.year}-{day.month}-{day.day}"
            for rank in range(1, draw.randint(2, 6)):
                song, artist = draw.choice(["Snow", "snow", "Zed", "", "É"]), draw.choice(["Ann", "Bob"])
                rank = draw.choice([rank] * 8 + [0, 99, -1])
                printed = [draw.choice([None, 1, 2, 3, 4]), draw.choice([None, 1, 2, 5]), draw.choice([None, 0, 1, 3, 30])]
                rows += [(chart, f"{chart}/{day}", text, song, artist, rank, *printed, day.year, day.month)] * draw.choice([1, 1, 1, 2])
    return rows


def day(row):
    return dt.date(*map(int, row["chart_date"].split("-")))


@pytest.fixture(params=[1, 2])
def table(spark, request):
    rows = entries(request.param)
    return spark.createDataFrame(rows, ENTRIES), [dict(zip(ENTRIES_COLUMNS, r)) for r in rows]


def test_year_end_charts(spark, scratch, table):
    df, rows = table
    files, points = defaultdict(list), defaultdict(dict)
    for r in rows:
        files[r["source_file"]].append(r)
    for name, found in files.items():
        for r in sorted(found, key=lambda r: -r["this_week"]):
            if 1 <= r["this_week"] <= len(found):
                points[r["chart"], r["year"], r["song"], r["artist"]][name] = (len(found) + 1 - r["this_week"], r["this_week"])
    want = defaultdict(list)
    for (chart, year, song, artist), earned in points.items():
        total, best = sum(p for p, _ in earned.values()), min(b for _, b in earned.values())
        want[chart, year].append((-total, song, artist, len(earned), best))
    want = {(c, y, i + 1, s, a, -p, w, b) for (c, y), songs in want.items() for i, (p, s, a, w, b) in enumerate(sorted(songs))}
    for _ in range(2):  # a rerun replaces the charts
        found = run_year_end_charts(spark, df, scratch + "/charts").collect()
        assert set(map(tuple, found)) == want and len(found) == len(want)


def test_artist_longevity(table):
    df, rows = table
    careers = defaultdict(lambda: (set(), set()))
    for r in rows:
        careers[r["artist"]][0].add(day(r))
        careers[r["artist"]][1].add(r["song"])
    want = {(a, min(w), max(w), len(w), len(s)) for a, (w, s) in careers.items()}
    assert set(map(tuple, history.artist_longevity(df).collect())) == want


def test_printed_counter_audit(table):
    df, rows = table
    rows = [r for r in rows if r["this_week"] > 0]
    weeks, ranks = {(r["chart"], day(r)) for r in rows}, defaultdict(lambda: defaultdict(list))
    for r in rows:
        ranks[r["chart"], r["song"].lower(), r["artist"].lower()][day(r)].append(r["this_week"])
    want = []
    for r in rows:
        song, now = ranks[r["chart"], r["song"].lower(), r["artist"].lower()], day(r)
        before, so_far = song.get(now - WEEK, []), {w: x for w, x in song.items() if w <= now}
        best = min(min(x) for x in so_far.values())
        last = r["last_week"]
        broken = []
        if (r["chart"], now - WEEK) in weeks and (before if last is None else last not in before):
            broken.append(("last_week", last, min(before, default=None)))
        if r["peak_position"] is not None and r["peak_position"] > best:
            broken.append(("peak_position", r["peak_position"], best))
        if r["weeks_on_chart"] is not None and r["weeks_on_chart"] < len(so_far):
            broken.append(("weeks_on_chart", r["weeks_on_chart"], len(so_far)))
        want += [(r["chart"], r["source_file"], r["chart_date"], r["song"], r["artist"], *b) for b in broken]
    assert sorted(map(str, map(tuple, history.printed_counter_audit(df).collect()))) == sorted(map(str, want))


def test_song_survival_by_decade(table):
    df, rows = table
    latest, songs = {}, defaultdict(list)
    for r in rows:
        latest[r["chart"]] = max(latest.get(r["chart"], day(r)), day(r))
        songs[r["chart"], r["song"], r["artist"]].append(r)
    lives = defaultdict(list)
    for (chart, *_), own in songs.items():
        life = max(r["weeks_on_chart"] or 0 for r in own)
        days = [day(r) for r in own]
        if life:
            lives[chart, min(days).year // 10 * 10].append((life, max(days) < latest[chart]))
    want = {}
    for (chart, decade), found in lives.items():
        survival = 1.0
        for weeks in sorted({life for life, _ in found}):
            at_risk, ended = sum(life >= weeks for life, _ in found), sum(f == (weeks, True) for f in found)
            survival *= 1 - ended / at_risk
            want[chart, decade, weeks] = (at_risk, ended, pytest.approx(survival))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in history.song_survival_by_decade(df).collect()} == want


def test_year_end_charts_sort_no_entries_to_count_them(spark):
    none = spark.createDataFrame([], ENTRIES)
    plan = history.year_end_charts(none)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1  # the one that numbers the positions
