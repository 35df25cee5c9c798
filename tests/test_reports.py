"""Every report over the entries table, against a direct Python computation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import brute
from tables import rows
from chartlytics.operators import approx
from chartlytics.operators import entries as entry_ops
from chartlytics.operators import reports as ops

COLS = ["chart", "source_file", "chart_date", "song", "artist", "this_week", "last_week",
        "peak_position", "weeks_on_chart", "year", "month"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, spark, data_dir):
    import os

    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    files = spark.read.parquet(os.path.join(folder, "chart_files.parquet"))
    entries = entry_ops.entries_table(files).cache()
    expected = [dict(zip(COLS, r)) for r in brute.entries_table(rows(folder, "chart_files"))]
    yield entries, expected
    entries.unpersist()


def decade(y):
    return y - y % 10


def test_entries_table(case):
    entries, expected = case
    assert Counter(tuple(r) for r in entries.collect()) == Counter(tuple(e.values()) for e in expected)


def test_top_artists(case):
    entries, expected = case
    counts = Counter(e["artist"] for e in expected)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in ops.top_artists(entries).collect()] == want


def test_longest_running_songs(case):
    entries, expected = case
    best = {}
    for e in expected:
        k = (e["song"], e["artist"])
        w = e["weeks_on_chart"]
        if k not in best or (w is not None and (best[k] is None or w > best[k])):
            best[k] = w if k not in best or w is not None else best[k]
    want = sorted(best.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:10]
    got = [((r.song, r.artist), r.max_weeks_on_chart) for r in ops.longest_running_songs(entries).collect()]
    assert got == want


def test_number_one_reports(case):
    entries, expected = case
    ones = [e for e in expected if e["this_week"] == 1]
    assert ops.number_one_rows(entries).count() == len(ones)
    by_decade = Counter(decade(e["year"]) for e in ones)
    assert [tuple(r) for r in ops.number_ones_by_decade(entries).collect()] == sorted(by_decade.items())
    hits = Counter(e["artist"] for e in ones)
    want = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [tuple(r) for r in ops.top_number_one_artists(entries).collect()] == want
    decades = defaultdict(set)
    for e in ones:
        decades[(e["song"], e["artist"])].add(decade(e["year"]))
    want_multi = {k: sorted(v) for k, v in decades.items() if len(v) > 1}
    got_multi = {(r.song, r.artist): list(r.decades) for r in ops.multi_decade_number_ones(entries).collect()}
    assert got_multi == want_multi


def test_overview(case):
    entries, expected = case
    r = ops.dataset_overview(entries).collect()[0]
    assert r.total_records == len(expected)
    if expected:
        assert r.earliest == min(e["chart_date"] for e in expected)
        assert r.latest == max(e["chart_date"] for e in expected)
    assert r.unique_songs == len({(e["song"], e["artist"]) for e in expected})
    assert r.unique_artists == len({e["artist"] for e in expected})
    assert r.number_one_rows == sum(1 for e in expected if e["this_week"] == 1)


def test_years_and_decades(case):
    entries, expected = case
    per_year = defaultdict(set)
    for e in expected:
        per_year[e["year"]].add((e["song"], e["artist"]))
    assert [tuple(r) for r in ops.unique_songs_by_year(entries).collect()] == sorted(
        (y, len(s)) for y, s in per_year.items()
    )
    sums = defaultdict(list)
    for e in expected:
        if e["this_week"] != 0:
            sums[decade(e["year"])].append(e["this_week"])
    got = {r.decade: r.avg_position for r in ops.average_position_by_decade(entries).collect()}
    assert set(got) == set(sums)
    for d, v in sums.items():
        assert math.isclose(got[d], sum(v) / len(v), rel_tol=1e-12)


def test_periods(case):
    entries, expected = case
    a = {e["artist"] for e in expected if 1960 <= e["year"] <= 1969}
    b = {e["artist"] for e in expected if 2000 <= e["year"] <= 2009}
    assert {r.artist for r in ops.artists_in_period(entries).collect()} == a
    assert [r.artist for r in ops.cross_period_artists(entries).collect()] == sorted(a & b)


def test_climbs_and_jumps(case):
    entries, expected = case
    climbs = [
        (e["last_week"] - e["this_week"], e["song"], e["artist"], e["chart"], e["chart_date"])
        for e in expected
        if e["last_week"] not in (None, 0) and e["this_week"] != 0
        and e["last_week"] - e["this_week"] > 0
    ]
    assert Counter(tuple(r) for r in ops.chart_climbs(entries).collect()) == Counter(climbs)
    want = sorted(climbs, key=lambda c: (-c[0], c[4], c[1], c[2], c[3]))[:10]
    assert [tuple(r) for r in ops.biggest_jumps(entries).collect()] == want


def test_debuts_and_reentries(case):
    entries, expected = case
    per = defaultdict(lambda: [0, 0])
    for e in expected:
        if e["last_week"] is None:
            per[e["year"]]
            if e["weeks_on_chart"] == 1:
                per[e["year"]][0] += 1
            elif e["weeks_on_chart"] is not None and e["weeks_on_chart"] > 1:
                per[e["year"]][1] += 1
    got = [tuple(r) for r in ops.debuts_and_reentries_by_year(entries).collect()]
    assert got == sorted((y, d, r) for y, (d, r) in per.items())


def test_preview(case):
    entries, expected = case
    key = lambda e: (e["chart_date"], e["this_week"], e["chart"], e["source_file"], e["song"], e["artist"])
    want = [key(e) for e in sorted(expected, key=key)[:20]]
    got = [key(r.asDict()) for r in ops.preview_entries(entries).collect()]
    assert got == want


def test_summary_statistics_shape(case):
    entries, expected = case
    rows_ = {r.summary: r for r in ops.summary_statistics(entries).collect()}
    assert list(rows_) == ["count", "mean", "stddev", "min", "max"]
    assert int(rows_["count"].this_week) == len(expected)
    if expected:
        assert rows_["min"].chart_date == min(e["chart_date"] for e in expected)
        assert int(rows_["max"].this_week) == max(e["this_week"] for e in expected)


def test_approximate_reports(case):
    entries, expected = case
    r = approx.approx_dataset_overview(entries).collect()[0]
    exact_songs = len({(e["song"], e["artist"]) for e in expected})
    exact_artists = len({e["artist"] for e in expected})
    assert abs(r.unique_songs - exact_songs) <= 0.05 * exact_songs
    assert abs(r.unique_artists - exact_artists) <= 0.05 * exact_artists
    n = len(expected)
    counts = Counter(e["artist"] for e in expected)
    got = {x.artist: x.appearances for x in approx.approx_top_artists(entries).collect()}
    for artist, c in counts.items():
        if c > 0.01 * n:
            assert artist in got and abs(got[artist] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert artist not in got
    per_year = defaultdict(set)
    for e in expected:
        per_year[e["year"]].add((e["song"], e["artist"]))
    est = {x.year: x.unique_songs for x in approx.approx_unique_songs_by_year(entries).collect()}
    assert set(est) == set(per_year)
    for y, s in per_year.items():
        assert abs(est[y] - len(s)) <= 0.05 * len(s)


def test_song_chart_runs(case):
    import datetime

    entries, expected = case
    weeks = defaultdict(set)
    for e in expected:
        weeks[(e["chart"], e["song"], e["artist"])].add(datetime.date(*map(int, e["chart_date"].split("-"))))
    want = {}
    for key, days in weeks.items():
        days = sorted(days)
        best, start = None, 0
        for i in range(1, len(days) + 1):
            if i == len(days) or days[i] - days[i - 1] != datetime.timedelta(days=7):
                run = (i - start, days[start], days[i - 1])
                if best is None or run[0] > best[0]:
                    best = run
                start = i
        want[key] = (best[0], best[1].isoformat(), best[2].isoformat())
    got = {(r.chart, r.song, r.artist): (r.longest_run, r.run_start, r.run_end)
           for r in ops.song_chart_runs(entries).collect()}
    assert got == want


def test_missing_chart_weeks(case):
    import datetime

    entries, expected = case
    present = defaultdict(set)
    for e in expected:
        present[e["chart"]].add(datetime.date(*map(int, e["chart_date"].split("-"))))
    want = set()
    for chart, days in present.items():
        d, last = min(days), max(days)
        while d <= last:
            if d not in days:
                want.add((chart, d.isoformat()))
            d += datetime.timedelta(days=7)
    got = {tuple(r) for r in ops.missing_chart_weeks(entries).collect()}
    assert got == want


def test_chart_turnover(case):
    import datetime

    entries, expected = case
    weeks = defaultdict(set)
    for e in expected:
        day = datetime.date(*map(int, e["chart_date"].split("-")))
        weeks[(e["chart"], day)].add((e["song"], e["artist"]))
    want = set()
    for chart in {c for c, _d in weeks}:
        days = sorted(d for c, d in weeks if c == chart)
        seen = set()
        for i, day in enumerate(days):
            now = weeks[(chart, day)]
            prev = weeks[(chart, days[i - 1])] if i else set()
            debuts = len(now - seen)
            reentries = len((now & seen) - prev)
            dropouts = len(prev - now)
            want.add((chart, day.isoformat(), debuts, reentries, dropouts))
            seen |= now
    got = {tuple(r) for r in ops.chart_turnover(entries).collect()}
    assert got == want
