"""The number-one mart: worked example by hand, and brute-force checks on test tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from fixtures import Landing, document, entry
from tables import rows
from chartlytics.operators import entries as entry_ops
from chartlytics.operators import mart as ops
from chartlytics.operators import reports

# Made-up search responses for the test: one hit for Snow by Ann, one empty answer.
HIT = json.dumps({"tracks": {"href": "x", "items": [{
    "id": "t1", "name": "Snow", "popularity": 50,
    "external_urls": {"spotify": "https://tracks.test/t1"},
    "artists": [{"name": "Ann"}, {"name": "Guest"}],
    "album": {"name": "Winter", "release_date": "2019"}}], "limit": 1, "total": 1}})
EMPTY = json.dumps({"tracks": {"href": "x", "items": [], "limit": 1, "total": 0}})
RESPONSES_SCHEMA = "response_id bigint, song string, artist string, requested_at timestamp, status int, body string"


def worked_example(spark):
    import datetime

    lz = Landing()
    weeks = [("2019-12-21", "Snow", "Ann"), ("2019-12-28", "Snow", "Ann"), ("2020-01-04", "Snow", "Ann"),
             ("2020-01-11", "SNOW", "ann"), ("2020-01-25", "Alpha", "bo"), ("2020-01-30", "Zed", "Zoe")]
    for day, song, artist in weeks:
        lz.land("pulse-100", day, document(day, [entry(song, artist, 1), entry("Other", "Q", 2)]))
    t = datetime.datetime(2021, 1, 1)
    responses = spark.createDataFrame([
        (1, "Snow", "Ann", t, 200, EMPTY),
        (2, "Snow", "Ann", t + datetime.timedelta(days=1), 200, HIT),
        (3, "Zed", "Zoe", t, 429, '{"error": {"status": 429}}'),
        (4, "Alpha", "bo", t, 200, '{"tracks": {"items": [{"id": "x"'),
    ], RESPONSES_SCHEMA)
    return lz.frame(spark), responses


def test_worked_example(spark):
    files, responses = worked_example(spark)
    songs = ops.distinct_number_ones(files)
    assert {(r.song, r.artist) for r in songs.collect()} == {("Snow", "Ann"), ("Alpha", "bo"), ("Zed", "Zoe")}
    enriched = ops.enrich_tracks(songs, responses)
    dim = ops.song_dimension(enriched)
    assert [(r.id, r.artist, r.trackId) for r in dim.orderBy("id").collect()] == [
        (1, "Ann", "https://tracks.test/t1"), (2, "Zoe", None), (3, "bo", None)]
    weekly = ops.weekly_number_ones_ordered(files)
    facts = ops.number_one_facts(ops.resolve_song_ids(weekly, dim))
    assert [(r.id, r.date, r.songId) for r in facts.orderBy("id").collect()] == [
        (1, "2019-12-21", 1), (2, "2019-12-28", 1), (3, "2020-01-04", 1), (4, "2020-01-25", 3), (5, "2020-01-30", 2)]
    lost = ops.lost_number_one_weeks(weekly.select("chart", "date", "song", "artist"), dim).collect()
    assert [(r.date, r.song) for r in lost] == [("2020-01-11", "SNOW")]
    stats = ops.number_one_statistics(ops.weekly_number_ones(files), enriched).collect()[0]
    assert (stats.total_chart_weeks, stats.total_unique_songs, stats.track_matches) == (6, 3, 1)
    assert stats.match_pct == pytest.approx(100 / 3) and stats.avg_weeks_per_song == 2.0
    entries = entry_ops.entries_table(files)
    assert [tuple(r) for r in reports.number_ones_by_decade(entries).collect()] == [(2010, 2), (2020, 4)]
    assert [(r.song, r.artist, list(r.decades)) for r in reports.multi_decade_number_ones(entries).collect()] == [
        ("Snow", "Ann", [2010, 2020])]

    hist = ops.number_one_history(facts, dim)
    def covering(day):
        return sorted(r.date for r in ops.number_one_on_date(facts, dim, day).collect())
    assert hist.count() == 5
    assert covering("2020-01-10") == ["2020-01-04"]
    assert covering("2020-01-11") == [] and covering("2020-01-20") == []
    assert covering("2020-01-31") == ["2020-01-25", "2020-01-30"]


def test_lookup_days_table(spark):
    files, responses = worked_example(spark)
    songs = ops.distinct_number_ones(files)
    dim = ops.song_dimension(ops.enrich_tracks(songs, responses))
    facts = ops.number_one_facts(ops.resolve_song_ids(ops.weekly_number_ones_ordered(files), dim))
    import datetime
    t = datetime.datetime(2024, 1, 1)
    lookups = spark.createDataFrame([
        (1, "pulse-100", "2020-01-10", t), (2, "pulse-100", "2020-1-31", t), (3, "pulse-100", " 2020-01-10", t),
        (4, "pulse-100", "January 10, 2020", t), (5, "pulse-100", None, t), (6, "folk-ee", "2020-01-10", t),
        (7, "pulse-100", "2020-02-30", t), (8, "pulse-100", "1950-01-01", t)],
        "lookup_id bigint, chart string, day string, requested_at timestamp")
    got = sorted((r.lookup_id, str(r.day), r.date, r.song) for r in
                 ops.number_one_on_lookup_days(lookups, facts, dim).collect())
    assert got == [(1, "2020-01-10", "2020-01-04", "Snow"), (2, "2020-01-31", "2020-01-25", "Alpha"),
                   (2, "2020-01-31", "2020-01-30", "Zed")]


def test_orphan_facts_keep_their_dates(spark):
    facts = spark.createDataFrame([(1, "pulse-100", "2020-01-04", 1), (2, "pulse-100", "2020-01-11", 99)],
                                  "id bigint, chart string, date string, songId bigint")
    dim = spark.createDataFrame([(1, "Ann", "Snow", None)], "id bigint, artist string, song string, trackId string")
    got = sorted(tuple(r) for r in ops.number_one_history(facts, dim).collect())
    assert got == [("pulse-100", "2020-01-04", "Ann", "Snow", None), ("pulse-100", "2020-01-11", None, None, None)]


def test_rank_one_needs_a_number(spark):
    lz = Landing()
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", [entry("Text", "A", "1"), entry("Num", "B", 1.0)]))
    lz.land("pulse-100", "2020-01-11", document("2020-01-11", [entry("Text", "A", "1")]))
    lz.land("pulse-100", "2020-01-18", document("2020-01-18", [entry(None, "A", True), entry("Second", "B", 1)]))
    got = sorted((r.date, r.song) for r in ops.weekly_number_ones(lz.frame(spark)).collect())
    assert got == [("2020-01-04", "Num"), ("2020-01-18", None)]


def test_search_requests_encode_once(spark):
    songs = spark.createDataFrame([("Rock & Roll", "Ann*Bo~"), ("Ça va", 'Say "hi"')], "song string, artist string")
    got = {r.song: r for r in ops.track_search_requests(songs).collect()}
    assert got["Rock & Roll"].q == 'track:"Rock & Roll" artist:"Ann*Bo~"'
    assert got["Rock & Roll"].q_encoded == "track%3A%22Rock+%26+Roll%22+artist%3A%22Ann%2ABo~%22"
    assert got["Ça va"].q_encoded == "track%3A%22%C3%87a+va%22+artist%3A%22Say+%22hi%22%22"
    assert (got["Ça va"].type, got["Ça va"].limit, got["Ça va"].market) == ("track", 1, "US")


def test_parse_track_responses(spark):
    import datetime
    t = datetime.datetime(2021, 1, 1)
    two = json.loads(HIT)
    two["tracks"]["items"].append({"id": "t2"})
    responses = spark.createDataFrame([
        (1, "Snow", "Ann", t, 200, HIT), (2, "A", "B", t, 200, EMPTY), (3, "A", "B", t, 500, "<html>"),
        (4, "A", "B", t, None, None), (5, "A", "B", t, 200, HIT[:50]), (6, "A", "B", t, 200, json.dumps(two))],
        RESPONSES_SCHEMA)
    from chartlytics.sources.tracks import parse_track_responses
    got = {r.response_id: r for r in parse_track_responses(responses).collect()}
    assert set(got) == {1, 6}
    r = got[1]
    assert (r.trackId, r.track_ref, r.name, list(r.artists), r.album, r.release_date, r.popularity) == (
        "https://tracks.test/t1", "t1", "Snow", ["Ann", "Guest"], "Winter", "2019", 50)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_against_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    files = spark.read.parquet(os.path.join(folder, "chart_files.parquet"))
    raw = rows(folder, "chart_files")
    weekly = Counter(r[:4] for r in brute.weekly_number_ones(raw))
    assert Counter(tuple(r) for r in ops.weekly_number_ones(files).collect()) == weekly
    distinct = Counter(brute.distinct_number_ones(raw))
    assert Counter(tuple(r) for r in ops.distinct_number_ones(files).collect()) == distinct
    songs = ops.distinct_number_ones(files).select("song", "artist")
    dim = ops.song_dimension(songs.withColumn("trackId", F.lit(None).cast("string")))
    ids = [(r.id, r.artist, r.song) for r in dim.orderBy("id").collect()]
    want = sorted((a, s) for s, a, _c, _d in distinct)
    assert [(a, s) for _i, a, s in ids] == want
    assert [i for i, _a, _s in ids] == list(range(1, len(want) + 1))


def test_empty_input(spark):
    from chartlytics.operators import reports
    from chartlytics.schemas import CHART_FILES

    files = spark.createDataFrame([], CHART_FILES)
    responses = spark.createDataFrame([], RESPONSES_SCHEMA)
    weekly = ops.weekly_number_ones_ordered(files)
    enriched = ops.enrich_tracks(ops.first_spellings(weekly), responses)
    stats = ops.number_one_statistics(weekly, enriched).collect()
    assert [tuple(r) for r in stats] == [(0, 0, 0, None, None)]
    assert ops.song_dimension(enriched).count() == 0
    entries = entry_ops.entries_table(files)
    assert reports.top_artists(entries).count() == 0
    assert reports.dataset_overview(entries).collect()[0].total_records == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_number_one_streaks(spark, data_dir, scale):
    import datetime

    folder = os.path.join(data_dir, scale)
    files = spark.read.parquet(os.path.join(folder, "chart_files.parquet"))
    days = {}
    for chart, date, song, artist, _w, _p in brute.weekly_number_ones(rows(folder, "chart_files")):
        day = brute.parse_day(date)
        if day is not None:
            days.setdefault((chart, song, artist), set()).add(day)
    want = Counter()
    for key, found in days.items():
        found = sorted(found)
        start = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] != datetime.timedelta(days=7):
                want[(*key, i - start, found[start].isoformat(), found[i - 1].isoformat())] += 1
                start = i
    got = Counter(tuple(r) for r in ops.number_one_streaks(ops.weekly_number_ones(files)).collect())
    assert got == want
