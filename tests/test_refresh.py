"""Refreshing the stored star, loading facts and finding pending searches, with ids that must not move."""

import datetime

import pytest

from fixtures import Landing, document, entry
from chartlytics.operators import mart
from chartlytics.plans.jobs import run_number_one_mart_refresh
from chartlytics.sinks.tables import FactIdConflict, load_number_one_facts

SONGS = "id long, artist string, song string, trackId string"
FACTS = "id long, chart string, date string, songId long"
RESPONSES = "response_id long, song string, artist string, requested_at timestamp, status int, body string"
HIT = '{"tracks": {"items": [{"external_urls": {"spotify": "https://track/%s"}}]}}'
NOON = datetime.datetime(2024, 1, 1, 12)


def responses(spark, *rows):
    return spark.createDataFrame([(i, s, a, NOON + datetime.timedelta(hours=i), status, body) for i, (s, a, status, body) in enumerate(rows)], RESPONSES)


def test_ids_stay_and_new_ones_follow(spark, scratch):
    lz = Landing()
    for chart, week, date, song, artist in [
        ("a", "2020-01-04", "2020-1-4", "Snow", "Ann"),  # stored fact of another song
        ("a", "2020-01-11", "2020-01-11", "SNOW ", "Ann"),  # known song in another spelling: no fact
        ("a", "2020-01-18", "2020-01-18", "New", "Zed"),
        ("a", "2020-01-25", "2020-01-18", "Newer", "Bob"),  # a later folder claims the same date
        ("b", "2020-01-18", "2020-01-18", "Snow", "Ann"),
        ("b", "2020-01-25", "someday", "Undated", "Cy"),
    ]:
        lz.land(chart, week, document(date, [entry(song, artist, 1)]))
    songs = spark.createDataFrame([(3, "Ann", "Snow", None), (9, "Ann", "Snow", "kept"), (4, "Old", "Gone", None)], SONGS)
    facts = spark.createDataFrame([(5, "a", "2020-01-04", 4), (8, "c", "1999-01-02", 12)], FACTS)
    answers = responses(spark, ("Snow", "Ann", 200, HIT % 1), ("Newer", "Bob", 200, HIT % 2))
    star = run_number_one_mart_refresh(spark, lz.frame(spark), answers, songs, facts, f"{scratch}/1")
    link = "https://track/"
    want_songs = {(3, "Ann", "Snow", link + "1"), (9, "Ann", "Snow", "kept"), (4, "Old", "Gone", None)}
    want_songs |= {(13, "Bob", "Newer", link + "2"), (14, "Cy", "Undated", None), (15, "Zed", "New", None)}
    want_facts = {(5, "a", "2020-01-04", 3), (8, "c", "1999-01-02", 12), (9, "a", "2020-01-18", 13), (10, "b", "2020-01-18", 3)}
    assert sorted(map(str, map(tuple, star["artist_songs"].collect()))) == sorted(map(str, want_songs))
    assert set(map(tuple, star["hot_ones"].collect())) == want_facts
    again = run_number_one_mart_refresh(spark, lz.frame(spark), answers, star["artist_songs"], star["hot_ones"], f"{scratch}/2")
    for name in star:
        assert sorted(map(str, again[name].collect())) == sorted(map(str, star[name].collect()))


def test_repeated_fact_ids_write_nothing(spark, scratch):
    facts = spark.createDataFrame([(1, "a", "2020-01-04", 1), (2, "a", "2020-01-11", 1)], FACTS)
    with pytest.raises(FactIdConflict):
        load_number_one_facts(spark, facts.union(facts.limit(1)), f"{scratch}/facts")
    assert load_number_one_facts(spark, facts, f"{scratch}/facts").count() == 2
    more = spark.createDataFrame([(3, "a", "2020-01-04", 2)], FACTS)
    assert load_number_one_facts(spark, more, f"{scratch}/facts").count() == 3
    for repeated in (more, spark.createDataFrame([(4, "a", "2020-01-18", 2)] * 2, FACTS)):
        with pytest.raises(FactIdConflict):
            load_number_one_facts(spark, repeated, f"{scratch}/facts")
    assert spark.read.parquet(f"{scratch}/facts").count() == 3


def test_errors_and_cut_answers_leave_a_search_pending(spark):
    names = ["hit", "none", "error", "cut", "silent", "new", "retried"]
    requests = spark.createDataFrame([(n, "A", "q " + n) for n in names], "song string, artist string, q_encoded string")
    answers = responses(
        spark,
        ("hit", "A", 200, HIT % 1), ("hit", "A", 500, "<html>"), ("none", "A", 200, '{"tracks": {"items": []}}'),
        ("error", "A", 429, '{"error": {}}'), ("error", "A", 401, '{"error": {}}'), ("cut", "A", 200, '{"tracks": {"items": ['),
        ("silent", "A", None, None), ("new", "a", 200, HIT % 3), ("retried", "A", 500, None), ("retried", "A", 200, HIT % 4),
    )
    found = {r["song"]: tuple(r)[3:] for r in mart.pending_track_searches(requests, answers).collect()}
    at = lambda i: NOON + datetime.timedelta(hours=i)
    assert found == {"error": (2, 401, at(4)), "cut": (1, 200, at(5)), "silent": (1, None, at(6)), "new": (0, None, None)}
