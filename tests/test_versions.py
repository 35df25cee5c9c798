"""Song ids across spellings, and past states of a chart read back from its versions."""

import random

from brute import clean, lenient_int, parse_day, text, valid_document
from fixtures import Landing, document, entry
from chartlytics.operators.entries import entries_table
from chartlytics.operators.versions import chart_version_history
from chartlytics.plans.jobs import run_song_master


def test_spellings_share_one_id(spark, scratch):
    lz = Landing()
    lz.land("b", "2020-01-11", document("2020-01-11", [entry("SNOW", "ann", 1), entry("Zed", "Bob", 2), entry("zed", "Bob", 3)]))
    lz.land("b", "2020-01-04", document("2020-01-04", [entry("snow", "Ann", 1), entry("Snow", "Ann", 2)]))
    lz.land("a", "2020-01-11", document("2020-01-11", [entry("ZED", "BOB", 1), entry(None, "", 2), entry("Snow", "Ann", "-")]))
    files = lz.frame(spark)
    for _ in range(2):
        found = {tuple(r) for r in run_song_master(spark, files, scratch).collect()}
        snow, zed, unknown = (1, "snow", "Ann"), (2, "ZED", "BOB"), (3, "Unknown", "Unknown")
        assert found == {
            ("snow", "Ann", *snow, 1), ("Snow", "Ann", *snow, 1), ("SNOW", "ann", *snow, 1),
            ("ZED", "BOB", *zed, 1), ("Zed", "Bob", *zed, 1), ("zed", "Bob", *zed, 1), ("Unknown", "Unknown", *unknown, 1),
        }
        saved = spark.read.parquet(f"{scratch}/entries")
        assert saved.drop("song_id").exceptAll(entries_table(files)).isEmpty() and saved.count() == 7
        assert spark.read.parquet(f"{scratch}/songs").count() == 3
        spellings = spark.read.parquet(f"{scratch}/spellings")  # songs are found among these, not among all entries
        assert {tuple(r) for r in spellings.select("song", "artist", "entries").collect()} == {(r[0], r[1], r[5]) for r in found}


def test_any_past_state_can_be_read_back(spark):
    draw, lz = random.Random(4), Landing()
    for _ in range(60):
        songs = [entry(draw.choice(["A", " A", "B", None]), "X", draw.choice([1, "2", None])) for _ in range(draw.randint(0, 3))]
        lz.land(draw.choice("xy"), "2020-01-04", document(draw.choice(["2020-01-04", "2020-1-4", "2020-01-11", "never"]), songs))
    rows = [tuple(r) for r in chart_version_history(lz.frame(spark)).collect()]
    for moment in lz.dicts():
        now, newest = moment["landed_at"], {}
        for file in lz.dicts():
            doc = valid_document(file["content"])
            day = parse_day(doc["date"])
            if day and file["landed_at"] <= now:
                newest[file["chart"], day] = doc["data"]
        want = {
            (*week, clean(text(e["song"])), clean(text(e["artist"])), *(lenient_int(e[r]) for r in ("this_week", "last_week", "peak_position", "weeks_on_chart")))
            for week, data in newest.items()
            for e in data
        }
        standing = [r[:8] for r in rows if r[8] <= now and (r[9] is None or r[9] > now)]
        assert set(standing) == want and len(standing) == len(want)
