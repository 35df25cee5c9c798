"""Stored outputs and parsing stay right across reruns, old weeks and malformed files."""

import json
import os

from pyspark.sql import functions as F

from chartlytics.functions.json import json_int, parse_single_object
from chartlytics.operators import mart
from chartlytics.sinks import files
from chartlytics.sources.pages import extract_page

SCHEMA = "key string, value long"


def test_an_older_week_does_not_replace_the_latest_copy(spark, scratch):
    def write(date, song):
        rows = [("pulse", date, [(song,)])]
        files.write_chart_documents(spark.createDataFrame(rows, "chart string, date string, data array<struct<song:string>>"), scratch)
        return spark.read.json(f"{scratch}/latest").select("date", F.col("data")[0]["song"]).collect()

    assert [tuple(r) for r in write("2020-01-11", "b")] == [("2020-01-11", "b")]
    assert [tuple(r) for r in write("2020-01-04", "a")] == [("2020-01-11", "b")]
    assert [tuple(r) for r in write("2020-01-11", "c")] == [("2020-01-11", "c")]


def test_an_envelope_holds_only_its_fields(spark, scratch):
    rows = spark.createDataFrame([("b", 2, "x"), ("a", 1, "y")], "song string, week int, source_file string")
    files.write_envelope(rows, ["week"], scratch, {"total": 2}, ["song"])
    (part,) = [f for f in os.listdir(scratch) if f.startswith("part-")]
    with open(os.path.join(scratch, part)) as text:
        assert json.loads(text.read(), object_pairs_hook=list) == [("total", 2), ("data", [[("song", "a")], [("song", "b")]])]


def test_only_a_single_json_object_is_parsed(spark):
    good = ['{"a":1}', ' {"a":[1,"end"]} \n', "{}"]
    # Deliberately malformed texts, made up for this test.
    bad = ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1} junk}', '{"a":1},{"b":1}', '{"a":1},"end"', "[1]", "1", "", None, '{"a":1']
    df = spark.createDataFrame([(t,) for t in good + bad], "text string")
    parsed = [r[0] for r in df.select(parse_single_object(F.col("text")).isNotNull()).collect()]
    assert parsed == [True] * len(good) + [False] * len(bad)


def test_an_envelope_keeps_the_order_of_many_partitions(spark, scratch):
    rows = spark.range(5_000).select((F.lit(4_999) - F.col("id")).alias("n")).repartition(7)
    files.write_envelope(rows, ["n"], scratch, {"total": 5_000})
    (part,) = [f for f in os.listdir(scratch) if f.startswith("part-")]
    with open(os.path.join(scratch, part)) as text:
        assert [row["n"] for row in json.load(text)["data"]] == list(range(5_000))


def test_ranks_are_read_from_text_without_white_space_only(spark):
    # Ranks as charts print them, and deliberately broken ones made up for this test.
    texts = ["7", " 7 ", "\u00a07", "+7", "\u00007", "3.7", "1_0", "-", "", "99999999999", "7\n"]
    values = [json.dumps(t) for t in texts] + ["7", "3.7", "true", "null", "99999999999", "[7]"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    found = [r[0] for r in df.select(json_int(F.parse_json("value"))).collect()]
    assert found == [7, 7, 7, 7, None, None, None, None, None, None, 7, 7, 3, 1, None, None, None]


def test_the_artist_follows_the_title_heading():
    row = (
        '<div class="o-chart-results-list-row-container"><h3>Gains</h3><span class="c-label">New</span>'
        '<h3 id="title-of-a-story">Song</h3><span class="c-label">Singer</span></div>'
    )
    _, (fields,) = extract_page(row)
    assert (fields["song"], fields["artist"]) == ("Song", "Singer")


def test_the_number_one_of_a_day_is_found_by_padded_and_unpadded_dates(spark):
    facts = spark.createDataFrame(
        [(1, "pulse", "1977-12-31", 1), (2, "folk", "1978-1-1", 1), (3, "rap", "1977-12-24", 1)],
        "id long, chart string, date string, songId long",
    )
    songs = spark.createDataFrame([(1, "Bo", "Song", None)], "id long, artist string, song string, trackId string")
    found = mart.number_one_on_date(facts, songs, "1978-01-03")
    assert sorted(row["chart"] for row in found.collect()) == ["folk", "pulse"]
