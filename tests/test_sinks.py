"""Writers and their readers: round trips, single files, partial overwrites and loads."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pytest

from fixtures import dirty_landing
from chartlytics.operators import entries as entry_ops
from chartlytics.schemas import CHART_ARCHIVE, ENTRIES
from chartlytics.sinks import files as sinks
from chartlytics.sinks import tables


def data_files(folder, ext):
    return [p for p in glob.glob(os.path.join(folder, "**", f"*{ext}"), recursive=True)]


def test_parquet_overwrite(spark, scratch):
    entries = entry_ops.entries_table(dirty_landing().frame(spark))
    out = os.path.join(scratch, "pq")
    sinks.write_parquet(entries.limit(1), out)
    sinks.write_parquet(entries, out, partitions=3)
    back = spark.read.parquet(out)
    assert back.schema == ENTRIES
    assert sorted(back.collect(), key=str) == sorted(entries.collect(), key=str)


def archive_rows(spark):
    t = datetime.datetime(2020, 1, 1)
    return spark.createDataFrame([
        ("pulse-100", "2020-01-04", [("Ça", None, 1, None, 1, 1)], "p1", t),
        ("pulse-100", "2020-01-11", [("B", "x", 1, 1, 1, 2)], "p2", t + datetime.timedelta(days=1)),
        ("pulse-100", "2020-01-11", [("C", "y", 1, 1, 1, 2)], "p3", t + datetime.timedelta(days=2)),
        ("folk-ee", "2020-01-04", [], "p4", t),
    ], CHART_ARCHIVE)


def test_empty_envelope(spark, scratch):
    rows = spark.createDataFrame([], "song string, artist string")
    out = os.path.join(scratch, "env")
    sinks.write_envelope(rows, ["song"], out, {"total_entries": 0, "description": "none"})
    doc = json.loads(open(data_files(out, ".txt")[0]).read())
    assert doc == {"total_entries": 0, "description": "none", "data": []}


def test_dimension_and_fact_loads(spark, scratch):
    dim_schema = "id bigint, artist string, song string, trackId string"
    table = os.path.join(scratch, "artist_songs")
    first = spark.createDataFrame([(1, "A", "x", None), (2, "B", "y", None)], dim_schema)
    tables.load_song_dimension(spark, first, table)
    more = spark.createDataFrame([(2, "Changed", "z", None), (3, "C", "w", "t")], dim_schema)
    tables.load_song_dimension(spark, more, table)
    got = tables.load_song_dimension(spark, more, table)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "A", "x", None), (2, "B", "y", None), (3, "C", "w", "t")]

    fact_schema = "id bigint, chart string, date string, songId bigint"
    facts = os.path.join(scratch, "hot_ones")
    tables.load_number_one_facts(spark, spark.createDataFrame([(1, "c", "d", 1)], fact_schema), facts)
    tables.load_number_one_facts(spark, spark.createDataFrame([(2, "c", "e", 2)], fact_schema), facts)
    with pytest.raises(tables.FactIdConflict):
        tables.load_number_one_facts(
            spark, spark.createDataFrame([(3, "c", "f", 1), (2, "c", "g", 1)], fact_schema), facts)
    assert sorted(r.id for r in spark.read.parquet(facts).collect()) == [1, 2]


def test_archive_has_few_files_for_each_chart(spark, scratch):
    weeks = [(chart, f"{year}-01-0{day}") for chart in ("pop", "rock") for year in range(1985, 2005) for day in range(1, 8)]
    archive = spark.createDataFrame(weeks + weeks[:3], "chart string, date string").repartition(16)
    sinks.write_archive(archive, scratch)
    saved = spark.read.parquet(f"{scratch}/archive").select("chart", "date").collect()
    assert sorted(map(tuple, saved)) == sorted(weeks + weeks[:3])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/index").collect())) == sorted(weeks)
    for chart in ("pop", "rock"):
        assert len(data_files(f"{scratch}/archive/chart={chart}", ".parquet")) <= 3  # three decades
