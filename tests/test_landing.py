"""Reading landed chart files straight from folders, in batch and as a stream."""

from __future__ import annotations

import os
from collections import Counter

from fixtures import Landing, dirty_landing, document, entry
from chartlytics.operators import entries as ops
from chartlytics.plans.jobs import run_landing_folder_ingest
from chartlytics.sources.chart_files import parse_chart_documents
from chartlytics.sources.landing import read_landing_folder


def materialize(landing: Landing, root: str, rows=None) -> None:
    """Write landed rows as files under root, with their landing time as modification time."""
    for _fid, _chart, path, landed_at, _length, content in rows or landing.rows:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            f.write(content or "")
        stamp = landed_at.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()
        os.utime(target, (stamp, stamp))


def without_path(rows):
    return Counter(tuple(v for i, v in enumerate(r) if i != 1) for r in rows)


def test_nested_folder_matches_the_table(spark, scratch):
    lz = dirty_landing()
    materialize(lz, scratch)
    files = read_landing_folder(spark, os.path.join(scratch, "landing"))
    assert without_path(ops.entries_table(files).collect()) == without_path(
        ops.entries_table(lz.frame(spark)).collect())
    # Spark's file sources do not list zero-byte files, so the empty capture is not counted.
    non_empty = lz.frame(spark).where("length > 0")
    assert ops.ingest_counts(files).collect() == ops.ingest_counts(non_empty).collect()


def test_flat_folder_of_dated_files(spark, scratch):
    folder = os.path.join(scratch, "date")
    os.makedirs(folder)
    for day, songs in [("2020-01-04", ["A", "B"]), ("2020-01-11", ["C"]), ("2020-01-18", [])]:
        with open(os.path.join(folder, f"{day}.json"), "w") as f:
            f.write(document(day, [entry(s, "X", i + 1) for i, s in enumerate(songs)]))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a chart")
    files = read_landing_folder(spark, folder, layout="flat", chart="hot-100")
    got = sorted((r.chart, r.chart_date, r.song) for r in ops.entries_table(files).collect())
    assert got == [("hot-100", "2020-01-04", "A"), ("hot-100", "2020-01-04", "B"), ("hot-100", "2020-01-11", "C")]


def test_mounted_folder_is_listed_by_tasks_and_gives_what_other_stores_give(spark, scratch):
    lz = dirty_landing()
    lz.land("folk+ee é", "2020-01-04", "")
    materialize(lz, scratch)
    for name in (".partial.json", "_partial.json", "notes.txt"):  # made up for this test; hidden and other files are not read
        with open(os.path.join(scratch, "landing/folk+ee é/2020-01-04", name), "w") as file:
            file.write("{}")
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.landed.link./in", f"file://{scratch}")
    for with_empty in (True, False):
        mounted = read_landing_folder(spark, f"{scratch}/landing", with_empty=with_empty)
        stored = read_landing_folder(spark, "viewfs://landed/in/landing", with_empty=with_empty)
        assert mounted.inputFiles() == [] != stored.inputFiles()  # the driver keeps no list of a mounted folder's files
        assert mounted.dtypes == stored.dtypes
        fields = ["chart", "substring_index(path, '/', -4)", "if(length > 0, landed_at, null)", "length", "content", "week"]
        rows = [Counter(map(tuple, files.selectExpr(*fields).collect())) for files in (mounted, stored)]
        assert rows[0] == rows[1] and any(row[3] == 0 for row in rows[0]) == with_empty


def test_every_file_of_a_folder_is_accounted_for(spark, scratch):
    # Files made up for this test, with names and contents that are hard to pass on unchanged.
    lz = dirty_landing()
    lz.land("folk+ee é", "2020-01-04", document("2020-01-04", [entry("Snow", "Ann", 1), entry("Zed", "Zoe", "-")]))
    lz.land("folk+ee é", "2020-01-04", "")
    lz.land("folk+ee é", "2020-01-04", '{"date": "x", "date": "2020-01-04", "data": []}')  # of a repeated key the last value counts
    materialize(lz, scratch)
    broken = "landing/folk+ee é/2020-01-04/broken.json"
    with open(os.path.join(scratch, broken), "wb") as file:
        file.write(b'{"date": "\xff')
    report = run_landing_folder_ingest(spark, f"{scratch}/landing", f"{scratch}/out").collect()
    rows = lz.frame(spark)
    parsed = {r["source_file"]: r["n_entries"] for r in parse_chart_documents(rows).collect()}
    kept = Counter(r["source_file"] for r in ops.filter_valid_entries(rows).collect())
    want = {(r["path"], r["chart"], len((r["content"] or "").encode())) for r in lz.dicts() if r["path"].endswith(".json")}
    assert {tuple(r)[:3] for r in report} == want | {(broken, "folk+ee é", 11)} and len(report) == len(want) + 1
    for r in report:
        name = r["source_file"]
        assert tuple(r)[3:] == ((True, parsed[name], kept[name]) if name in parsed else (False, None, None))
    assert Counter(r["source_file"] for r in spark.read.parquet(f"{scratch}/out/entries").collect()) == kept
    refused = spark.read.parquet(f"{scratch}/out/quarantine").selectExpr("source_file", "cast(content as binary) as content")
    texts = {r["path"]: (r["content"] or "").encode() for r in lz.dicts()} | {broken: b'{"date": "\xff'}
    assert {r["source_file"]: bytes(r["content"]) for r in refused.collect()} == {n: texts[n] for n, *_ in map(tuple, report) if n not in parsed}
