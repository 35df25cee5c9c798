"""Parsing and cleaning of landed documents, including broken and odd ones."""

from collections import Counter

from pyspark.sql import Row

import brute
from fixtures import dirty_landing
from chartlytics.operators import entries as ops
from chartlytics.sources import chart_files as src


def test_scan_skips_other_suffixes(spark):
    lz = dirty_landing()
    got = src.scan_chart_files(lz.frame(spark)).collect()
    assert all(r.source_file.endswith(".json") for r in got)
    assert len(got) == sum(1 for r in lz.rows if r[2].endswith(".json"))
    assert "" in {r.content for r in got}


def test_parse_keeps_only_valid_documents(spark):
    lz = dirty_landing()
    got = {r.source_file: r for r in src.parse_chart_documents(lz.frame(spark)).collect()}
    expected = {p: d for _c, p, _w, _l, d in brute.documents(lz.dicts())}
    assert set(got) == set(expected)
    for path, doc in expected.items():
        assert got[path].n_entries == len(doc.get("data") or [])
        assert got[path].date == (doc.get("date") if isinstance(doc.get("date"), str) else None)
    rejected = {r.source_file for r in src.rejected_chart_files(lz.frame(spark)).collect()}
    json_paths = {r[2] for r in lz.rows if r[2].endswith(".json")}
    assert rejected == json_paths - set(expected)


def test_clean_names_rules(spark):
    lz = dirty_landing()
    names = {(r.pos, r.song, r.artist) for r in ops.clean_names(lz.frame(spark)).collect()
             if r.source_file == lz.rows[0][2]}
    assert (2, "", "Unknown") in names
    assert (3, "Snow", "Unknown") in names
    assert (4, "1999", "Prince Tester") in names
    assert (16, "Unknown", "Missing Song") in names


def test_flatten_keeps_raw_text(spark):
    lz = dirty_landing()
    rows = {r.pos: r for r in ops.flatten_entries(lz.frame(spark)).collect()
            if r.source_file == lz.rows[0][2]}
    assert rows[4].song == "1999" and rows[4].this_week == '"7"'
    assert rows[2].artist is None and rows[16].song == ""
    assert rows[10].this_week is None and rows[6].this_week == "3.7"


def test_coerce_ranks_rules(spark):
    lz = dirty_landing()
    ranks = {r.pos: r.this_week for r in ops.coerce_ranks(lz.frame(spark)).collect()
             if r.source_file == lz.rows[0][2]}
    assert [ranks[i] for i in (4, 5, 6, 7, 8, 9, 10, 11, 12)] == [7, 7, 3, 1, None, None, None, 0, 101]
    last = {r.pos: r.last_week for r in ops.coerce_ranks(lz.frame(spark)).collect()
            if r.source_file == lz.rows[0][2]}
    assert last[13] is None


def test_derive_date_parts(spark):
    lz = dirty_landing()
    parts = ops.derive_date_parts(lz.frame(spark)).collect()
    by_text = {r.chart_date: (r.year, r.month) for r in parts}
    assert by_text["2020-1-4"] == (2020, 1)
    for bad in ["2020-02-30", "2020", "2020-001-04", "0000-01-04", None, ""]:
        assert by_text[bad] == (None, None)


def test_entries_match_brute_force_on_dirty_input(spark):
    lz = dirty_landing()
    got = Counter(tuple(r) for r in ops.entries_table(lz.frame(spark)).collect())
    assert got == Counter(brute.entries_table(lz.dicts()))
    kept = Counter(tuple(r) for r in ops.filter_valid_entries(lz.frame(spark)).collect())
    assert kept == Counter(brute.filter_valid_entries(lz.dicts()))


def test_ingest_counts(spark):
    lz = dirty_landing()
    got = ops.ingest_counts(lz.frame(spark)).collect()[0]
    docs = brute.documents(lz.dicts())
    assert got == Row(
        files=sum(1 for r in lz.rows if r[2].endswith(".json")),
        parsed_records=sum(len(d.get("data") or []) for *_x, d in docs),
        cleaned_records=len(brute.filter_valid_entries(lz.dicts())),
    )


def test_ingest_counts_empty_input(spark):
    lz = dirty_landing()
    empty = lz.frame(spark).limit(0)
    assert ops.ingest_counts(empty).collect()[0] == Row(files=0, parsed_records=0, cleaned_records=0)


def test_current_capture_replaces_earlier_ones(spark):
    from fixtures import Landing, document, entry

    lz = Landing()
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", [entry("Old", "A", 1)]))
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", [entry("New", "A", 1), entry("Two", "B", 2)]))
    lz.land("pulse-100", "2020-01-04", "{broken")
    got = ops.entries_table(lz.frame(spark)).select("song").collect()
    assert sorted(r.song for r in got) == ["New", "Two"]


def test_chart_corrections_counts_versions(spark):
    from fixtures import Landing, document, entry

    lz = Landing()
    same = document("2020-01-04", [entry("A", "B", 1)])
    lz.land("pulse-100", "2020-01-04", same)
    lz.land("pulse-100", "2020-01-04", same)
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", [entry("A", "B", "1", is_new=True)]))
    lz.land("pulse-100", "2020-01-04", document("2020-01-04", [entry("A", "C", 1)]))
    lz.land("pulse-100", "2020-01-11", same)
    lz.land("folk-ee", "2020-01-04", document("2020-01-04", [entry(1999, None, 1)]))
    lz.land("folk-ee", "2020-01-04", document("2020-01-04", [entry("1999", None, 1.0)]))
    lz.land("folk-ee", "2020-01-04", document("2020-01-04", [entry("1999", "", 1)]))
    rows = {r.chart: r for r in ops.chart_corrections(lz.frame(spark)).collect()}
    assert set(rows) == {"pulse-100", "folk-ee"}
    assert (rows["pulse-100"].week, rows["pulse-100"].captures, rows["pulse-100"].versions) == ("2020-01-04", 4, 2)
    # A number and its text are the same delivered name; a null name differs from an empty one.
    assert (rows["folk-ee"].captures, rows["folk-ee"].versions) == (3, 2)
