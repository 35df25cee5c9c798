"""The schema gate compared with a plain reading of each document. All documents are made up for the test."""

import datetime
import json

from fixtures import Landing, dirty_landing, document, entry
from chartlytics.operators.schema_gate import ENTRY_TYPES
from chartlytics.plans.jobs import run_chart_schema_gate

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}


def faults(content):
    try:
        doc = json.loads(content or "")
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return [(-1, "document", "invalid")]
    kind = lambda of, key: KINDS[type(of[key])] if key in of else "missing"
    found = []
    try:
        datetime.datetime.strptime(doc["date"], "%Y-%m-%d")
        assert len(doc["date"]) == 10
    except (KeyError, TypeError, ValueError, AssertionError):
        found.append((-1, "date", kind(doc, "date")))
    if not isinstance(doc.get("data"), list):
        return [*found, (-1, "data", kind(doc, "data"))]
    for pos, item in enumerate(doc["data"]):
        if isinstance(item, dict):
            found += [(pos, f, kind(item, f)) for f, allowed in ENTRY_TYPES.items() if kind(item, f) not in allowed]
        else:
            found.append((pos, "entry", KINDS[type(item)]))
    return found


def test_faults_equal_a_plain_reading(spark, scratch):
    landing = dirty_landing()
    good = entry("Snow", "Ann", 1)
    texts = [document(day, [good]) for day in ("2020-02-29", "2021-02-29", "2020-2-9", "0000-01-01", "2020-01-01\n", " 2020-01-01", "", None, 7, ["x"])]
    texts += [document("2020-01-04", data) for data in ([], None, {}, "x", 1.5, [good, None, 3, "x", [], [good], True, {}])]
    texts += [document("2020-01-04", [good | {field: value}]) for field in ENTRY_TYPES for value in (None, "1", 1e3, -7, True, [], {"a": 1})]
    texts += [None, "", "  ", "{}", "[]", "3", '{"date": "2020-01-04"', "{} {}", "\n" + document("2020-01-04", [good]) + " \n"]
    texts += ['{"date": 1, "data": [], "date": "2020-01-04"}', '{"date": "2020-01-04", "data": [], "data": 1, "more": {}}']
    for text in texts:
        landing.land("pop", "2020-01-04", text)
    found = run_chart_schema_gate(spark, landing.frame(spark), scratch).collect()
    files = {row["path"]: row["content"] for row in landing.dicts() if row["path"].endswith(".json")}
    assert sorted((r["source_file"], r["pos"], r["field"], r["found"]) for r in found) == sorted(
        (path, *fault) for path, text in files.items() for fault in faults(text)
    )
    for verdict in ("accepted", "quarantined"):
        saved = {r["source_file"]: r["content"] for r in spark.read.parquet(f"{scratch}/verdict={verdict}").collect()}
        assert saved == {path: text for path, text in files.items() if bool(faults(text)) == (verdict == "quarantined")}


def test_no_files_give_no_faults(spark, scratch):
    assert run_chart_schema_gate(spark, Landing().frame(spark), scratch).collect() == []
