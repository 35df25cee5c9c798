"""The command-line entry point, over a made-up flat folder of dated chart files."""

from __future__ import annotations

import argparse
import json
import os

from chartlytics.__main__ import run


def test_analytics_from_a_flat_folder(spark, scratch, small_dir):
    folder = os.path.join(scratch, "date")
    os.makedirs(folder)
    for i, day in enumerate(["2020-01-04", "2020-01-11"]):
        doc = {"date": day, "data": [{"song": f"Song {i}", "artist": "Made Up", "this_week": 1,
                                      "last_week": None, "peak_position": 1, "weeks_on_chart": 1}]}
        with open(os.path.join(folder, f"{day}.json"), "w") as f:
            json.dump(doc, f)
    out = os.path.join(scratch, "out")
    args = argparse.Namespace(job="analytics", tables=small_dir, out=out, landing=folder, chart="hot-100")
    assert sorted(r.song for r in run(spark, args).collect()) == ["Song 0", "Song 1"]
    assert os.path.isdir(os.path.join(out, "reports", "top_artists"))


def test_ingest_rerun_resumes(spark, scratch, small_dir):
    args = argparse.Namespace(job="ingest", tables=small_dir, out=scratch, landing=None, chart=None)
    first = sorted(map(str, run(spark, args).collect()))
    assert sorted(map(str, run(spark, args).collect())) == first
