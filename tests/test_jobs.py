"""End-to-end jobs: what they return and what they leave on disk."""

from __future__ import annotations

import glob
import os
from collections import Counter

from fixtures import dirty_landing
from chartlytics.operators import entries as entry_ops
from chartlytics.plans import jobs
from chartlytics.sources.tables import read_table


def listing(folder):
    return sorted(os.path.relpath(p, folder) for p in glob.glob(os.path.join(folder, "**", "*"), recursive=True)
                  if os.path.isfile(p) and not os.path.basename(p).startswith((".", "_")))


def test_analytics_job_outputs(spark, scratch):
    files = dirty_landing().frame(spark)
    result = jobs.run_chart_analytics(spark, files, scratch)
    assert Counter(map(tuple, result["entries"].collect())) == Counter(
        map(tuple, entry_ops.entries_table(files).collect()))
    assert result["ingest_counts"].collect() == entry_ops.ingest_counts(files).collect()
    assert len(glob.glob(os.path.join(scratch, "csv", "*.csv"))) == 1
    assert len(glob.glob(os.path.join(scratch, "summary", "*.csv"))) == 1
    for name in ["ingest_counts", "dataset_overview", "top_artists", "longest_running_songs", "number_ones_by_decade"]:
        assert spark.read.parquet(os.path.join(scratch, "reports", name)).count() >= 1
    first = [p.split("-")[0] for p in listing(scratch)]
    jobs.run_chart_analytics(spark, files, scratch)
    assert [p.split("-")[0] for p in listing(scratch)] == first


def test_analytics_job_without_json_files_writes_nothing(spark, scratch):
    files = dirty_landing().frame(spark).where("path like '%.txt'")
    out = os.path.join(scratch, "out")
    result = jobs.run_chart_analytics(spark, files, out)
    assert result["entries"].count() == 0
    assert not os.path.exists(out)


def test_mart_job_reruns_replace_tables(spark, scratch, small_dir):
    files = read_table(spark, small_dir, "chart_files")
    responses = read_table(spark, small_dir, "track_responses")
    first = jobs.run_number_one_mart(spark, files, responses, scratch)
    facts = sorted(map(tuple, first["hot_ones"].collect()))
    again = jobs.run_number_one_mart(spark, files, responses, scratch)
    assert sorted(map(tuple, again["hot_ones"].collect())) == facts
    dim_ids = {r.id for r in again["artist_songs"].collect()}
    assert {f[3] for f in facts} <= dim_ids
    assert [f[0] for f in facts] == list(range(1, len(facts) + 1))


def test_page_ingest_rerun_changes_nothing(spark, scratch, medium_dir):
    pages = read_table(spark, medium_dir, "chart_pages")
    archive = read_table(spark, medium_dir, "chart_archive")
    key = lambda r: (r.chart, r.date, str(r.data))
    first = sorted(map(key, jobs.run_page_ingest(spark, pages, archive, os.path.join(scratch, "a")).collect()))
    again = jobs.run_page_ingest(spark, pages, archive, os.path.join(scratch, "a"))
    assert sorted(map(key, again.collect())) == first
    assert again.groupBy("chart", "date").count().where("count > 1").count() == 0
