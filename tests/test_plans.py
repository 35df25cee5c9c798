"""Physical plans: the shapes that keep the jobs scalable."""

from __future__ import annotations


from chartlytics.plans import entries, mart, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_lookup_is_an_equi_join(spark, medium_dir):
    text = plan_text(mart.number_one_on_lookup_days(spark, medium_dir))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_no_python_in_document_parsing(spark, medium_dir):
    for df in [entries.entries_table(spark, medium_dir), reports.top_artists(spark, medium_dir),
               mart.distinct_number_ones(spark, medium_dir)]:
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_current_capture_is_limited_before_the_shuffle(spark, medium_dir):
    text = plan_text(entries.entries_table(spark, medium_dir))
    assert "WindowGroupLimit" in text


def test_top_k_reports_take_ordered(spark, medium_dir):
    text = plan_text(reports.top_artists(spark, medium_dir))
    assert "TakeOrderedAndProject" in text or "TopK" in text or "Limit" in text


def test_sequence_ids_across_many_partitions(spark):
    from chartlytics.operators.numbering import sequence_ids

    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as k")
        ids = sequence_ids(df, ["k"], "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.id for r in ids) == list(range(1, 5001))
    assert [r.k for r in sorted(ids, key=lambda r: r.id)] == sorted(r.k for r in ids)


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    queries = [entries.entries_table, reports.top_artists, mart.number_one_facts,
               mart.distinct_number_ones, reports.song_chart_runs]
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append([sorted(map(str, q(spark, medium_dir).collect())) for q in queries])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
