"""Rank forecasts: what may be learned, what is known of the next week, and the error on held-out weeks."""

import datetime as dt

from chartlytics.operators import forecast
from chartlytics.plans.forecast import rank_forecast_job, run_rank_forecast
from chartlytics.schemas import ENTRIES

START = dt.date(2020, 1, 4)


def entry(chart, week, song, rank, last=None, weeks=1):
    day = START + dt.timedelta(days=7 * week)
    return (chart, f"{chart}/{day}", f"{day.year}-{day.month}-{day.day}", song, "a", rank, last, rank, weeks, day.year, day.month)


def test_the_next_rank_is_that_of_the_same_chart_seven_days_later(spark):
    rows = [entry("x", 0, "s", 5), entry("x", 0, "s", 5), entry("x", 1, "s", 9), entry("x", 1, "s", 7), entry("x", 3, "s", 1)]
    rows += [entry("y", 0, "s", 2), entry("y", 1, "S", 2), entry("x", 0, "t", 0), entry("x", 1, "t", -1)]
    found = forecast.with_moves(spark.createDataFrame(rows, ENTRIES)).select("chart", "song", "this_week", "actual_rank").collect()
    want = [("x", "s", 5, 7), ("x", "s", 5, 7), ("x", "s", 9, None), ("x", "s", 7, None), ("x", "s", 1, None), ("y", "s", 2, None), ("y", "S", 2, None)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_held_out_weeks_teach_nothing(spark, scratch):
    # Songs fall by one place until week 7 and rise by one from then on; of 11 weeks, the last 3 are held out.
    def rank(song, week):
        return song + min(week, 7) - max(0, week - 7)

    rows = [entry("x", w, f"s{s}", rank(s, w), rank(s, w - 1) if w else None, 5) for w in range(11) for s in range(10, 40)]
    found = run_rank_forecast(spark, spark.createDataFrame(rows, ENTRIES), scratch).collect()
    assert {r["chart_date"] for r in found} == {"2020-2-29", "2020-3-7", "2020-3-14"} and len(found) == 90
    assert all(abs(r["predicted_rank"] - r["this_week"] - 1) < 1e-9 for r in found)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors["known"] == 60 and abs(errors["forecast_error"] - 2) < 1e-9 and errors["repeat_error"] == 1
    assert run_rank_forecast(spark, spark.createDataFrame([], ENTRIES), scratch).collect() == []


def test_forecasts_beat_repeating_the_rank(spark, medium_dir, scratch):
    found = rank_forecast_job(spark, medium_dir, scratch)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors["forecast_error"] < 0.85 * errors["repeat_error"]
    assert found.where("predicted_rank is null").isEmpty() and not found.isEmpty()
