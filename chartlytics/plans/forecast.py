"""The forecast job: learn from earlier weeks, forecast the last ones and measure both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.operators import forecast as ops
from chartlytics.plans.entries import load_entries
from chartlytics.session import work_path

FORECAST_COLUMNS = ["chart", "chart_date", "song", "artist", "this_week", "predicted_rank", "actual_rank"]


def run_rank_forecast(spark: SparkSession, entries: DataFrame, out: str) -> DataFrame:
    """Hold out the last fifth of all weeks, learn from the weeks before and forecast every held-out entry.

    Writes <out>/moves (the entries with what the model sees), <out>/model,
    <out>/forecasts and <out>/errors (see forecast_errors), replacing earlier
    ones. No held-out rank is learned from, not even as the next rank of the
    last week before. Returns the saved forecasts.
    """
    ops.with_moves(entries).write.mode("overwrite").parquet(f"{out}/moves")
    moves = spark.read.parquet(f"{out}/moves")
    held_out = F.lit(ops.first_held_out_week(moves)).cast("date")
    ops.learn_moves(moves.where(F.date_add("week", 7) < held_out)).write.mode("overwrite").parquet(f"{out}/model")
    forecasts = ops.forecast_ranks(moves.where(F.col("week") >= held_out), spark.read.parquet(f"{out}/model"))
    forecasts.select(*FORECAST_COLUMNS).write.mode("overwrite").parquet(f"{out}/forecasts")
    saved = spark.read.parquet(f"{out}/forecasts")
    ops.forecast_errors(saved).write.mode("overwrite").parquet(f"{out}/errors")
    return saved


def rank_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecasts of the held-out weeks from the landed files under `root`."""
    return run_rank_forecast(spark, load_entries(spark, root), out or work_path(spark, "rank-forecast"))
