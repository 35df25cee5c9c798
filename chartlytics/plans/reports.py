"""The standard and extended reports, each over the entries table of a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import approx, history
from chartlytics.operators import reports as ops
from chartlytics.plans.entries import load_entries


def number_one_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.number_one_rows(load_entries(spark, root))


def with_decade(spark: SparkSession, root: str) -> DataFrame:
    return ops.with_decade(load_entries(spark, root))


def artists_in_period(spark: SparkSession, root: str, first: int = 1960, last: int = 1969) -> DataFrame:
    return ops.artists_in_period(load_entries(spark, root), first, last)


def cross_period_artists(
    spark: SparkSession,
    root: str,
    period_a: tuple[int, int] = (1960, 1969),
    period_b: tuple[int, int] = (2000, 2009),
) -> DataFrame:
    return ops.cross_period_artists(load_entries(spark, root), period_a, period_b)


def chart_climbs(spark: SparkSession, root: str) -> DataFrame:
    return ops.chart_climbs(load_entries(spark, root))


def biggest_jumps(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.biggest_jumps(load_entries(spark, root), k)


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return ops.dataset_overview(load_entries(spark, root))


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.top_artists(load_entries(spark, root), k)


def longest_running_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.longest_running_songs(load_entries(spark, root), k)


def number_ones_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return ops.number_ones_by_decade(load_entries(spark, root))


def multi_decade_number_ones(spark: SparkSession, root: str) -> DataFrame:
    return ops.multi_decade_number_ones(load_entries(spark, root))


def top_number_one_artists(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return ops.top_number_one_artists(load_entries(spark, root), k)


def unique_songs_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.unique_songs_by_year(load_entries(spark, root))


def average_position_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return ops.average_position_by_decade(load_entries(spark, root))


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_statistics(load_entries(spark, root))


def preview_entries(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ops.preview_entries(load_entries(spark, root), n)


def debuts_and_reentries_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.debuts_and_reentries_by_year(load_entries(spark, root))


def approx_dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_dataset_overview(load_entries(spark, root))


def approx_unique_songs_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_songs_by_year(load_entries(spark, root))


def approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_artists(load_entries(spark, root))


def song_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    return ops.song_chart_runs(load_entries(spark, root))


def missing_chart_weeks(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_chart_weeks(load_entries(spark, root))


def chart_turnover(spark: SparkSession, root: str) -> DataFrame:
    return ops.chart_turnover(load_entries(spark, root))


def artist_longevity(spark: SparkSession, root: str) -> DataFrame:
    return history.artist_longevity(load_entries(spark, root))


def printed_counter_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.printed_counter_audit(load_entries(spark, root))


def song_survival_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return history.song_survival_by_decade(load_entries(spark, root))
