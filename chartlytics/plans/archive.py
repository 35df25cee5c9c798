"""Queries over the stored archive and stored chart pages."""

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import archive as ops
from chartlytics.sources import pages
from chartlytics.sources.tables import read_table


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_archive")


def upsert_charts(spark: SparkSession, root: str) -> DataFrame:
    return ops.upsert_charts(_archive(spark, root), read_table(spark, root, "chart_files"))


def latest_chart(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_chart(_archive(spark, root))


def chart_on_date(
    spark: SparkSession, root: str, chart: str = "indie-pe", date: str = "1973-06-09"
) -> DataFrame:
    return ops.chart_on_date(_archive(spark, root), chart, date)


def valid_dates(spark: SparkSession, root: str) -> DataFrame:
    return ops.valid_dates(_archive(spark, root), read_table(spark, root, "chart_files"))


def extract_chart_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_chart_pages(read_table(spark, root, "chart_pages"))
