"""Queries over landed chart files: scanning, parsing, cleaning and the entries table."""

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import archive as archive_ops
from chartlytics.operators import entries as ops
from chartlytics.sources import chart_files as files_src
from chartlytics.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_files")


def load_entries(spark: SparkSession, root: str) -> DataFrame:
    """The entries table of the landed files under `root`."""
    return ops.entries_table(_files(spark, root))


def scan_chart_files(spark: SparkSession, root: str) -> DataFrame:
    return files_src.scan_chart_files(_files(spark, root))


def parse_chart_documents(spark: SparkSession, root: str) -> DataFrame:
    return files_src.parse_chart_documents(_files(spark, root))


def rejected_chart_files(spark: SparkSession, root: str) -> DataFrame:
    return files_src.rejected_chart_files(_files(spark, root))


def flatten_entries(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_entries(_files(spark, root))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_names(_files(spark, root))


def coerce_ranks(spark: SparkSession, root: str) -> DataFrame:
    return ops.coerce_ranks(_files(spark, root))


def derive_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return ops.derive_date_parts(_files(spark, root))


def filter_valid_entries(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_valid_entries(_files(spark, root))


def entries_table(spark: SparkSession, root: str) -> DataFrame:
    return load_entries(spark, root)


def entries_from_archive(spark: SparkSession, root: str) -> DataFrame:
    return ops.entries_from_archive(read_table(spark, root, "chart_archive"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.ingest_counts(_files(spark, root))


def chart_corrections(spark: SparkSession, root: str) -> DataFrame:
    return ops.chart_corrections(_files(spark, root))


def nest_chart_documents(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.nest_chart_documents(load_entries(spark, root))
