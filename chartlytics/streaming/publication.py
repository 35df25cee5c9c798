"""What each chart publishes, the index of its dates and its latest chart, refreshed with every micro-batch.

The published table has one row per chart. A micro-batch reduces its documents
to such rows and merges them with the ones published before. Dates are a union
and the latest chart is a maximum, so repeated files, a repeated batch or
another size of batches lead to the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.operators.archive import incoming_documents
from chartlytics.schemas import ENTRY_DDL

_LATEST = f"struct<date: string, landed: boolean, at: timestamp, path: string, data: array<{ENTRY_DDL}>>"
PUBLISHED = f"chart string, dates array<string>, latest {_LATEST}"


def _publication(documents: DataFrame, landed: bool, at: str) -> DataFrame:
    order = F.struct("date", F.lit(landed).alias("landed"), F.col(at).alias("at"), F.col("source_path").alias("path"))
    latest = F.struct(order["date"].alias("date"), order["landed"].alias("landed"), order["at"].alias("at"), order["path"].alias("path"), "data")
    return documents.groupBy("chart").agg(
        F.array_sort(F.collect_set("date")).alias("dates"),  # a chart has at most one date a week
        F.max_by(latest, order).cast(_LATEST).alias("latest"),
    )


def _merged(publications: DataFrame) -> DataFrame:
    order = F.struct(*(F.col(f"latest.{field}") for field in ("date", "landed", "at", "path")))
    return publications.groupBy("chart").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.max_by("latest", order).alias("latest"),
    )


def _last_version(spark: SparkSession, store: str) -> int:
    """The number of the newest whole version; -1 when nothing was published."""
    try:
        number = spark.read.schema("version bigint").parquet(f"{store}/versions").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        number = None
    return -1 if number is None else number


def read_published(spark: SparkSession, store: str) -> DataFrame:
    """The published rows as of now (PUBLISHED); none before the first publication."""
    version = _last_version(spark, store)
    if version < 0:
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(f"{store}/published/version={version}")


def _publish(spark: SparkSession, store: str, news: DataFrame) -> None:
    """Merge news into the published rows as a new version, which readers see once it is whole."""
    version = _last_version(spark, store) + 1
    merged = _merged(read_published(spark, store).unionByName(news))
    merged.write.mode("overwrite").parquet(f"{store}/published/version={version}")
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{store}/versions")


def publish_archive(archive: DataFrame, store: str) -> None:
    """Publish what a stored archive holds; doing so again changes nothing."""
    _publish(archive.sparkSession, store, _publication(archive, False, "saved_at"))


def publishing_writer(store: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that publishes the dates and latest charts of each batch of landed files.

    Every version of the published rows stays in its folder, one small table
    each; remove old ones when no reader uses them.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        _publish(batch.sparkSession, store, _publication(incoming_documents(batch), True, "landed_at"))

    return write


def published_charts(spark: SparkSession, store: str) -> DataFrame:
    """Columns: chart, dates (ascending), latest_date, latest_data."""
    latest: dict[str, Column] = {"latest_date": F.col("latest.date"), "latest_data": F.col("latest.data")}
    return read_published(spark, store).withColumns(latest).select("chart", "dates", *latest)
