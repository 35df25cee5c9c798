"""Streaming weekly number ones: a later capture replaces a week's number one or removes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.functions import json_value_text
from chartlytics.operators.entries import current_documents
from chartlytics.operators.mart import first_rank_one
from chartlytics.streaming.capture_log import (
    compact_log,
    epoch_writer,
    newest,
    read_log,
    run_to_completion,
)

CAPTURE_SCHEMA = (
    "chart string, week string, landed_at timestamp, source_file string, "
    "has_one boolean, date string, song string, artist string"
)


def batch_captures(batch: DataFrame) -> DataFrame:
    """Per chart week, the batch's newest valid capture and its number one (if any)."""
    first = first_rank_one(F.col("entries"))
    return current_documents(batch).select(
        "chart",
        "week",
        "landed_at",
        "source_file",
        first.isNotNull().alias("has_one"),
        json_value_text(F.col("date_value")).alias("date"),
        json_value_text(first["song"]).alias("song"),
        json_value_text(first["artist"]).alias("artist"),
    )


def newest_captures(captures: DataFrame) -> DataFrame:
    """The newest capture per chart week: greatest landed_at, then source_file."""
    return newest(
        captures, ["chart", "week"], [F.col("landed_at").desc(), F.col("source_file").desc()]
    )


def stream_weekly_number_ones(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Run the stream over everything available, then compact the capture log."""
    spark = stream.sparkSession
    run_to_completion(stream, epoch_writer(f"{store}/number_ones", batch_captures), checkpoint)
    compact_log(spark, f"{store}/number_ones", CAPTURE_SCHEMA, newest_captures)


def current_number_ones(spark: SparkSession, store: str) -> DataFrame:
    """The number one of each chart week's newest capture: chart, date, song, artist."""
    latest = newest_captures(read_log(spark, f"{store}/number_ones", CAPTURE_SCHEMA))
    return latest.where(F.col("has_one")).select("chart", "date", "song", "artist")
