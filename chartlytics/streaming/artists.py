"""Streaming artist appearance counts: a replaced capture's rows stop counting.

Per batch, each chart week's newest capture is logged with its per-artist
row counts (entries-table rules). The current counts sum, per artist, the
counts of each week's newest capture across the log, so a capture that a
later one replaced is retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.operators.entries import typed_entries, current_documents
from chartlytics.streaming.capture_log import (
    compact_log,
    epoch_writer,
    newest,
    read_log,
    run_to_completion,
)

CAPTURE_SCHEMA = (
    "chart string, week string, landed_at timestamp, source_file string, "
    "artist string, appearances bigint"
)


def batch_captures(batch: DataFrame) -> DataFrame:
    """Per chart week, the batch's newest capture with its row count per artist.

    A capture with no counted rows is logged with a null artist, so that it
    still replaces an earlier capture.
    """
    docs = current_documents(batch)
    keys = docs.select("chart", "week", "landed_at", "source_file")
    counts = (
        typed_entries(docs)
        .groupBy("source_file", "artist")
        .agg(F.count(F.lit(1)).alias("appearances"))
    )
    return keys.join(counts, "source_file", "left").select(
        "chart", "week", "landed_at", "source_file", "artist", "appearances"
    )


def current_rows(log: DataFrame) -> DataFrame:
    """The logged rows of each chart week's newest capture, each file's rows once.

    A file delivered twice is logged twice with the same counts; it is kept once.
    """
    captures = newest(
        log.select("chart", "week", "landed_at", "source_file").distinct(),
        ["chart", "week"],
        [F.col("landed_at").desc(), F.col("source_file").desc()],
    ).select("source_file")
    return log.dropDuplicates(["source_file", "artist"]).join(captures, "source_file", "left_semi")


def stream_artist_counts(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Run the stream over everything available, then compact the capture log."""
    spark = stream.sparkSession
    run_to_completion(stream, epoch_writer(f"{store}/artists", batch_captures), checkpoint)
    compact_log(spark, f"{store}/artists", CAPTURE_SCHEMA, current_rows)


def current_top_artists(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """The k artists with the most rows in the current captures; ties by artist."""
    current = current_rows(read_log(spark, f"{store}/artists", CAPTURE_SCHEMA))
    return (
        current.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.sum("appearances").alias("appearances"))
        .orderBy(F.col("appearances").desc(), "artist")
        .limit(k)
    )
