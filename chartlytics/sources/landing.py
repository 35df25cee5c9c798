"""Landed chart files read straight from a folder, as landed-file records.

Two layouts are understood:

- nested, `<folder>/<chart>/<week>/<file>.json`, as a crawler lands captures: the chart and
  the week come from the folders, and several captures of one week sit side by side;
- flat, `<folder>/<yyyy-MM-dd>.json`, one document per chart week named by its date: the
  week is the file name and the chart is given.

Files are read whole (one row per file) with their path, size and modification time, which serves
as the landing time. Only names ending in '.json' are listed. The result has the columns of a
chart_files table, plus `week`, so every operator over landed files applies.

A batch lists and reads a mounted folder in tasks of its own: Spark's listing keeps every file in the
driver's memory and takes milliseconds for each. Other stores, and streams, use the binary file source.

Spark's file sources skip files of zero bytes when they plan splits. A batch can ask for them with
`with_empty`; outside mounted folders they come from the list of files that Spark keeps for the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.session import mounted_path

# The binary file source's columns; a stream must declare them.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
NESTED = "nested"
FLAT = "flat"
#: Bytes of landed files that one task reads from a mounted folder, about.
TASK_BYTES = 32 << 20


def _records(files: DataFrame, layout: str, chart: str | None) -> DataFrame:
    path = F.col("path")
    name = F.substring_index(path, "/", -1)
    if layout == NESTED:
        chart_col: Column = F.substring_index(F.substring_index(path, "/", -3), "/", 1)
        week = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    elif layout == FLAT:
        if chart is None:
            raise ValueError("a flat landing folder needs the chart name")
        chart_col = F.lit(chart)
        week = F.regexp_replace(name, r"\.json$", "")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return files.select(
        F.xxhash64(path).alias("file_id"),
        chart_col.alias("chart"),
        path.alias("path"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length"),
        F.col("content").cast("string").alias("content"),  # keeps all bytes, also those that are no UTF-8
        week.alias("week"),
    )


def _source_path(folder: str, layout: str) -> str:
    """The path to load: for the nested layout, a pattern matching every week folder.

    Expanding `<folder>/*/*` lists only the folder and its chart folders; Spark then lists the
    many week folders in parallel as a distributed job, instead of walking the tree from the
    driver one folder at a time.
    """
    return f"{folder.rstrip('/')}/*/*" if layout == NESTED else folder


def _empty_files(files: DataFrame, layout: str) -> DataFrame:
    """Files of zero bytes: those that are listed but not read. Their landing time is unknown (null)."""
    listed = files.sparkSession.createDataFrame([(path,) for path in files.inputFiles()], "path string")
    plain = listed.select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"))
    below = F.substring_index("path", "/", -3 if layout == NESTED else -1)
    missing = plain.join(files.select(below.alias("_below")), below == F.col("_below"), "left_anti")
    return missing.select(
        "path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"), F.lit("").cast("binary").alias("content")
    )


def _inside(folder: str) -> list[str]:
    """The paths of what a folder holds; none for a file."""
    return [entry.path for entry in os.scandir(folder)] if os.path.isdir(folder) else []


def _json_files(place: str) -> list[tuple[str, int, int]]:
    """Path, modification time (ms) and size of the '.json' files in a folder, or of a file itself; as in Spark, not of hidden ones."""
    found = []
    for path in _inside(place) if os.path.isdir(place) else [place]:
        if path.endswith(".json") and os.path.basename(path)[0] not in "._" and os.path.isfile(path):
            status = os.stat(path)
            found.append((path, status.st_mtime_ns // 1_000_000, status.st_size))
    return found


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _mounted_files(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """What the binary file source gives for a mounted folder, and its files of zero bytes.

    The driver lists only the charts. Tasks list their weeks and files, which are then dealt out to be read.
    """
    context = spark.sparkContext
    places = context.parallelize([folder], 1)
    if layout == NESTED:
        charts = _inside(folder)
        places = context.parallelize(charts, max(1, len(charts))).flatMap(_inside).repartition(context.defaultParallelism)
    listed = places.flatMap(_json_files)
    tasks = max(context.defaultParallelism, listed.map(lambda file: file[2]).sum() // TASK_BYTES)
    files = spark.createDataFrame(listed, "path string, modified bigint, length bigint").repartition(tasks)
    return files.select(
        F.concat(F.lit("file:"), "path").alias("path"),
        F.timestamp_millis("modified").alias("modificationTime"),
        "length",
        F.udf(_content, "binary", useArrow=False)("path").alias("content"),
    )


def read_landing_folder(
    spark: SparkSession, folder: str, layout: str = NESTED, chart: str | None = None, with_empty: bool = False
) -> DataFrame:
    """Every '.json' file under `folder` as a landed-file record (batch); files of zero bytes only `with_empty`."""
    mounted = mounted_path(spark, folder)
    if mounted and os.path.isdir(mounted):
        files = _mounted_files(spark, mounted.rstrip("/"), layout)
        return _records(files if with_empty else files.where("length > 0"), layout, chart)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json")
        .load(_source_path(folder, layout))
    )
    if with_empty:
        files = files.unionByName(_empty_files(files, layout))
    return _records(files, layout, chart)


def stream_landing_folder(
    spark: SparkSession,
    folder: str,
    layout: str = NESTED,
    chart: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """'.json' files as they land under `folder`, as a stream of landed-file records.

    The stream's checkpoint remembers which files were read; a capture must land under a
    new name (as a crawler writes it) to be seen.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.json")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _records(reader.load(_source_path(folder, layout)), layout, chart)
