"""File outputs: Parquet, CSV, per-week JSON documents, archive exports and envelopes.

Writers of an envelope or of one archive array per chart stream their rows
through one task in order; they never gather rows into one in-memory value.
The parts of a CSV export are written by many tasks into one file.
"""

from __future__ import annotations

import glob
import json
import os
import shutil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlytics.operators.numbering import sequence_ids
from chartlytics.session import mounted_path, work_path

JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_parquet(entries: DataFrame, out: str, partitions: int | None = None) -> None:
    """Save as Parquet, replacing any earlier output at `out`."""
    df = entries.repartition(partitions) if partitions else entries
    df.write.mode("overwrite").parquet(out)


CSV_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n"}


def _append_parts(spark: SparkSession, parts: str, target: str) -> None:
    """Append the part files of a folder to a file, in order; every part is copied to its place by a task of its own."""
    places, end = [], os.path.getsize(target)
    for part in sorted(glob.glob(f"{glob.escape(parts)}/part-*")):
        places.append((part, end))
        end += os.path.getsize(part)

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as source, open(target, "r+b") as file:
            file.seek(place[1])
            shutil.copyfileobj(source, file, 1 << 20)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def write_csv(df: DataFrame, out: str, single_file: bool = True) -> None:
    """Save as CSV with a header, replacing earlier output.

    Fields holding a quote, comma or line break are quoted and inner quotes
    doubled (RFC 4180). With single_file the rows are encoded in parallel, as
    parts in the shared checkpoint folder, and each part is copied to its place
    in the one file; the file is whole when this returns. Stores that are not
    mounted can't be written at a place, so there one task writes the file.
    Otherwise each partition writes its own part file.
    """
    spark = df.sparkSession
    parts = work_path(spark, "csv-parts")
    folder, local_parts = mounted_path(spark, out), mounted_path(spark, parts)
    if not single_file or folder is None or local_parts is None:
        rows = df.repartition(1) if single_file else df
        rows.write.mode("overwrite").options(header=True, **CSV_OPTIONS).csv(out)
        return
    df.write.options(**CSV_OPTIONS).csv(parts)
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").options(header=True, **CSV_OPTIONS).csv(out)
    (target,) = glob.glob(f"{glob.escape(folder)}/part-*")
    os.remove(f"{folder}/.{os.path.basename(target)}.crc")  # the checksum of the header alone
    _append_parts(spark, local_parts, target)
    shutil.rmtree(local_parts)


def _stored_dates(spark: SparkSession, latest: str) -> list[tuple[str, str]]:
    """(chart, date) of the latest copies written so far, one per chart."""
    try:
        copies = spark.read.schema("chart string, date string").json(latest)
        return [tuple(row) for row in copies.select("chart", "date").collect()]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return []
        raise


def write_chart_documents(archive: DataFrame, out: str) -> None:
    """One JSON document {date, data} per chart week under <out>/weeks/chart=<c>/week=<d>/.

    Only the weeks present are replaced (dynamic partition overwrite); other
    weeks stay. The latest chart per chart is written under <out>/latest/; it
    is replaced only by a week of the same or a later date. Nulls are written as null.
    """
    docs = archive.select("chart", F.col("date").alias("week"), "date", "data")
    (
        docs.repartition("chart", "week")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**JSON_OPTIONS)
        .partitionBy("chart", "week")
        .json(f"{out}/weeks")
    )
    latest = Window.partitionBy("chart").orderBy(F.col("date").desc())
    newest = archive.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select("chart", "date", "data")
    stored = _stored_dates(archive.sparkSession, f"{out}/latest")
    if stored:
        kept = archive.sparkSession.createDataFrame(stored, "chart string, stored string")
        newest = newest.join(kept, "chart", "left").where(F.col("stored").isNull() | (F.col("date") >= F.col("stored")))
    (
        newest.select("chart", "date", "data")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**JSON_OPTIONS)
        .partitionBy("chart")
        .json(f"{out}/latest")
    )


def _framed_lines(rows: DataFrame, group: list[str], order: list[Column], value: Column) -> DataFrame:
    """Lines that together form one JSON array per group: '[' first, ',' between, ']' last."""
    w = Window.partitionBy(*group).orderBy(*order)
    first = F.row_number().over(w) == 1
    last = F.lead(F.lit(1)).over(w).isNull()
    line = F.concat(
        F.when(first, F.lit("[")).otherwise(F.lit(",")),
        value,
        F.when(last, F.lit("]")).otherwise(F.lit("")),
    )
    return rows.select(*group, line.alias("value"))


def export_archive_arrays(archive: DataFrame, out: str) -> None:
    """Write each chart's archive as one file holding one JSON array of {date, data}.

    Files land under <out>/chart=<chart>/, rows in saved_at order. A chart's
    array holds one document per stored week, so its size is bounded by the
    calendar; each chart is written by one task.
    """
    doc = F.to_json(F.struct("date", "data"), JSON_OPTIONS)
    lines = _framed_lines(
        archive,
        ["chart"],
        [F.col("saved_at"), F.col("source_path"), F.col("date")],
        doc,
    )
    lines.write.mode("overwrite").partitionBy("chart").text(out)


def export_date_index(archive: DataFrame, out: str) -> None:
    """Write each chart's distinct dates, ascending, as one JSON array of strings per chart."""
    dates = archive.select("chart", "date").distinct()
    quoted = F.to_json(F.array("date"))
    value = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    lines = _framed_lines(dates, ["chart"], [F.col("date")], value)
    lines.write.mode("overwrite").partitionBy("chart").text(out)


def write_archive_weeks(archive: DataFrame, out: str) -> None:
    """Save chart weeks in a folder for each chart, with one file at most for each of its decades."""
    by_decade = archive.repartition("chart", F.substring("date", 1, 3))
    by_decade.write.mode("overwrite").partitionBy("chart").parquet(out)


def write_archive(archive: DataFrame, out: str) -> None:
    """Save the archive as Parquet under <out>/archive and its date index under <out>/index."""
    write_archive_weeks(archive, f"{out}/archive")
    archive.select("chart", "date").distinct().write.mode("overwrite").parquet(f"{out}/index")


def write_envelope(
    rows: DataFrame, order: list[Column | str], out: str, header: dict, fields: list[str] | None = None
) -> None:
    """Write rows as one JSON file {<header fields>, "data": [rows in order]}.

    Each row is written with `fields`, or with all its columns; other columns only give the order.

    `order` must leave no ties. Rows are encoded, sorted and numbered in
    parallel and kept in the shared checkpoint folder; one task then copies the
    finished lines into the single file. The first line carries the header,
    small scalars such as counts and a description, and the last closes the array.
    """
    prefix = json.dumps(header, ensure_ascii=False)[:-1] + ', "data": ['
    record = F.to_json(F.struct(*(fields or rows.columns)), JSON_OPTIONS)
    keys = [F.col(key).alias(f"key{i}") if isinstance(key, str) else key.alias(f"key{i}") for i, key in enumerate(order)]
    encoded = sequence_ids(rows.select(record.alias("record"), *keys), [f"key{i}" for i in range(len(order))], "line")
    last = encoded.agg(F.max("line")).first()[0]
    line = F.concat(
        F.when(F.col("line") == 1, F.lit(prefix)).otherwise(F.lit(",")),
        "record",
        F.when(F.col("line") == last, F.lit("]}")).otherwise(F.lit("")),
    )
    lines = encoded.select(line.alias("value"))
    if last is None:
        lines = rows.sparkSession.range(1).select(F.lit(prefix + "]}").alias("value"))
    lines.coalesce(1).write.mode("overwrite").text(out)
