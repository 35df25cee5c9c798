"""Loads into the stored tables of the number-one star schema.

The tables are Parquet folders. Inserts append new files, so a load never
rewrites what is already stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class FactIdConflict(RuntimeError):
    """A fact load found ids that are already stored or come twice; nothing was written."""


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def load_song_dimension(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Insert dimension rows whose id is new; rows with an existing id are ignored.

    Creates the table when it is missing. Loading the same rows again adds
    nothing. Returns the stored table afterwards.
    """
    stored = read_if_exists(spark, table)
    if stored is None:
        rows.write.mode("errorifexists").parquet(table)
    else:
        fresh = rows.join(stored.select("id"), "id", "left_anti")
        fresh.select(*stored.columns).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def load_number_one_facts(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append facts; if any id is already stored or comes twice, the whole load fails before writing.

    Creates the table when it is missing. Returns the stored table afterwards.
    Raises FactIdConflict on a repeated id, leaving the table as it was.
    """
    stored = read_if_exists(spark, table)
    ids = rows.select("id") if stored is None else rows.select("id").unionByName(stored.select("id").join(rows.select("id"), "id", "left_semi"))
    if not ids.groupBy("id").count().where("count > 1").isEmpty():
        raise FactIdConflict(f"fact ids are repeated or already stored in {table}; nothing was written")
    if stored is None:
        rows.write.mode("errorifexists").parquet(table)
    else:
        rows.select(*stored.columns).write.mode("append").parquet(table)
    return spark.read.parquet(table)
