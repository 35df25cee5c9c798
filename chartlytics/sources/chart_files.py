"""Landed chart files: scanning, parsing and validating chart documents.

A landed file is one row of a chart_files table (chart, path, landed_at,
length, content). Documents are parsed once into Spark's VARIANT type, so
every later step reads typed values without a Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlytics.functions import date_folder, has_suffix, json_value_text
from chartlytics.functions.json import is_json_string, keep_last_of_repeated_keys, parse_single_object

# The entries of a document, each field kept as a JSON value; an element that
# is not a JSON object becomes null, which marks the document invalid.
ENTRY_VALUES = (
    "array<struct<song:variant,artist:variant,this_week:variant,"
    "last_week:variant,peak_position:variant,weeks_on_chart:variant>>"
)


def scan_chart_files(files: DataFrame) -> DataFrame:
    """Every landed file whose name ends in '.json', whole, with its path.

    Other suffixes (notes, partial uploads) are skipped; empty files are kept.
    Columns: source_file, chart, content.
    """
    return files.where(has_suffix(F.col("path"), ".json")).select(
        F.col("path").alias("source_file"), "chart", "content"
    )


def landed_documents(files: DataFrame) -> DataFrame:
    """Parse every '.json' landed file, once.

    Columns: chart, source_file, week (the date folder of the path, unless the
    records carry their own `week`), landed_at,
    length, valid, date_value (VARIANT or null when missing), entries (array of
    entry structs of VARIANT fields, empty when data is missing).

    A document is valid when its content is exactly one JSON object whose data
    is missing or an array of JSON objects.

    The parsed columns are emitted through a one-row generator: Catalyst
    cannot push a later filter on `valid` below it, so the parse is never
    copied into a pushed-down filter and each file is parsed exactly once.
    """
    keep_last_of_repeated_keys(files.sparkSession)
    week = F.col("week") if "week" in files.columns else date_folder(F.col("path"))
    parsed = files.where(has_suffix(F.col("path"), ".json")).select(
        "chart",
        F.col("path").alias("source_file"),
        week.alias("week"),
        "landed_at",
        "length",
        parse_single_object(F.col("content")).alias("_doc"),
    )
    fields = parsed.select(
        "chart",
        "source_file",
        "week",
        "landed_at",
        "length",
        F.col("_doc").isNotNull().alias("_parsed"),
        F.variant_get(F.col("_doc"), "$.date", "variant").alias("_date"),
        F.variant_get(F.col("_doc"), "$.data", "variant").isNull().alias("_no_data"),
        F.try_variant_get(F.col("_doc"), "$.data", ENTRY_VALUES).alias("_items"),
    )
    items = F.col("_items")
    data_ok = F.col("_no_data") | (items.isNotNull() & F.forall(items, lambda e: e.isNotNull()))
    document = F.struct(
        (F.col("_parsed") & data_ok).alias("valid"),
        F.col("_date").alias("date_value"),
        F.when(F.col("_no_data"), F.array().cast(ENTRY_VALUES)).otherwise(items).alias("entries"),
    )
    return fields.select(
        "chart", "source_file", "week", "landed_at", "length", F.inline(F.array(document))
    )


def valid_documents(files: DataFrame) -> DataFrame:
    """Every valid document, all captures (see landed_documents)."""
    return landed_documents(files).where(F.col("valid")).drop("valid")


def document_date(date_value: Column) -> Column:
    """The document's date when it is a JSON string, else null."""
    return F.when(is_json_string(date_value), json_value_text(date_value))


def date_text(date_value: Column) -> Column:
    """The date field's text: '' when missing, null when null, scalars as written."""
    return F.when(date_value.isNull(), F.lit("")).otherwise(json_value_text(date_value))


def parse_chart_documents(files: DataFrame) -> DataFrame:
    """One row per valid landed document.

    Columns: source_file, chart, date (the date field when it is a string, else
    null), n_entries (length of data; 0 when data is missing).
    """
    return valid_documents(files).select(
        "source_file",
        "chart",
        document_date(F.col("date_value")).alias("date"),
        F.size("entries").alias("n_entries"),
    )


def rejected_chart_files(files: DataFrame) -> DataFrame:
    """Quarantine list: '.json' files that yield no valid document.

    Columns: source_file, chart, landed_at, length.
    """
    return (
        landed_documents(files)
        .where(~F.col("valid"))
        .select("source_file", "chart", "landed_at", "length")
    )
