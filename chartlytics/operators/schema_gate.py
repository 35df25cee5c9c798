"""Landed chart files held against the published schema of chart documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlytics.functions import parse_chart_date
from chartlytics.functions.json import json_type, json_value_text, keep_last_of_repeated_keys, parse_single_object
from chartlytics.sources.chart_files import scan_chart_files

#: The JSON types that each field of an entry may have.
ENTRY_TYPES = {
    "song": ["string"],
    "artist": ["string"],
    "this_week": ["number"],
    "last_week": ["number", "null"],
    "peak_position": ["number"],
    "weeks_on_chart": ["number"],
}


def _fault(pos: Column, field: str, found: Column) -> Column:
    return F.struct(pos.cast("int").alias("pos"), F.lit(field).alias("field"), found.alias("found"))


def _found(faults: list[Column]) -> Column:
    """An array of the faults that are not null."""
    return F.array_compact(F.array(*faults))


def _entry_faults(entry: Column, pos: Column) -> Column:
    faults = []
    for field, allowed in ENTRY_TYPES.items():
        found = json_type(F.try_variant_get(entry, f"$.{field}", "variant"))
        faults.append(F.when(~found.isin(allowed), _fault(pos, field, found)))
    found = json_type(entry)
    return F.when(found == "object", _found(faults)).otherwise(F.array(_fault(pos, "entry", found)))


def checked_files(files: DataFrame) -> DataFrame:
    """Every '.json' landed file with its unchanged text and its `faults`, an empty array for clean files.

    A document is exactly one JSON object with `date`, a real day written
    yyyy-MM-dd, and `data`, an array of objects that have all fields of
    ENTRY_TYPES. Other fields are allowed; of a repeated key the last value
    counts. A fault has pos (the entry's place from 0; -1 outside the entries),
    field ('entry' for an entry that is no object, 'document' for a text that
    is not one JSON object) and found, the JSON type met.
    Columns: source_file, chart, content, faults.
    """
    keep_last_of_repeated_keys(files.sparkSession)
    parsed = scan_chart_files(files).withColumn("doc", parse_single_object(F.col("content")))
    fields = parsed.select(
        "source_file",
        "chart",
        "content",
        F.col("doc").isNotNull().alias("is_object"),
        F.variant_get("doc", "$.date", "variant").alias("date"),
        F.variant_get("doc", "$.data", "variant").alias("data"),
    )
    day, outside = json_value_text(F.col("date")), F.lit(-1)
    is_day = (json_type(F.col("date")) == "string") & day.rlike("^.{4}-.{2}-.{2}$") & parse_chart_date(day).isNotNull()
    entries = F.try_variant_get("data", "$", "array<variant>")
    top = _found([
        F.when(~F.coalesce(is_day, F.lit(False)), _fault(outside, "date", json_type(F.col("date")))),
        F.when(json_type(F.col("data")) != "array", _fault(outside, "data", json_type(F.col("data")))),
    ])
    below = F.flatten(F.transform(F.coalesce(entries, F.array().cast("array<variant>")), _entry_faults))
    invalid = F.array(_fault(outside, "document", F.lit("invalid")))
    faults = F.when(F.col("is_object"), F.concat(top, below)).otherwise(invalid)
    return fields.select("source_file", "chart", "content", faults.alias("faults"))
