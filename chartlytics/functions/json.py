"""Expressions over parsed JSON values held as VARIANT."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chartlytics.functions.text import strip_whitespace


def json_int(v: Column) -> Column:
    """Lenient 32-bit integer of a JSON value.

    A JSON integer stays, a fraction is cut toward zero, true/false give 1/0,
    a string of an optional sign and decimal digits (white space around it
    allowed) gives that integer. Anything else, JSON null, a missing value or a
    value outside the 32-bit range gives null.
    """
    text = strip_whitespace(F.try_variant_get(v, "$", "string"))
    from_text = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))
    return F.when(is_json_string(v), from_text).otherwise(F.try_variant_get(v, "$", "int"))


def json_value_text(v: Column) -> Column:
    """Text of a JSON scalar: a string as is, a number or boolean as written.

    JSON null and a missing value both give null.
    """
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """The JSON text of a value (a string keeps its quotes); null when null or missing."""
    return F.when(~F.is_variant_null(v), F.to_json(v))


def is_json_string(v: Column) -> Column:
    """True when the JSON value is a string."""
    return F.schema_of_variant(v) == F.lit("STRING")


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let parsed JSON objects repeat a key, whose last value counts; by default they are rejected.

    Spark has this as a setting of the session only. It must be in place when a
    query runs.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_single_object(text: Column) -> Column:
    """The text parsed as VARIANT if it is exactly one JSON object, else null.

    Parsing alone accepts text after the first value. Inside an array, closed
    by a mark, the object must be all that comes before the mark.
    """
    parts = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    single = (F.try_variant_get(parts, "$[1]", "string") == "end") & F.variant_get(parts, "$[2]", "variant").isNull()
    is_object = F.try_variant_get(parts, "$[0]", "struct<data:variant>").isNotNull()  # reads one key at most
    return F.when(single & is_object, F.variant_get(parts, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """The JSON type of a value: string, number, boolean, null, array, object, or 'missing' where there is none."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), "missing")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
