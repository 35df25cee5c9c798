"""Column expressions used by the chart operators.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from chartlytics.functions.dates import decade, parse_chart_date, parse_strict_day
from chartlytics.functions.json import (
    is_json_string,
    json_int,
    json_text,
    json_value_text,
)
from chartlytics.functions.paths import date_folder, has_suffix
from chartlytics.functions.text import (
    WHITESPACE,
    clean_name,
    form_encode,
    leading_int,
    normalized_key,
    strip_whitespace,
)

__all__ = [
    "WHITESPACE",
    "clean_name",
    "date_folder",
    "decade",
    "form_encode",
    "has_suffix",
    "is_json_string",
    "json_int",
    "json_text",
    "json_value_text",
    "leading_int",
    "normalized_key",
    "parse_chart_date",
    "parse_strict_day",
    "strip_whitespace",
]
