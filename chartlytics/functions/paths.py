"""Expressions over landed file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_suffix(path: Column, suffix: str) -> Column:
    """True when the path ends with the suffix (case-sensitive)."""
    return path.endswith(suffix)


def date_folder(path: Column) -> Column:
    """The folder a landed file sits in: the chart week of landing/<chart>/<week>/<file>."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)
