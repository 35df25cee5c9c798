"""Date parsing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chart date: four digits, '-', one or two digits, '-', one or two digits.
_CHART_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_chart_date(c: Column) -> Column:
    """Parse 'yyyy-M-d' text strictly into a date, null when not a real date.

    The text must match the whole pattern (no surrounding spaces, no extra
    digits), name a real calendar day and have a year of at least 1.
    """
    parsed = F.try_to_date(c, "yyyy-M-d")
    return F.when(c.rlike(_CHART_DATE) & (F.year(parsed) >= 1), parsed)


def parse_strict_day(c: Column) -> Column:
    """Same rules as parse_chart_date; used for days typed by people."""
    return parse_chart_date(c)


def decade(year: Column) -> Column:
    """The decade of a year: 1999 gives 1990; null stays null."""
    return year - F.pmod(year, F.lit(10))
