"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed around names: the characters Python's str.strip()
# removes by default (tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "Unknown"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_name(c: Column) -> Column:
    """Null or empty text becomes 'Unknown'; anything else is stripped.

    Emptiness is tested before stripping, so a blank name becomes ''.
    """
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN)).otherwise(
        strip_whitespace(c)
    )


def normalized_key(c: Column) -> Column:
    """Case- and outer-space-insensitive form of a name, for deduplication."""
    return F.lower(strip_whitespace(c))


def form_encode(c: Column) -> Column:
    """Percent-encode text once as a form value.

    A space becomes '+', UTF-8 bytes become %XX, and the unreserved characters
    (letters, digits, '-', '.', '_', '~') are kept. Spark's url_encode follows
    the HTML form rules, which keep '*' and encode '~'; both are corrected.
    """
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def leading_int(c: Column) -> Column:
    """The integer at the start of a text (leading spaces and a sign allowed).

    Text that does not start with digits, such as '-', gives null, as does a
    value outside the 32-bit range.
    """
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))
