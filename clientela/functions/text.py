"""Normalization of text values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII and Unicode whitespace characters, and a regex matching Unicode whitespace.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "
UNICODE_WHITESPACE = (
    ASCII_WHITESPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def unchanged(text: Column) -> Column:
    """Return the input unchanged; the no-op cleaning rule for pass-through columns."""
    return text


def trimmed(text: Column) -> Column:
    """Trim leading and trailing U+0020, preserving tabs, no-break spaces and inner spaces."""
    return F.trim(text)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def title_cased(text: Column) -> Column:
    """Trim, then title-case space-delimited words: 'ANA-MARIA' becomes 'Ana-maria'."""
    return F.initcap(F.trim(text))


def lower_cased(text: Column) -> Column:
    """Trim, then lowercase."""
    return F.lower(F.trim(text))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_placeholder(text: Column) -> Column:
    """Check whether the text is null, empty or the string 'null' (case-insensitive)."""
    return text.isNull() | text.rlike(r"^(?i:null)?\z")
