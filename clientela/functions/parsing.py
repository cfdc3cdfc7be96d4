"""Strict parsers for keys, dates and amounts.

Each validates the format before casting and returns null for invalid input, so a malformed value
never fails a job and results are the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(14,2)"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"^{pattern}\z"), text).try_cast(data_type)


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(text, r"[+-]?\d+", "int")


def as_key(code: Column) -> Column:
    """Parse a customer code as a 32-bit integer: '007', '+7' and ' 7 ' all become 7."""
    return _cast_if_matches(code, r"\s*[+-]?\d+\s*", "int")


def as_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Year 0000 is not a valid calendar year."""
    return _cast_if_matches(text, r"(?!0000)\d{4}-\d\d-\d\d", "date")


def as_amount(text: Column) -> Column:
    """Parse an optional minus, up to 12 digits and up to 2 decimals, ignoring surrounding spaces."""
    return _cast_if_matches(text, r" *-?\d{1,12}(?:\.\d\d?)? *", AMOUNT_TYPE)


def as_positive_amount(text: Column) -> Column:
    """Parse a positive amount. Silver uses zero for 'unknown', so reports exclude it."""
    return _cast_if_matches(
        text, r" *(?=[0.]*[1-9])\d{1,12}(?:\.\d\d?)? *", AMOUNT_TYPE
    )
