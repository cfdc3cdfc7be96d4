"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in whole years on ``as_of``; negative if the birth date is later."""
    before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - before_birthday.cast("int")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-length period, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(duration))))
