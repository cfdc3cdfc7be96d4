"""Propose repairs for the codes, dates and amounts that strict parsing converts to null.

The lake is not modified. The report shows feed owners which formatting issues cause data loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    FEEDS,
    MEASURE_COLUMNS,
    PROFILES,
    SIGNUPS,
    Feed,
    FeedDataFrames,
)
from clientela.functions.parsing import AMOUNT_TYPE, as_amount, as_date, as_key
from clientela.functions.text import strip_whitespace
from clientela.operators.frames import union_by_name
from clientela.operators.projection import Rule

_DATE_REWRITES = (
    (r"[ T][\d:]+\z", ""),  # Strip the time component
    (r"[/.]", "-"),  # Normalise separators
    (r"^(\d\d?)-(\d\d?)-(\d{4})\z", "$3-$2-$1"),  # Reorder day-first dates
    (r"-(\d)(?!\d)", "-0$1"),  # Zero-pad the month and day
)
_AMOUNT_REWRITES = (
    (r"^\$ *| *min\z", ""),  # Strip the currency symbol or unit
    (r",(\d\d?)\z", ".$1"),  # Convert a decimal comma to a point
)
_SCIENTIFIC = r"^-?\d\.\d+E\+?\d\d?\z"


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _repair_code(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0+\z", "")


def _repair_date(text: Column) -> Column:
    return _apply_rewrites(text, _DATE_REWRITES)


def _repair_amount(text: Column) -> Column:
    plain_decimal = text.try_cast(AMOUNT_TYPE).cast("string")
    return F.when(text.rlike(_SCIENTIFIC), plain_decimal).otherwise(
        _apply_rewrites(text, _AMOUNT_REWRITES)
    )


def propose_repairs(bronze: FeedDataFrames) -> DataFrame:
    """Return each unparseable value with its row count and, where possible, a proposed repair."""

    def propose_column_repairs(
        feed: Feed, column: str, parse: Rule, repair: Rule
    ) -> DataFrame:
        raw_value = F.col("raw_value")
        values_df = bronze[feed].select(
            F.lit(feed.name).alias("feed"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("raw_value"),
        )
        return (
            values_df.where(raw_value.isNotNull() & parse(raw_value).isNull())
            .groupBy(values_df.columns)
            .agg(F.count("*").alias("row_count"))
            .withColumn(
                "repaired_value",
                parse(repair(strip_whitespace(raw_value))).cast("string"),
            )
        )

    return union_by_name(
        [
            *(
                propose_column_repairs(feed, feed.code_column, as_key, _repair_code)
                for feed in FEEDS
            ),
            *(
                propose_column_repairs(PROFILES, name, as_amount, _repair_amount)
                for name in MEASURE_COLUMNS
            ),
            propose_column_repairs(
                CUSTOMERS, "fecha_nacimiento", as_date, _repair_date
            ),
            propose_column_repairs(SIGNUPS, "fecha_registro", as_date, _repair_date),
        ]
    )
