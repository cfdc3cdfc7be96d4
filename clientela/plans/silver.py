"""Consolidate the three Bronze tables into one cleaned Silver customer table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    FEEDS,
    CUSTOMER_KEY,
    SIGNUPS,
    SILVER_COLUMNS,
    Feed,
    FeedDataFrames,
    filled,
)
from clientela.functions.parsing import as_date
from clientela.operators.frames import union_by_name
from clientela.operators.joins import keep_keys, left_join
from clientela.operators.ordered import top_n_per_group
from clientela.plans.bronze import require_columns
from clientela.plans.partitions import SPLIT_ID, publish_keyed
from clientela.sources.lake import Lake
from clientela.sources.scratch import materialize

SILVER_TABLE = "clientes_consolidado"
UNPARSEABLE_TABLE = "unreadable_values"
ALL_COLUMNS = tuple(SILVER_COLUMNS)

log = logging.getLogger(__name__)


def consolidate(
    bronze: FeedDataFrames, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Build Silver by left-joining each customer record to all its profiles and sign-ups.

    Cleaning runs once per record, before the joins fan out, and unparseable keys and dates become
    null. Defaults are filled afterwards because the left joins also introduce nulls.
    """
    return as_silver(_join_feeds(bronze, columns), columns)


def consolidate_with_split_ids(bronze: FeedDataFrames) -> DataFrame:
    """Build Silver with an additional ``SPLIT_ID`` column.

    Hot key rows compress so well that Spark's size-based splitting would leave them in one task.
    """
    return as_silver(
        _join_feeds(bronze, ALL_COLUMNS, SPLIT_ID), [*ALL_COLUMNS, SPLIT_ID]
    )


def _join_feeds(
    bronze: FeedDataFrames, columns: Sequence[str], split_column: str | None = None
) -> DataFrame:
    require_columns(bronze)
    customers, *right_dfs = (
        feed.cleaned(
            bronze[feed], [name for name in feed.silver_columns if name in columns]
        )
        for feed in FEEDS
    )
    return left_join(customers, right_dfs, CUSTOMER_KEY, split_column)


def as_silver(joined: DataFrame, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Apply Silver's column order and defaults to cleaned and joined records."""
    return filled(joined.select(CUSTOMER_KEY, *columns))


def sample_silver_rows(bronze: FeedDataFrames, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary Silver rows without shuffling entire tables."""
    require_columns(bronze)
    customers, *right_dfs = (feed.cleaned(bronze[feed]) for feed in FEEDS)
    joined = sampled_customers = materialize(customers.limit(num_rows))
    for right_df in right_dfs:
        matches = right_df.join(
            F.broadcast(sampled_customers), CUSTOMER_KEY, "left_semi"
        )
        joined = joined.join(
            top_n_per_group(matches, [CUSTOMER_KEY], matches.columns, num_rows),
            CUSTOMER_KEY,
            "left",
        )
    return as_silver(joined).limit(num_rows)


def publish_silver(lake: Lake, bronze: FeedDataFrames) -> DataFrame:
    """Overwrite the Silver table and return it."""
    return publish_keyed(
        lake,
        "silver",
        SILVER_TABLE,
        consolidate_with_split_ids(bronze),
        F.col(CUSTOMER_KEY),
    )


def _select_violations(feed: Feed, column: str, df: DataFrame) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(
        F.lit(feed.name).alias("feed"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("raw_value"),
    )


def find_unparseable_values(bronze: FeedDataFrames) -> DataFrame:
    """Return the codes and dates that would become null in Silver, with their record counts.

    Dates of sign-ups with no matching customer are excluded because they never reach Silver.
    """
    keyed = {feed: feed.keyed(bronze[feed]) for feed in FEEDS}
    code_violations = [
        _select_violations(
            f, f.code_column, keyed[f].where(F.col(CUSTOMER_KEY).isNull())
        )
        for f in FEEDS
    ]

    def find_invalid_dates(feed: Feed, column: str) -> DataFrame:
        return keyed[feed].where(
            F.col(column).isNotNull() & as_date(F.col(column)).isNull()
        )

    invalid_birth_dates = find_invalid_dates(CUSTOMERS, "fecha_nacimiento")
    invalid_signup_dates = keep_keys(
        find_invalid_dates(SIGNUPS, "fecha_registro"), keyed[CUSTOMERS], CUSTOMER_KEY
    )
    date_violations = [
        _select_violations(CUSTOMERS, "fecha_nacimiento", invalid_birth_dates),
        _select_violations(SIGNUPS, "fecha_registro", invalid_signup_dates),
    ]
    violations = union_by_name(code_violations + date_violations)
    return violations.groupBy(violations.columns).agg(F.count("*").alias("row_count"))


def publish_silver_strictly(
    lake: Lake, bronze: FeedDataFrames
) -> tuple[DataFrame | None, DataFrame]:
    """Overwrite Silver only if there are no unparseable values.

    Returns the new Silver table (None if the existing one was left unchanged) and the quarantined
    unparseable values.
    """
    require_columns(bronze)
    quarantine_table = lake.table("quarantine", UNPARSEABLE_TABLE)
    violations = quarantine_table.publish(find_unparseable_values(bronze))
    if violations.isEmpty():
        return publish_silver(lake, bronze), violations
    log.error(
        "Silver was not replaced. Unreadable values are listed in %s",
        quarantine_table.path,
    )
    return None, violations
