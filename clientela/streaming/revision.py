"""Incrementally update Silver from a batch of Bronze records.

New records only add join combinations, so updates are append-only. The one exception is placeholder
rows, which hold defaults for a missing profile or sign-up. These are stored in separate partitions,
so deleting them never rewrites a complete row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    FEEDS,
    CUSTOMER_KEY,
    PROFILES,
    SIGNUPS,
    SILVER_COLUMNS,
    Feed,
    FeedDataFrames,
    filled,
)
from clientela.operators.frames import union_by_name
from clientela.operators.joins import fits_broadcast, left_join
from clientela.operators.key_sets import build_key_bitmaps, with_membership
from clientela.plans.partitions import (
    BATCH,
    DELETE_FLAG,
    delete_rows,
    get_key_ranges,
    with_key_range,
)
from clientela.sources.lake import Table
from clientela.streaming.runtime import append_batch, stage_batch

# Bitmask column of the feeds in which a Silver row has no match yet.
AWAITS = "awaits"
_FEED_BITS = {PROFILES: 1, SIGNUPS: 2, CUSTOMERS: 4}
_UPDATED_FEEDS_MASK = "_news"


def _with_updated_feeds_mask(df: DataFrame, updated_keys: DataFrame) -> DataFrame:
    """Add a bitmask of the feeds that have a new record for each row's key."""
    mask = sum(F.col(feed.name).cast("int") * _FEED_BITS[feed] for feed in FEEDS)
    return with_membership(df, updated_keys, CUSTOMER_KEY).select(
        *df.columns, mask.alias(_UPDATED_FEEDS_MASK)
    )


def _has_updates_in(feed_mask: Column | int) -> Column:
    return F.col(_UPDATED_FEEDS_MASK).bitwiseAND(feed_mask) != 0


def _build_incremental_rows(
    existing: FeedDataFrames, incoming: FeedDataFrames, updated_keys: DataFrame
) -> DataFrame:
    """Build the Silver rows that include at least one new record.

    An existing record is joined only if another feed has an update for its key. A new sign-up for a
    customer with millions of them therefore joins only that customer's details and profile. This
    pre-filter is skipped when the updated keys are too large to broadcast, since it would shuffle
    more records than it saves.
    """
    can_broadcast = fits_broadcast(updated_keys)

    def build_join_input(feed: Feed) -> DataFrame:
        existing_df = feed.cleaned(existing[feed])
        if can_broadcast:
            existing_df = (
                _with_updated_feeds_mask(existing_df, updated_keys)
                .where(_has_updates_in(~_FEED_BITS[feed]))
                .drop(_UPDATED_FEEDS_MASK)
            )
        dfs_by_is_new = {False: existing_df, True: feed.cleaned(incoming[feed])}
        return union_by_name(
            df.withColumn(feed.name, F.lit(is_new))
            for is_new, df in dfs_by_is_new.items()
        )

    customers_df, *other_dfs = map(build_join_input, FEEDS)
    missing_feeds_mask = sum(
        F.isnull(feed.name).cast("int") * _FEED_BITS[feed] for feed in FEEDS
    ).alias(AWAITS)
    incremental_df = left_join(customers_df, other_dfs, CUSTOMER_KEY).where(
        F.greatest(*(feed.name for feed in FEEDS))
    )
    return with_key_range(
        filled(incremental_df.select(CUSTOMER_KEY, *SILVER_COLUMNS, missing_feeds_mask))
    )


def update_silver(
    silver: Table, bronze: Mapping[Feed, Table], incoming: FeedDataFrames, batch_id: int
) -> None:
    """Update Silver with a batch of ``incoming`` records.

    New rows are staged while superseded placeholders are deleted, so they are written only once.
    """
    updated_keys = build_key_bitmaps(
        {feed.name: feed.keyed(df) for feed, df in incoming.items()}, CUSTOMER_KEY
    )
    if not (key_ranges := get_key_ranges(updated_keys)):
        return

    def read_previous_batches(feed: Feed) -> DataFrame:
        bronze_df = bronze[feed].read_partitions(
            feed.schema.add(BATCH, "long"), key_ranges
        )
        return bronze_df.where(F.col(BATCH) < batch_id)

    incremental_df = _build_incremental_rows(
        {feed: read_previous_batches(feed) for feed in FEEDS}, incoming, updated_keys
    )
    stage_batch(silver, incremental_df, batch_id)
    placeholders_df = silver.read_partitions(incremental_df.schema, key_ranges).where(
        F.col(AWAITS) > 0
    )
    flagged_df = _with_updated_feeds_mask(placeholders_df, updated_keys).withColumn(
        DELETE_FLAG, _has_updates_in(F.col(AWAITS))
    )
    delete_rows(silver, flagged_df.drop(_UPDATED_FEEDS_MASK))
    append_batch(silver, incremental_df, batch_id)
