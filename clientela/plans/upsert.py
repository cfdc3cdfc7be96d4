"""Upsert a partial delivery into the lake by customer code.

An upsert rewrites only the key ranges that the delivery touches. This requires range-partitioned
tables, as written by refreshing a ``Lake`` with ``by_range``. An unpartitioned table is converted
on its first upsert, and all later refreshes keep the partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import FEEDS, CUSTOMER_KEY, Feed, FeedDataFrames, drop_null_keys
from clientela.operators.frames import union_by_name
from clientela.operators.key_sets import build_key_bitmaps, with_membership
from clientela.operators.parallel import run_in_parallel
from clientela.operators.projection import evaluate_once
from clientela.plans.bronze import read_bronze
from clientela.plans.partitions import (
    DELETE_FLAG,
    KEY_RANGE,
    NULL_KEY_RANGE,
    rebalance_by_key_range,
    filter_key_ranges,
    get_key_ranges,
    with_key_range,
)
from clientela.plans.silver import SILVER_TABLE, consolidate, consolidate_with_split_ids
from clientela.sources.lake import Lake
from clientela.sources.scratch import materialize, scratch_scope
from clientela.sources.text_files import read_lines_if_present


def _merge_feed(lake: Lake, feed: Feed, records: DataFrame) -> set[int]:
    """Upsert the records into the feed's Bronze table and return the affected key ranges."""
    table = lake.table("bronze", feed.name, KEY_RANGE)
    incoming_df = with_key_range(materialize(feed.keyed(records)))
    key_bitmaps = build_key_bitmaps({DELETE_FLAG: incoming_df}, CUSTOMER_KEY)
    if not (key_ranges := get_key_ranges(key_bitmaps)):
        return key_ranges

    table.recover()
    affected_df = filter_key_ranges(table.read(merge_schemas=True), key_ranges)
    existing_df = with_key_range(
        evaluate_once(
            affected_df.drop(CUSTOMER_KEY), CUSTOMER_KEY, feed.key(affected_df)
        )
    )
    flagged_df = with_membership(
        drop_null_keys(existing_df) if NULL_KEY_RANGE in key_ranges else existing_df,
        key_bitmaps,
        CUSTOMER_KEY,
    )
    retained_df = flagged_df.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG)
    merged_df = union_by_name([retained_df, incoming_df]).drop(CUSTOMER_KEY)
    if table.stored_layout() == table.partition_by:
        table.update(lambda: merged_df)
    else:
        table.replace(merged_df)
    return key_ranges


def _revise_silver(lake: Lake, key_ranges: set[int]) -> None:
    """Rebuild the given Silver key ranges from Bronze, or the whole table if not range-partitioned."""
    silver = lake.table("silver", SILVER_TABLE, KEY_RANGE)
    bronze = read_bronze(lake)

    def filter_bronze(feed: Feed, target_ranges: set[int]) -> DataFrame:
        df = bronze[feed]
        with_range_df = (
            df if KEY_RANGE in df.columns else with_key_range(df, feed.key(df))
        )
        return filter_key_ranges(with_range_df, target_ranges)

    def build_partitions(target_ranges: set[int]) -> DataFrame:
        return rebalance_by_key_range(
            consolidate_with_split_ids(
                {f: filter_bronze(f, target_ranges) for f in FEEDS}
            )
        )

    if silver.stored_layout() == silver.partition_by:
        silver.rebuild(build_partitions, key_ranges)
    else:
        silver.replace(with_key_range(consolidate(bronze)))


def upsert_delivery(lake: Lake, records: FeedDataFrames) -> DataFrame:
    """Upsert records from any subset of feeds into a refreshed lake and return its Silver table.

    In each feed, the incoming records for a key replace all existing rows with that key; null is
    treated as a single key. Customers absent from the delivery are unchanged. The upsert is
    idempotent, so an interrupted run can be recovered by rerunning it.
    """
    with scratch_scope():
        ranges_per_feed = run_in_parallel(
            lake.spark, lambda feed: _merge_feed(lake, feed, records[feed]), records
        )
    _revise_silver(lake, set().union(*ranges_per_feed))
    return lake.table("silver", SILVER_TABLE).read().drop(KEY_RANGE)


def upsert_files(lake: Lake, raw_dir: str) -> DataFrame:
    """Parse the feeds present in ``raw_dir`` and upsert them with ``upsert_delivery``."""
    lines_by_feed = {
        feed: read_lines_if_present(lake.spark, feed.files(raw_dir)) for feed in FEEDS
    }
    with scratch_scope():
        records = {
            feed: feed.format.parse_files(lines)
            for feed, lines in lines_by_feed.items()
            if lines is not None
        }
        return upsert_delivery(lake, records)
