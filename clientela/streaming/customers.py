"""Streaming jobs that ingest customer records and keep the customer tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clientela.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    CUSTOMERS,
    FEEDS,
    CUSTOMER_KEY,
    Feed,
    FeedDataFrames,
    filled,
    drop_null_keys,
)
from clientela.operators.frames import create_empty_df
from clientela.operators.ordered import last_per_group
from clientela.operators.parallel import run_in_parallel
from clientela.plans.partitions import (
    KEY_RANGE,
    merge_into,
    with_batch_id,
    with_key_range,
)
from clientela.plans.silver import SILVER_TABLE
from clientela.sources.lake import Lake, Table
from clientela.streaming.revision import AWAITS, update_silver
from clientela.streaming.runtime import (
    append_batch,
    build_foreach_batch_writer,
    filter_feed_lines,
    union_streams,
    stage_batch,
    start,
)


def traced_dump_table(lake: Lake) -> Table:
    """Return the table of dump records with their line ID, source file and arrival time."""
    return lake.table("bronze", f"{CUSTOMERS.name}_traced")


def latest_details_table(lake: Lake) -> Table:
    """Return the table of each customer's latest cleaned details."""
    return lake.table("silver", "clientes_vigentes", KEY_RANGE)


def streaming_bronze_table(lake: Lake, feed: Feed) -> Table:
    """Return a feed's Bronze table with the streaming partition layout."""
    return lake.table("bronze", feed.name, KEY_RANGE)


def streaming_silver_table(lake: Lake) -> Table:
    """Return the Silver table with the streaming partition layout."""
    return lake.table("silver", SILVER_TABLE, KEY_RANGE, AWAITS)


def land_dump(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each dump record exactly once, with its source line metadata."""
    records_df = CUSTOMERS.format.parse(lines[CUSTOMERS]).drop("line_no")
    writer = records_df.writeStream.format("parquet").option(
        "path", traced_dump_table(lake).path
    )
    return start(writer, lake, "land_dump", every)


def upsert_details(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per customer, storing arrival order so an older record never overwrites it."""
    records_df = CUSTOMERS.format.parse(lines[CUSTOMERS])
    details_df = with_key_range(
        filled(
            drop_null_keys(CUSTOMERS.cleaned(records_df, keep=ARRIVAL_ORDER_COLUMNS))
        )
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_group(df, [CUSTOMER_KEY], ARRIVAL_ORDER_COLUMNS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(latest_details_table(lake), batch_df, get_latest_records)

    return start(
        build_foreach_batch_writer(details_df, upsert_batch),
        lake,
        "upsert_details",
        every,
    )


def keep_silver_current(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append all three feeds to Bronze and update only the affected Silver rows.

    A stream-stream join could not retract the default rows of a customer whose profile arrives
    late. Instead, Bronze holds the join state, and every step of a batch is idempotent. Records
    are read back from staging and committed to Bronze only after Silver is updated.
    """
    bronze_tables = {feed: streaming_bronze_table(lake, feed) for feed in FEEDS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def stage_feed(feed: Feed) -> DataFrame:
            parsed_df = feed.format.parse(
                filter_feed_lines(batch_df, feed), further_columns=True
            )
            records_df = with_batch_id(
                with_key_range(parsed_df, feed.key(parsed_df)).drop("line_no"), batch_id
            )
            stage_batch(bronze_tables[feed], records_df, batch_id)
            staged_df = bronze_tables[feed].waiting()
            return (
                create_empty_df(lake.spark, records_df.schema)
                if staged_df is None
                else staged_df
            )

        staged_by_feed = dict(
            zip(FEEDS, run_in_parallel(lake.spark, stage_feed, FEEDS))
        )
        update_silver(
            streaming_silver_table(lake), bronze_tables, staged_by_feed, batch_id
        )
        run_in_parallel(
            lake.spark,
            lambda f: append_batch(bronze_tables[f], staged_by_feed[f], batch_id),
            FEEDS,
        )

    return start(
        build_foreach_batch_writer(union_streams(lines), process_batch),
        lake,
        "keep_silver_current",
        every,
    )
