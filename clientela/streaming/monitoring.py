"""Streaming jobs that monitor feed health and alert on missing sign-ups."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.feeds import (
    CUSTOMERS,
    CUSTOMER_KEY,
    SIGNUPS,
    Feed,
    FeedDataFrames,
    drop_null_keys,
)
from clientela.functions.dates import to_microseconds, period_start
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.plans.partitions import (
    BATCH,
    DELETE_FLAG,
    KEY_RANGE,
    delete_rows,
    merge_into,
    get_affected_partitions,
    with_batch_id,
    with_key_range,
)
from clientela.sources.lake import Lake, Table
from clientela.sources.scratch import materialize
from clientela.streaming.runtime import (
    append_batch,
    build_foreach_batch_writer,
    filter_feed_lines,
    union_streams,
    start,
)

# How long before or after a customer's record their sign-up may arrive.
SIGNUP_GRACE_PERIOD = timedelta(hours=48)

_HOURLY_KEY_COLUMNS = ["feed", "window_start"]
_METRIC_COLUMNS = ("line_count", "records", "skipped", "keyless_records")
# The health table is partitioned into periods of 2**23 seconds, about 97 days.
_PERIOD_BITS = 23


def health_table(lake: Lake) -> Table:
    """Return the table of line, record and invalid key counts per feed and arrival hour."""
    return lake.table("monitoring", "feed_health", "period")


def alerts_table(lake: Lake) -> Table:
    """Return the missing sign-up alerts table. A sign-up in the grace period deletes the alert."""
    return lake.table("monitoring", "signup_alerts", KEY_RANGE)


def aggregate_hourly_health(lines: FeedDataFrames) -> DataFrame:
    """Count lines, records, skipped lines and null-key records per feed and UTC arrival hour."""
    hour = period_start(F.col("received_at"), timedelta(hours=1)).alias("window_start")
    indicator_dfs = []
    for feed, lines_df in lines.items():
        records_df = feed.format.parse(lines_df)
        feed_name = F.lit(feed.name).alias("feed")
        indicator_dfs.append(
            lines_df.select(feed_name, hour, F.lit(True).alias("is_line"))
        )
        indicator_dfs.append(
            records_df.select(
                feed_name, hour, feed.key(records_df).isNull().alias("is_keyless")
            )
        )
    line_count = F.count("is_line")
    record_count = F.count("is_keyless")
    metrics = (
        line_count,
        record_count,
        line_count - record_count,
        F.count_if("is_keyless"),
    )
    return (
        union_by_name(indicator_dfs)
        .groupBy(_HOURLY_KEY_COLUMNS)
        .agg(*metrics)
        .toDF(*_HOURLY_KEY_COLUMNS, *_METRIC_COLUMNS)
    )


def _accumulate_metrics_idempotently(rows: DataFrame) -> DataFrame:
    """Add a batch's metrics to the hourly totals, unless the stored row has the same batch ID."""
    is_same_batch = F.min(BATCH) == F.max(BATCH)
    totals = [
        F.when(is_same_batch, F.max(name)).otherwise(F.sum(name)).alias(name)
        for name in _METRIC_COLUMNS
    ]
    return rows.groupBy(*_HOURLY_KEY_COLUMNS, "period").agg(
        *totals, F.max(BATCH).alias(BATCH)
    )


def watch_feed_health(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update the health table incrementally. Late lines count toward their ``received_at`` hour."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        period = F.shiftright(F.unix_seconds("window_start"), _PERIOD_BITS).cast("int")
        hourly_df = aggregate_hourly_health(
            {feed: filter_feed_lines(batch_df, feed) for feed in lines}
        )
        updates_df = with_batch_id(hourly_df.withColumn("period", period), batch_id)
        merge_into(
            health_table(lake),
            materialize(updates_df),
            _accumulate_metrics_idempotently,
        )

    return start(
        build_foreach_batch_writer(union_streams(lines), process_batch),
        lake,
        "watch_feed_health",
        every,
    )


def _extract_arrivals(feed: Feed, lines: DataFrame) -> DataFrame:
    records_df = feed.format.parse(lines)
    return with_key_range(
        drop_null_keys(
            records_df.select("line_id", feed.key(records_df), "received_at")
        )
    )


def _key_time_bucket(timestamp: Column, offset: Column | int = 0) -> Column:
    """Build a join key of customer and grace-period-sized bucket, shifted by ``offset`` buckets."""
    bucket_start = F.unix_micros(period_start(timestamp, SIGNUP_GRACE_PERIOD))
    return F.struct(
        CUSTOMER_KEY,
        (bucket_start + offset * to_microseconds(SIGNUP_GRACE_PERIOD)).alias("start"),
    )


def _aggregate_signup_bounds(signups_df: DataFrame) -> DataFrame:
    """Return the first and last sign-up time per key and bucket, which is all matching needs."""
    received_at = F.col("received_at")
    return (
        signups_df.groupBy(
            KEY_RANGE,
            CUSTOMER_KEY,
            period_start(received_at, SIGNUP_GRACE_PERIOD).alias("slot"),
        )
        .agg(F.min(received_at).alias("first"), F.max(received_at).alias("last"))
        .drop("slot")
    )


def _flag_resolved_alerts(records_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Set ``DELETE_FLAG`` on records with a sign-up in the grace period, without a pairwise join.

    A sign-up in the record's own time bucket always matches. Otherwise, only the last sign-up of
    the previous bucket and the first of the next bucket need to be checked.
    """
    offset = F.col("step")
    grace_micros = to_microseconds(SIGNUP_GRACE_PERIOD)
    coverage_df = (
        bounds_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(_key_time_bucket(F.col("first"), offset).alias("slot"))
        .agg(
            F.max(F.when(offset >= 0, F.unix_micros("last") + grace_micros)).alias(
                "covered_until"
            ),
            F.min(F.when(offset <= 0, F.unix_micros("first") - grace_micros)).alias(
                "covered_from"
            ),
        )
    )
    received_micros = F.unix_micros("received_at")
    is_covered = (received_micros <= F.col("covered_until")) | (
        received_micros >= F.col("covered_from")
    )
    joined_df = lookup_join(
        records_df.withColumn("slot", _key_time_bucket(F.col("received_at"))),
        coverage_df,
        "slot",
    )
    return joined_df.select(
        *records_df.columns, F.coalesce(is_covered, F.lit(False)).alias(DELETE_FLAG)
    )


def watch_signups(
    lines: FeedDataFrames, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Open an alert for each customer record with no sign-up within the grace period.

    A watermark would drop late data. Instead, a matching sign-up resolves the alert whenever it is
    processed, and ``get_overdue_alerts`` reports which alerts are overdue. New alerts are
    appended, and only key ranges with a resolved alert are rewritten.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_ranges = get_affected_partitions(batch_df, KEY_RANGE)
        if not key_ranges:
            return
        bounds_df = _aggregate_signup_bounds(filter_feed_lines(batch_df, SIGNUPS))
        bounds_table = lake.table("monitoring", "signup_spans", KEY_RANGE)
        alerts = alerts_table(lake)
        append_batch(bounds_table, bounds_df, batch_id)
        customers_df = filter_feed_lines(batch_df, CUSTOMERS)
        flagged_df = _flag_resolved_alerts(
            customers_df, bounds_table.read_partitions(bounds_df.schema, key_ranges)
        )
        append_batch(
            alerts, flagged_df.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG), batch_id
        )
        open_alerts_df = alerts.read_partitions(customers_df.schema, key_ranges)
        delete_rows(alerts, _flag_resolved_alerts(open_alerts_df, bounds_df))

    arrivals = {
        feed: _extract_arrivals(feed, lines[feed]) for feed in (CUSTOMERS, SIGNUPS)
    }
    return start(
        build_foreach_batch_writer(union_streams(arrivals), process_batch),
        lake,
        "watch_signups",
        every,
    )


def get_overdue_alerts(
    alerts_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return open alerts past their grace period at ``as_of``, or all open alerts if it is None."""
    is_overdue = (
        F.col("received_at") < F.lit(as_of - SIGNUP_GRACE_PERIOD)
        if as_of
        else F.lit(True)
    )
    return alerts_df.where(is_overdue).select("line_id", CUSTOMER_KEY, "received_at")
