"""Approximate aggregates from mergeable, bounded-size sketches. Only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMER_KEY,
    MEASURE_COLUMNS,
    SIGNUPS,
    Feed,
    FeedDataFrames,
    filled,
)
from clientela.functions.parsing import AMOUNT_TYPE, as_amount
from clientela.functions.text import lower_cased
from clientela.operators.frames import create_local_df, union_by_name

PERCENTS = (25, 50, 75, 90, 99)
# 2**14 HyperLogLog registers: a standard error of 0.8%.
_HLL_LG_REGISTERS = 14
# 2**16 retained hashes: exact up to that many keys, then a standard error of 0.4% of the union.
_THETA_LG_ENTRIES = 16
# A quantile's rank error is at most 1/2,000 of the group size.
_QUANTILE_ACCURACY = 2_000
# A frequent key's count error is less than 0.1% of the feed's row count.
_MAX_TRACKED_KEYS = 6_000


def build_signup_sketches(signups_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer keys for each channel and month."""
    month = F.trunc("fecha_registro", "month").alias("signup_month")
    sketch = F.hll_sketch_agg(CUSTOMER_KEY, _HLL_LG_REGISTERS).alias("sketch")
    return (
        filled(SIGNUPS.cleaned(signups_df))
        .dropna()
        .groupBy("canal_registro", month)
        .agg(sketch)
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by channel and month, channel and overall."""
    level = F.lit(["month", "channel", "all"])[F.bit_count(F.grouping_id())]
    # A null placeholder sketch ensures that empty input still produces a grand total row.
    placeholder_df = create_local_df(
        sketches_df.sparkSession, [(None,)], "sketch binary"
    )
    return (
        union_by_name([sketches_df, placeholder_df])
        .rollup("canal_registro", "signup_month")
        .agg(
            level.alias("grouping_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("customers"),
        )
        .where(F.col("canal_registro").isNotNull() | (F.col("grouping_level") == "all"))
        .select("grouping_level", "canal_registro", "signup_month", "customers")
    )


def estimate_measure_quantiles(profiles_df: DataFrame) -> DataFrame:
    """Estimate percentiles of both measures per customer type. Each result is an observed value."""
    # Use integer cents to avoid precision loss in the sketch's floating-point representation.
    cents = [
        (as_amount(F.col(name)) * 100).cast("bigint").alias(name)
        for name in MEASURE_COLUMNS
    ]
    estimates = F.percentile_approx(
        "cents", [pct / 100 for pct in PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        profiles_df.select(
            lower_cased(F.col("tipo_cliente")).alias("customer_type"), *cents
        )
        .unpivot("customer_type", list(MEASURE_COLUMNS), "measure_name", "cents")
        .groupBy("customer_type", "measure_name")
        .agg(F.count("cents").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("at", "cents"))
        .select(
            "customer_type",
            "measure_name",
            F.lit(list(PERCENTS))[F.col("at")].alias("pct"),
            "value_count",
            (F.col("cents").cast("decimal(14,0)") / 100)
            .cast(AMOUNT_TYPE)
            .alias("estimate"),
        )
    )


def _estimate_feed_frequent_keys(
    feed: Feed, df: DataFrame, min_share: float
) -> DataFrame:
    max_frequent_keys = int(1 / min_share) + 1
    top_keys = F.call_function(
        "approx_top_k",
        F.col(CUSTOMER_KEY),
        F.lit(max_frequent_keys),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return (
        feed.keys(df)
        .agg(F.count("*").alias("rows"), top_keys.alias("top"))
        .select("rows", F.inline("top").alias(CUSTOMER_KEY, "estimated_rows"))
        .where(F.col("estimated_rows") >= F.col("rows") * min_share)
        .select(F.lit(feed.name).alias("feed"), CUSTOMER_KEY, "estimated_rows")
    )


def estimate_frequent_keys(
    bronze: FeedDataFrames, min_share: float = 0.0075
) -> DataFrame:
    """Return keys estimated to occur in at least ``min_share`` of a feed's non-null-key rows.

    The default reports every key with at least 1% of the rows, and none with less than 0.5%.
    """
    return union_by_name(
        _estimate_feed_frequent_keys(feed, df, min_share) for feed, df in bronze.items()
    )


def _estimate_feed_overlap(
    feed: Feed, stored_df: DataFrame, delivered_df: DataFrame
) -> DataFrame:
    sides = {"stored": stored_df, "delivered": delivered_df}
    keys_df = union_by_name(
        df.select(feed.key(df)).toDF(side) for side, df in sides.items()
    )
    sketches_df = keys_df.agg(
        *[F.theta_sketch_agg(s, _THETA_LG_ENTRIES).alias(s) for s in sides]
    )
    stored_count, delivered_count, shared_count = (
        F.theta_sketch_estimate(sketch)
        for sketch in (*sides, F.theta_intersection(*sides))
    )
    return sketches_df.select(
        F.lit(feed.name).alias("feed"),
        stored_count.alias("stored_keys"),
        delivered_count.alias("delivered_keys"),
        F.least(shared_count, stored_count, delivered_count).alias("shared_keys"),
    )


def estimate_delivery_overlap(
    stored: FeedDataFrames, delivered: FeedDataFrames
) -> DataFrame:
    """Estimate distinct stored, delivered and shared key counts per feed using theta sketches."""
    return union_by_name(
        _estimate_feed_overlap(feed, stored[feed], delivered[feed]) for feed in stored
    )
