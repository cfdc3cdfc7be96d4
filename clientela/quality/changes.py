"""Snapshot diff and drift checks that preview a delivery before it overwrites existing data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    CATEGORICAL_COLUMNS,
    SILVER_DEFAULTS,
    FEEDS,
    CUSTOMER_KEY,
    Feed,
    FeedDataFrames,
    filled,
    drop_null_keys,
)
from clientela.operators.frames import create_local_df, union_by_name
from clientela.operators.joins import left_join
from clientela.operators.parallel import run_in_parallel
from clientela.sources.scratch import materialize


def _count_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Sum ``copies`` per distinct row in each input, as ``old_rows`` and ``new_rows``."""
    tagged_df = union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )
    return tagged_df.groupBy(old_df.drop("copies").columns).agg(
        F.sum(F.when(F.col("is_new"), 0).otherwise(F.col("copies"))).alias("old_rows"),
        F.sum(F.when(F.col("is_new"), F.col("copies")).otherwise(0)).alias("new_rows"),
    )


def _digest(values: list[Column]) -> Column:
    """Return a 64-bit hash of the values and their null flags."""
    return F.xxhash64(*values, *map(F.isnull, values))


def _record_digests(feed: Feed, records: DataFrame) -> DataFrame:
    """Hash each record's Silver columns and materialize the row count per key and digest."""
    digest = _digest([F.col(name) for name in feed.silver_columns]).alias(feed.name)
    by_digest = drop_null_keys(filled(feed.cleaned(records))).groupBy(
        CUSTOMER_KEY, digest
    )
    return materialize(by_digest.agg(F.count("*").alias(f"{feed.name}_copies")))


def _silver_digests(bronze: FeedDataFrames) -> DataFrame:
    """Return one digest per feed and a ``copies`` count for each distinct Silver row with a key."""
    spark = bronze[FEEDS[0]].sparkSession
    customer_digests, *other_digests = run_in_parallel(
        spark, lambda feed: _record_digests(feed, bronze[feed]), FEEDS
    )

    def fill_missing_digest(feed: Feed) -> Column:
        default_digest = _digest(
            [F.lit(SILVER_DEFAULTS.get(name)) for name in feed.silver_columns]
        )
        return F.coalesce(feed.name, default_digest).alias(feed.name)

    copies = math.prod(F.coalesce(f"{feed.name}_copies", F.lit(1)) for feed in FEEDS)
    joined_df = left_join(customer_digests, other_digests, CUSTOMER_KEY)
    return joined_df.select(
        CUSTOMER_KEY, *map(fill_missing_digest, FEEDS), copies.alias("copies")
    )


def snapshot_diff(existing: FeedDataFrames, incoming: FeedDataFrames) -> DataFrame:
    """Return the customers whose Silver rows would change, comparing the rows as multisets.

    Only keys and digests are shuffled. Digests are compared only within a customer, so the
    probability that a hash collision hides a given change is 2**-64, regardless of table size.
    """
    old_df, new_df = run_in_parallel(
        existing[FEEDS[0]].sparkSession, _silver_digests, (existing, incoming)
    )
    row_delta = F.col("new_rows") - F.col("old_rows")
    customer_counts = (
        _count_old_and_new(old_df, new_df)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.sum(F.greatest(row_delta, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-row_delta, F.lit(0))).alias("rows_removed"),
        )
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return customer_counts.where(
        F.col("rows_added") + F.col("rows_removed") > 0
    ).select(
        CUSTOMER_KEY, change_type.alias("change_type"), *customer_counts.columns[1:]
    )


def _unpivot_categories(records: FeedDataFrames) -> DataFrame:
    unpivoted_dfs = []
    for feed, df in records.items():
        cleaned_df = filled(feed.cleaned(df, feed.categories))
        unpivoted_dfs.append(
            cleaned_df.unpivot([], feed.categories, "column_name", "value")
        )
    return union_by_name(unpivoted_dfs).withColumn("copies", F.lit(1))


def category_drift(existing: FeedDataFrames, incoming: FeedDataFrames) -> DataFrame:
    """Compute the total variation distance from existing to incoming data per categorical column."""
    counts = _count_old_and_new(
        _unpivot_categories(existing), _unpivot_categories(incoming)
    )
    # Both broadcast DataFrames below have only one row per categorical column.
    totals = counts.groupBy("column_name").agg(
        F.sum("old_rows").alias("old_total"), F.sum("new_rows").alias("new_total")
    )
    # Compare proportions as integers over a common denominator to keep the sum exact.
    old_count, new_count, old_total, new_total = (
        F.col(name).cast("decimal(18,0)")
        for name in ("old_rows", "new_rows", "old_total", "new_total")
    )
    abs_diff_sum = F.sum(F.abs(old_count * new_total - new_count * old_total)).cast(
        "double"
    )
    drift_df = (
        counts.join(F.broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.count_if(old_count == 0).alias("values_added"),
            F.count_if(new_count == 0).alias("values_gone"),
            (
                F.try_divide(abs_diff_sum, F.max(old_total * new_total).cast("double"))
                / 2
            ).alias("distance"),
        )
    )
    column_names_df = create_local_df(
        counts.sparkSession, zip(CATEGORICAL_COLUMNS), "column_name string"
    )
    return column_names_df.join(F.broadcast(drift_df), "column_name", "left").fillna(
        0, drift_df.columns[1:-1]
    )
