"""Audits of the customer code, which is the join key but has no enforced key constraint."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    CUSTOMER_KEY,
    PROFILES,
    SIGNUPS,
    Feed,
    FeedDataFrames,
)
from clientela.operators.frames import union_by_name
from clientela.operators.joins import drop_keys, lookup_join
from clientela.operators.parallel import run_in_parallel
from clientela.sources.lake import Lake
from clientela.sources.scratch import materialize


def _short_name(feed: Feed) -> str:
    return feed.name.removeprefix("clientes_")


def count_rows_per_key(records: FeedDataFrames) -> DataFrame:
    """Count rows per key in each given feed (sql_rows, info_rows, extra_rows) in one shuffle."""
    tagged_df = union_by_name(
        feed.keys(records[feed]).withColumn("tag", F.lit(tag))
        for tag, feed in enumerate(records)
    )
    count_exprs = [
        F.count_if(F.col("tag") == tag).alias(f"{_short_name(feed)}_rows")
        for tag, feed in enumerate(records)
    ]
    return tagged_df.groupBy(CUSTOMER_KEY).agg(*count_exprs)


def _audit_feed_keys(feed: Feed, records: DataFrame) -> DataFrame:
    has_code = F.col(feed.code_column).isNotNull().alias("has_code")
    key_counts = records.groupBy(feed.key(records), has_code).agg(
        F.count("*").alias("n")
    )
    n = F.col("n")
    has_key = F.col(CUSTOMER_KEY).isNotNull()
    return key_counts.agg(
        F.lit(feed.name).alias("feed"),
        F.sum(n).alias("row_count"),
        F.sum(F.when(~F.col("has_code"), n)).alias("null_codes"),
        F.sum(F.when(F.col("has_code") & ~has_key, n)).alias("unreadable_codes"),
        F.count(CUSTOMER_KEY).alias("distinct_keys"),
        F.count_if(has_key & (n > 1)).alias("repeated_keys"),
        F.sum(F.when(has_key, n - 1)).alias("surplus_rows"),
        F.max(F.when(has_key, n)).alias("max_rows_per_key"),
    ).fillna(0)


def audit_keys(bronze: FeedDataFrames) -> DataFrame:
    """Count primary key violations per feed: null, unparseable and duplicate customer codes."""
    return union_by_name(
        _audit_feed_keys(feed, records) for feed, records in bronze.items()
    )


def find_fanout_keys(bronze: FeedDataFrames) -> DataFrame:
    """Return the keys that fan out to multiple Silver rows, with their row counts per feed."""
    one = F.lit(1)
    fanout = (
        F.col("sql_rows") * F.greatest("info_rows", one) * F.greatest("extra_rows", one)
    )
    return (
        count_rows_per_key(bronze)
        .withColumn("silver_rows", fanout)
        .where(F.col("silver_rows") > 1)
    )


def compute_feed_coverage(bronze: FeedDataFrames) -> DataFrame:
    """Compute the count and share of keys present in each combination of feeds."""
    presence_flags = [
        (F.col(f"{_short_name(f)}_rows") > 0).alias(f"in_{_short_name(f)}")
        for f in bronze
    ]
    coverage_df = (
        count_rows_per_key(bronze)
        .groupBy(presence_flags)
        .agg(F.count("*").alias("customers"))
    )
    # The unpartitioned window is safe because its input has at most seven rows.
    total_customers = F.sum("customers").over(Window.partitionBy())
    return coverage_df.withColumn("share", F.col("customers") / total_customers)


def find_orphans(feed: Feed, records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the unmodified records that Silver drops because their code matches no customer."""
    return drop_keys(feed.keyed(records), CUSTOMERS.keys(customers), CUSTOMER_KEY).drop(
        CUSTOMER_KEY
    )


def quarantine_orphans(lake: Lake, bronze: FeedDataFrames) -> DataFrame:
    """Write each feed's orphan records to its quarantine table and count them per feed and key."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        table = lake.table("quarantine", f"{feed.name}_orphans")
        orphans_df = table.publish(find_orphans(feed, bronze[feed], bronze[CUSTOMERS]))
        return orphans_df.select(F.lit(feed.name).alias("feed"), feed.key(orphans_df))

    quarantined_df = union_by_name(
        run_in_parallel(lake.spark, quarantine_feed, (PROFILES, SIGNUPS))
    )
    return quarantined_df.groupBy("feed", CUSTOMER_KEY).agg(
        F.count("*").alias("row_count")
    )


def _find_feed_conflicts(feed: Feed, records: DataFrame) -> DataFrame:
    """Find conflicting values in a feed, cleaning and comparing only records with duplicate keys."""
    key_counts = (
        feed.keys(records).groupBy(CUSTOMER_KEY).agg(F.count("*").alias("row_count"))
    )
    duplicates_df = lookup_join(
        feed.keyed(records),
        materialize(key_counts.where("row_count > 1")),
        CUSTOMER_KEY,
        "inner",
    )
    string_values = F.array(
        [F.col(name).cast("string") for name in feed.silver_columns]
    )
    column_name = F.lit(feed.silver_columns)[F.col("at")].alias("column_name")
    return (
        feed.cleaned(duplicates_df, keep=["row_count"])
        .select(
            CUSTOMER_KEY, "row_count", F.posexplode(string_values).alias("at", "value")
        )
        .groupBy(CUSTOMER_KEY, "row_count", "at")
        .agg(F.count_distinct("value").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(
            F.lit(feed.name).alias("feed"),
            CUSTOMER_KEY,
            column_name,
            "distinct_values",
            "row_count",
        )
    )


def find_conflicts(bronze: FeedDataFrames) -> DataFrame:
    """Return the columns that have conflicting values after cleaning, per feed and key."""
    spark = next(iter(bronze.values())).sparkSession
    return union_by_name(
        run_in_parallel(
            spark, lambda feed: _find_feed_conflicts(feed, bronze[feed]), bronze
        )
    )
