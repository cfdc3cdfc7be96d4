"""Data quality checks on Silver column values."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    SILVER_DEFAULTS,
    FEEDS,
    CUSTOMER_KEY,
    MAX_AGE_YEARS,
    PROFILES,
    SIGNUPS,
    SILVER_COLUMNS,
    Feed,
    FeedDataFrames,
    filled,
    drop_null_keys,
)
from clientela.functions.rut import compact_rut, normalize_rut, rut_body, rut_status
from clientela.operators.frames import create_local_df, union_by_name
from clientela.operators.joins import lookup_join
from clientela.operators.projection import evaluate_once
from clientela.sources.scratch import materialize

_COLUMN_POSITIONS = {
    name: index for index, name in enumerate([CUSTOMER_KEY, *SILVER_COLUMNS])
}


def _value_counts(bronze: FeedDataFrames) -> DataFrame:
    """Count Silver rows by column index (``at``) and ``value``, without building Silver.

    Each record is weighted by its join fan-out: the number of combinations of the other feeds'
    records for its key. A feed with no record for a key contributes its defaults with that weight.
    """
    cleaned_dfs = {feed: filled(feed.cleaned(bronze[feed])) for feed in FEEDS}
    join_inputs = {
        feed: df if feed == CUSTOMERS else drop_null_keys(df)
        for feed, df in cleaned_dfs.items()
    }
    flags_df = union_by_name(
        df.select(CUSTOMER_KEY, F.lit(True).alias(feed.name))
        for feed, df in join_inputs.items()
    )
    key_counts_df = flags_df.groupBy(CUSTOMER_KEY).agg(
        *[F.count(f.name).alias(f.name) for f in FEEDS]
    )
    # Most keys have exactly one record per feed and need no weighting.
    irregular_keys_df = materialize(
        key_counts_df.where(F.array([f.name for f in FEEDS]) != F.lit([1] * len(FEEDS)))
    )

    def get_weighted_values(feed: Feed) -> DataFrame:
        unmatched_df = irregular_keys_df.where(F.col(feed.name) == 0)
        df = filled(
            union_by_name(
                [
                    lookup_join(join_inputs[feed], irregular_keys_df, CUSTOMER_KEY),
                    unmatched_df,
                ]
            )
        )
        weight = math.prod(
            F.greatest(other.name, F.lit(1)) for other in FEEDS if other != feed
        )
        columns = [*[CUSTOMER_KEY] * (feed == CUSTOMERS), *feed.silver_columns]
        values = F.array(
            [
                F.struct(F.lit(_COLUMN_POSITIONS[c]), F.col(c).cast("string"))
                for c in columns
            ]
        )
        in_silver_df = df.where(~F.col(CUSTOMERS.name).eqNullSafe(0))
        return in_silver_df.select(
            F.inline(values).alias("at", "value"), weight.alias("count")
        )

    return (
        union_by_name(map(get_weighted_values, FEEDS))
        .groupBy("at", "value")
        .agg(F.sum("count").alias("count"))
    )


def profile_columns(bronze: FeedDataFrames) -> DataFrame:
    """Return row, null, empty, default and distinct counts and max length per Silver column.

    Values are partially aggregated before the shuffle, so a heavily skewed value costs no more
    than a rare one.
    """
    dtypes = {
        name: dtype
        for feed in FEEDS
        for name, dtype in feed.cleaned(bronze[feed]).dtypes
    }
    counts_df = _value_counts(bronze)
    metadata_df = create_local_df(
        counts_df.sparkSession,
        [
            (i, name, dtypes[name] == "string", SILVER_DEFAULTS.get(name))
            for name, i in _COLUMN_POSITIONS.items()
        ],
        "at int, column_name string, is_text boolean, default_value string",
    )
    # Add a placeholder row with a null count per column, so an empty table still lists its columns.
    values_df = union_by_name([counts_df, metadata_df.select("at")]).join(
        F.broadcast(metadata_df), "at"
    )
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    return values_df.groupBy("column_name").agg(
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(value == F.col("default_value")).alias("default_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(F.col("is_text"), F.length(value))).alias("max_length"),
    )


def _flag_nulls_and_defaults(feed: Feed, df: DataFrame) -> DataFrame:
    """Flag nulls and defaults in the defaulted columns of each record eligible for Silver."""
    columns = [name for name in feed.silver_columns if name in SILVER_DEFAULTS]
    cleaned_df = feed.cleaned(df, columns)
    return (cleaned_df if feed == CUSTOMERS else drop_null_keys(cleaned_df)).select(
        CUSTOMER_KEY,
        F.lit(True).alias(feed.name),
        *[F.col(name).isNull().alias(f"null_{name}") for name in columns],
        *[
            (F.col(name) == SILVER_DEFAULTS[name]).alias(f"default_{name}")
            for name in columns
        ],
    )


def _sum_by_default_cause(column: str) -> Column:
    """Sum a column's Silver rows by cause, from per-key counts of ``_flag_nulls_and_defaults``."""
    feed = SILVER_COLUMNS[column].feed
    record_count = F.col(feed.name)
    null_count = F.col(f"null_{column}")
    default_count = F.col(f"default_{column}")
    first_fanout, second_fanout = (
        F.greatest(other.name, F.lit(1)) for other in FEEDS if other != feed
    )
    counts_by_cause = {
        "no_match": (record_count == 0).cast("bigint"),
        "null_in_feed": null_count,
        "delivered_default": default_count,
        "other_value": record_count - null_count - default_count,
    }
    row_counts = [
        F.sum(count * first_fanout * second_fanout).alias(cause)
        for cause, count in counts_by_cause.items()
    ]
    return F.struct(F.lit(column).alias("column_name"), *row_counts)


def count_default_causes(bronze: FeedDataFrames) -> DataFrame:
    """Count each Silver column's defaults by cause: no join match, source null or source default.

    Avoids building Silver by weighting each record by its key's join fan-out in the other feeds.
    """
    flags_df = union_by_name(
        _flag_nulls_and_defaults(feed, bronze[feed]) for feed in FEEDS
    )
    key_counts_df = flags_df.groupBy(CUSTOMER_KEY).agg(
        *[F.count_if(name).alias(name) for name in flags_df.columns[1:]]
    )
    causes = F.array([_sum_by_default_cause(name) for name in SILVER_DEFAULTS]).alias(
        "causes"
    )
    return (
        key_counts_df.where(F.col(CUSTOMERS.name) > 0)
        .agg(causes)
        .select(F.inline("causes"))
        .fillna(0)
    )


def find_implausible_dates(bronze: FeedDataFrames, run_date: date) -> DataFrame:
    """Count Silver rows with parseable but implausible dates, per customer and problem.

    Births and sign-ups are aggregated by key and day instead of joined. A running total per key
    counts the sign-ups before each birth date. Window partitions are bounded at one row per day.
    """
    births_df = CUSTOMERS.cleaned(bronze[CUSTOMERS], ["fecha_nacimiento"]).toDF(
        CUSTOMER_KEY, "day"
    )
    signups_df = drop_null_keys(
        SIGNUPS.cleaned(bronze[SIGNUPS], ["fecha_registro"])
    ).toDF(CUSTOMER_KEY, "day")
    event_dfs = {
        "births": births_df,
        "signups": signups_df,
        "profiles": PROFILES.keys(bronze[PROFILES]),
    }
    events_df = union_by_name(
        df.withColumn(event, F.lit(True)) for event, df in event_dfs.items()
    )
    daily_counts_df = events_df.groupBy(CUSTOMER_KEY, "day").agg(
        *[F.count(event).alias(event) for event in event_dfs]
    )

    day = F.col("day")
    birth_count = F.col("births")
    signup_count = F.col("signups")
    prior_days_window = (
        Window.partitionBy(CUSTOMER_KEY)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_signups = F.sum(F.when(day.isNotNull(), signup_count)).over(prior_days_window)
    is_future = day > F.lit(run_date)
    is_too_old = day < F.add_months(F.lit(run_date), -12 * MAX_AGE_YEARS)
    signup_fanout = F.greatest(F.sum(signup_count), F.lit(1))
    pair_counts = {
        "birth_in_future": F.sum(F.when(is_future, birth_count)) * signup_fanout,
        "birth_too_old": F.sum(F.when(is_too_old, birth_count)) * signup_fanout,
        "signup_in_future": F.sum(F.when(is_future, signup_count)) * F.sum(birth_count),
        "signup_before_birth": F.sum(birth_count * F.col("signed_before")),
    }
    profile_fanout = F.greatest(F.sum("profiles"), F.lit(1))
    return (
        daily_counts_df.withColumn("signed_before", prior_signups)
        .groupBy(CUSTOMER_KEY)
        .agg(
            *[
                (count * profile_fanout).alias(problem)
                for problem, count in pair_counts.items()
            ]
        )
        .unpivot(CUSTOMER_KEY, list(pair_counts), "problem", "row_count")
        .where(F.col("row_count") > 0)
    )


def with_rut_validation(customers_df: DataFrame) -> DataFrame:
    """Add the validation ``status`` of each RUT (national ID) and, if valid, ``rut_normal``."""
    compact = F.col("compact_rut")
    body = F.col("rut_body")
    parsed_df = customers_df.withColumn("compact_rut", compact_rut(F.col("rut")))
    parsed_df = parsed_df.withColumn("rut_body", rut_body(compact))
    validated_df = evaluate_once(parsed_df, "status", rut_status(compact, body))
    normalized_rut = normalize_rut(compact, F.col("status"))
    return validated_df.withColumn("rut_normal", normalized_rut).drop(compact, body)
