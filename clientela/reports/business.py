"""Business reports that count each customer once, regardless of their number of Silver rows.

Results match the Silver table without building it. Each feed is deduplicated or aggregated by key
before any join, so duplicate records cause no fan-out and the first partial aggregation removes
the skew from hot keys.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    CUSTOMER_KEY,
    MAX_AGE_YEARS,
    PROFILES,
    SIGNUPS,
    Feed,
    FeedDataFrames,
    filled,
    drop_null_keys,
)
from clientela.functions.dates import age_in_years
from clientela.functions.parsing import as_positive_amount
from clientela.functions.text import lower_cased
from clientela.operators.frames import create_local_df, union_by_name
from clientela.operators.ordered import top_n_per_group


def _silver_values(bronze: FeedDataFrames, feed: Feed, *columns: str) -> DataFrame:
    return filled(drop_null_keys(feed.cleaned(bronze[feed], columns)))


def _purchases(bronze: FeedDataFrames) -> DataFrame:
    return drop_null_keys(PROFILES.keyed(bronze[PROFILES])).select(
        CUSTOMER_KEY,
        lower_cased(F.col("tipo_cliente")).alias("customer_type"),
        as_positive_amount(F.col("promedio_compras")).alias("amount"),
    )


def _is_first_per_customer(order_by: str) -> Column:
    return F.row_number().over(Window.partitionBy(CUSTOMER_KEY).orderBy(order_by)) == 1


def _aggregate_purchases(bronze: FeedDataFrames) -> DataFrame:
    """Aggregate amounts by municipality and type, with a customer count for each rollup level.

    A customer counts towards a subtotal only under their first type, and towards the grand total
    only under their first type and municipality. This makes the distinct counts additive.
    """
    comunas_df = (
        _silver_values(bronze, CUSTOMERS, "comuna")
        .distinct()
        .withColumn("is_first_home", _is_first_per_customer("comuna"))
    )
    purchases_by_type_df = (
        _purchases(bronze)
        .distinct()
        .groupBy(CUSTOMER_KEY, "customer_type")
        .agg(F.sum("amount").alias("total"), F.count("amount").alias("amounts"))
        .withColumn("is_first_type", _is_first_per_customer("customer_type"))
    )
    is_first_type = F.coalesce("is_first_type", F.lit(True))
    return (
        comunas_df.join(purchases_by_type_df, CUSTOMER_KEY, "left")
        .groupBy("comuna", "customer_type")
        .agg(
            F.sum("total").alias("total"),
            F.sum("amounts").alias("amounts"),
            F.count("*").alias("type_customers"),
            F.count_if(is_first_type).alias("comuna_customers"),
            F.count_if(is_first_type & F.col("is_first_home")).alias("all_customers"),
        )
    )


def purchases_by_comuna_and_type(bronze: FeedDataFrames) -> DataFrame:
    """Roll up customer counts and mean purchases by municipality and customer type."""
    levels = ("type", "comuna", "all")
    level_index = F.bit_count(F.grouping_id())
    customer_count = F.array([F.sum(f"{level}_customers") for level in levels])[
        level_index
    ]
    aggregated_df = _aggregate_purchases(bronze)
    # A zero-count placeholder ensures that empty input still produces a grand total row.
    placeholder_df = create_local_df(
        aggregated_df.sparkSession, [(0,)], "all_customers bigint"
    )
    return (
        union_by_name([aggregated_df, placeholder_df])
        .rollup("comuna", "customer_type")
        .agg(
            F.lit(list(levels))[level_index].alias("grouping_level"),
            customer_count.alias("customers"),
            F.try_divide(F.sum("total").cast("double"), F.sum("amounts")).alias(
                "mean_purchases"
            ),
        )
        .where(F.col("customers").isNotNull())
        .select(
            "grouping_level", "comuna", "customer_type", "customers", "mean_purchases"
        )
    )


def monthly_signups(bronze: FeedDataFrames) -> DataFrame:
    """Count new customers by channel and month of their first sign-up, with running totals."""
    signups_df = _silver_values(bronze, SIGNUPS, "fecha_registro", "canal_registro")
    order_by = [F.asc_nulls_last("fecha_registro"), "canal_registro"]
    first_signups_df = top_n_per_group(signups_df, [CUSTOMER_KEY], order_by).dropna()
    cumulative_window = Window.partitionBy("canal_registro").orderBy("signup_month")
    return (
        first_signups_df.join(
            CUSTOMERS.keys(bronze[CUSTOMERS]).distinct(), CUSTOMER_KEY, "left_semi"
        )
        .groupBy(
            "canal_registro", F.trunc("fecha_registro", "month").alias("signup_month")
        )
        .agg(F.count("*").alias("new_customers"))
        .withColumn("total_customers", F.sum("new_customers").over(cumulative_window))
    )


def diets_by_age_band(bronze: FeedDataFrames, run_date: date) -> DataFrame:
    """Count customers by ten-year age band and diet, with each diet's share of its band."""
    age = age_in_years(F.col("fecha_nacimiento"), run_date)
    age_band = F.when(age.between(0, MAX_AGE_YEARS - 1), age - age % 10).alias(
        "age_band"
    )
    age_bands_df = (
        _silver_values(bronze, CUSTOMERS, "fecha_nacimiento")
        .select(CUSTOMER_KEY, age_band)
        .distinct()
    )
    diets_df = _silver_values(bronze, PROFILES, "tipo_alimentacion").distinct()
    counts_df = (
        filled(age_bands_df.join(diets_df, CUSTOMER_KEY, "left"))
        .groupBy("age_band", "tipo_alimentacion")
        .agg(F.count("*").alias("customers"))
    )
    # Safe to broadcast: one row per age band, so at most 13 rows.
    totals_df = counts_df.groupBy(F.col("age_band").alias("band")).agg(
        F.sum("customers").alias("total")
    )
    return counts_df.join(
        F.broadcast(totals_df), F.col("age_band").eqNullSafe(F.col("band"))
    ).select(*counts_df.columns, (F.col("customers") / F.col("total")).alias("share"))


def top_customers(bronze: FeedDataFrames, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by average purchases in each municipality.

    Spark applies the rank limit before the shuffle, so each task shuffles only its top-ranked
    rows, even for a large municipality.
    """
    with_comuna_df = bronze[CUSTOMERS].where(F.col("comuna").isNotNull())
    comunas_df = drop_null_keys(
        CUSTOMERS.cleaned(with_comuna_df, ["comuna"])
    ).distinct()
    max_amounts_df = (
        _purchases(bronze)
        .groupBy(CUSTOMER_KEY)
        .agg(F.max("amount").alias("amount"))
        .dropna()
    )
    rank_window = Window.partitionBy("comuna").orderBy(F.desc("amount"), CUSTOMER_KEY)
    return (
        comunas_df.join(max_amounts_df, CUSTOMER_KEY)
        .select(
            "comuna",
            F.row_number().over(rank_window).alias("rank_no"),
            CUSTOMER_KEY,
            "amount",
        )
        .where(F.col("rank_no") <= top_n)
    )
