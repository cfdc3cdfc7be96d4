"""Typed, deduplicated and masked variants of the Silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    FEEDS,
    CUSTOMER_KEY,
    MEASURE_COLUMNS,
    NO_DATA,
    PROFILES,
    SIGNUPS,
    FeedDataFrames,
    drop_null_keys,
)
from clientela.functions.parsing import AMOUNT_TYPE, as_amount
from clientela.functions.text import is_placeholder, trimmed
from clientela.operators.ordered import top_n_per_group, last_per_group
from clientela.operators.projection import apply_rules
from clientela.plans.silver import as_silver, consolidate


def _text_or_default(text: Column) -> Column:
    return F.when(is_placeholder(trimmed(text)), NO_DATA).otherwise(trimmed(text))


def _amount_or_zero(text: Column) -> Column:
    return F.coalesce(as_amount(text), F.lit(0).cast(AMOUNT_TYPE))


def cast_and_fill_defaults(silver: DataFrame) -> DataFrame:
    """Cast Silver measures to decimal (zero if unparseable) and fill missing text with 'sin_dato'."""
    rules = {
        name: _amount_or_zero if name in MEASURE_COLUMNS else _text_or_default
        for name, data_type in silver.dtypes
        if data_type == "string"
    }
    return apply_rules(silver, rules)


def build_deduplicated_silver(records: FeedDataFrames) -> DataFrame:
    """Build Silver with one row per customer: latest details, latest profile and earliest sign-up.

    Each feed is deduplicated by key before the joins, so hot keys cannot skew them.
    """
    customers, profiles, signups = (
        drop_null_keys(feed.cleaned(records[feed], keep=ARRIVAL_ORDER_COLUMNS))
        for feed in FEEDS
    )
    signup_order = (F.col("fecha_registro").isNull(), "fecha_registro", "line_id")
    return as_silver(
        last_per_group(customers, [CUSTOMER_KEY], ARRIVAL_ORDER_COLUMNS)
        .join(
            last_per_group(profiles, [CUSTOMER_KEY], ARRIVAL_ORDER_COLUMNS),
            CUSTOMER_KEY,
            "left",
        )
        .join(
            top_n_per_group(signups, [CUSTOMER_KEY], signup_order), CUSTOMER_KEY, "left"
        )
    )


def build_masked_silver(bronze: FeedDataFrames, secret: str) -> DataFrame:
    """Build a pseudonymised Silver table without names, national id, religion or full birth date.

    Customer codes are easy to enumerate, so anyone with the secret can reverse the tokens. The
    secret is part of the query plan, which appears in Spark's logs.
    """
    if not secret:
        raise ValueError("A masked export needs a secret.")
    token = F.sha2(
        F.concat(F.lit(f"{secret}:"), F.col(CUSTOMER_KEY).cast("string")), 256
    )
    birth_year = F.year("fecha_nacimiento").alias("birth_year")
    non_pii_columns = [*PROFILES.silver_columns, *SIGNUPS.silver_columns]
    silver = consolidate(bronze, ["comuna", "fecha_nacimiento", *non_pii_columns])
    return silver.select(
        token.alias("customer_token"), "comuna", birth_year, *non_pii_columns
    )
