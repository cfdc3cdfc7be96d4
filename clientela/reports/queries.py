"""Entry points that run the reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS, PROFILES, SIGNUPS
from clientela.inputs import (
    RUN_DATE,
    read_delivered_records,
    read_bronze_table,
    read_bronze_tables,
)
from clientela.reports import business, sketches
from clientela.sources.lake import Lake


def purchases_by_comuna_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers and mean purchases by municipality and customer type, with subtotals."""
    bronze = read_bronze_tables(spark, data_dir, (CUSTOMERS, PROFILES))
    return business.purchases_by_comuna_and_type(bronze)


def monthly_signups_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new customers per month and sign-up channel, with each channel's running total."""
    return business.monthly_signups(
        read_bronze_tables(spark, data_dir, (CUSTOMERS, SIGNUPS))
    )


def diet_by_age_band(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report how diets are distributed within each ten-year age band."""
    bronze = read_bronze_tables(spark, data_dir, (CUSTOMERS, PROFILES))
    return business.diets_by_age_band(bronze, run_date)


def top_customers_per_comuna(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten customers with the highest average purchases in each municipality."""
    return business.top_customers(
        read_bronze_tables(spark, data_dir, (CUSTOMERS, PROFILES))
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store a sketch per sign-up channel and month, and estimate distinct customers from them."""
    sketches_df = sketches.build_signup_sketches(
        read_bronze_table(spark, data_dir, SIGNUPS)
    )
    published_df = (
        Lake.at(spark, lake_root)
        .table("reports", "signup_sketches")
        .publish(sketches_df)
    )
    return sketches.estimate_distinct_customers(published_df)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of purchases and dwell time per customer type."""
    return sketches.estimate_measure_quantiles(
        read_bronze_table(spark, data_dir, PROFILES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot customer keys that account for a large share of a feed's rows."""
    return sketches.estimate_frequent_keys(read_bronze_tables(spark, data_dir))


def approx_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of stored and delivered customer keys, to detect a truncated export."""
    bronze = read_bronze_tables(spark, data_dir)
    return sketches.estimate_delivery_overlap(
        bronze, read_delivered_records(spark, data_dir)
    )
