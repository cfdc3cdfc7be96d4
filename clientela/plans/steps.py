"""Individual refresh steps, each run in isolation on the tables in a data directory.

Use these to debug a customer that is missing or incorrect in Silver. Each shows the effect of one
step on every line or record, usually with the input alongside the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.feeds import (
    CUSTOMERS,
    FEEDS,
    CUSTOMER_KEY,
    MEASURE_COLUMNS,
    PROFILES,
    SIGNUPS,
    SILVER_COLUMNS,
    Feed,
    filled,
)
from clientela.functions.parsing import as_date
from clientela.functions.text import lower_cased, title_cased, trimmed
from clientela.inputs import read_line_table, read_bronze_table, read_bronze_tables
from clientela.operators.frames import union_by_name
from clientela.operators.joins import left_join
from clientela.operators.projection import Rule, project
from clientela.sources import sql_dump
from clientela.sources.lake import Lake


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, CUSTOMERS).select("line_id", "line_text")


def insert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that start with INSERT INTO."""
    return _read_dump_lines(spark, data_dir).where(
        sql_dump.is_insert(F.col("line_text"))
    )


def lines_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that contain a complete VALUES clause."""
    return _read_dump_lines(spark, data_dir).where(
        sql_dump.has_values(F.col("line_text"))
    )


def values_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text inside each VALUES clause."""
    payload = sql_dump.values_payload(F.col("line_text"))
    return lines_with_values(spark, data_dir).select(
        "line_id", payload.alias("payload")
    )


def raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each VALUES clause on commas and return one row per field."""
    fields = F.posexplode(sql_dump.split_fields(F.col("payload")))
    return values_payloads(spark, data_dir).select(
        "line_id", fields.alias("place", "field")
    )


def unquoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field before and after stripping whitespace and quotes."""
    return raw_fields(spark, data_dir).withColumn(
        "value", sql_dump.unquote(F.col("field"))
    )


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the INSERT lines that have exactly one field per customer column."""
    is_complete = sql_dump.has_arity(F.col("fields"), len(CUSTOMERS.format.columns))
    return (
        sql_dump.with_fields(_read_dump_lines(spark, data_dir))
        .where(is_complete)
        .drop("fields")
    )


def named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each complete line into named columns, converting empty fields to null."""
    return CUSTOMERS.format.parse(_read_dump_lines(spark, data_dir))


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Bronze customer table."""
    return read_bronze_table(spark, data_dir, CUSTOMERS)


def copy_signups(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite a lake's Bronze sign-up table with the one in ``data_dir``, and read it back."""
    table = Lake.at(spark, lake_root).table("bronze", SIGNUPS.name)
    return table.publish(read_bronze_table(spark, data_dir, SIGNUPS))


def codes_and_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw customer code and its integer join key."""
    return union_by_name(
        records.select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.code_column).cast("string").alias("code"),
            feed.key(records),
        )
        for feed, records in read_bronze_tables(spark, data_dir).items()
    )


def _join_feeds(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...]
) -> DataFrame:
    customers, *right_dfs = (
        records.select(feed.key(records), *feed.silver_columns)
        for feed, records in read_bronze_tables(spark, data_dir, feeds).items()
    )
    return left_join(customers, right_dfs, CUSTOMER_KEY)


def customers_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customer records to their profiles, without cleaning."""
    return _join_feeds(spark, data_dir, (CUSTOMERS, PROFILES))


def customers_with_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customer records to their profiles and sign-ups, without cleaning."""
    return _join_feeds(spark, data_dir, FEEDS)


def customers_in_silver_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncleaned customer records with Silver's column names and order."""
    column_mapping = {CUSTOMER_KEY: CUSTOMERS.code_column} | {
        name: name for name in CUSTOMERS.silver_columns
    }
    return project(stored_customers(spark, data_dir), column_mapping)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with each column's cleaning rule applied."""
    return CUSTOMERS.cleaned(stored_customers(spark, data_dir))


def _compare_raw_and_cleaned(
    rule: Rule, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the raw and cleaned values of every Silver column that uses ``rule``."""
    feed_by_column = {
        name: column.feed
        for name, column in SILVER_COLUMNS.items()
        if column.clean is rule
    }
    bronze = read_bronze_tables(spark, data_dir, tuple(set(feed_by_column.values())))
    return union_by_name(
        bronze[feed].select(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            rule(F.col(name)).alias("clean_value"),
        )
        for name, feed in feed_by_column.items()
    )


def trimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national ids before and after trimming."""
    return _compare_raw_and_cleaned(trimmed, spark, data_dir)


def title_cased_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and municipalities before and after title-casing."""
    return _compare_raw_and_cleaned(title_cased, spark, data_dir)


def lower_cased_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return religions, diets and channels before and after lower-casing."""
    return _compare_raw_and_cleaned(lower_cased, spark, data_dir)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth and sign-up dates before and after parsing."""
    return _compare_raw_and_cleaned(as_date, spark, data_dir)


def filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined, uncleaned religions, diets and channels, filling nulls with 'sin_dato'."""
    joined = customers_with_all_feeds(spark, data_dir)
    return filled(
        joined.select(CUSTOMER_KEY, "religion", "tipo_alimentacion", "canal_registro")
    )


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined measures as strings, filling nulls with '0'."""
    return filled(
        customers_with_profiles(spark, data_dir).select(CUSTOMER_KEY, *MEASURE_COLUMNS)
    )
