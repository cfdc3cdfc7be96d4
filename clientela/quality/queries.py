"""Entry points that run the audits on the tables in a data directory.

Audits that persist output write to ``lake_root``, or to a new scratch directory if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS, PROFILES, SIGNUPS
from clientela.inputs import (
    RUN_DATE,
    read_delivered_records,
    read_line_table,
    read_line_tables,
    read_bronze_table,
    read_bronze_tables,
)
from clientela.quality import changes, keys, outliers, raw_lines, repairs, values
from clientela.sources.lake import Lake


def dump_rejected_lines(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine every dump line skipped during ingestion, with its rejection reason."""
    rejected_df = raw_lines.find_rejected_dump_lines(
        read_line_table(spark, data_dir, CUSTOMERS)
    )
    return (
        Lake.at(spark, lake_root)
        .table("quarantine", "rejected_dump_lines")
        .publish(rejected_df)
    )


def delimited_malformed_lines(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine profile and sign-up lines with the wrong field count or no valid customer code."""
    malformed_df = raw_lines.find_malformed_lines(
        read_line_tables(spark, data_dir, (PROFILES, SIGNUPS))
    )
    return (
        Lake.at(spark, lake_root)
        .table("quarantine", "malformed_lines")
        .publish(malformed_df)
    )


def info_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each profile file's header for the columns that Silver requires."""
    return raw_lines.header_report(read_line_table(spark, data_dir, PROFILES))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a different name."""
    return raw_lines.find_resent_files(read_line_tables(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw lines to Silver for each dump file."""
    return raw_lines.reconcile_layers(read_line_tables(spark, data_dir))


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the customer code is a valid primary key in each Bronze table."""
    return keys.audit_keys(read_bronze_tables(spark, data_dir))


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers whose duplicate records cause join fan-out."""
    return keys.find_fanout_keys(read_bronze_tables(spark, data_dir))


def orphan_feed_keys(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine the profiles and sign-ups that have no matching customer."""
    return keys.quarantine_orphans(
        Lake.at(spark, lake_root), read_bronze_tables(spark, data_dir)
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers present in each combination of feeds."""
    return keys.compute_feed_coverage(read_bronze_tables(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in which a customer's duplicate records have conflicting values."""
    return keys.find_conflicts(
        read_bronze_tables(spark, data_dir, (CUSTOMERS, PROFILES))
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Silver column for completeness, defaults, cardinality and length."""
    return values.profile_columns(read_bronze_tables(spark, data_dir))


def default_fill_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver's default values by cause: no matching record, a null or a default in the feed."""
    return values.count_default_causes(read_bronze_tables(spark, data_dir))


def rut_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each customer's national id (RUT) and validate its check digit."""
    validated_df = values.with_rut_validation(
        read_bronze_table(spark, data_dir, CUSTOMERS)
    )
    return validated_df.select("codigo", "rut", "rut_normal", "status")


def value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable codes, dates and amounts with their proposed repairs."""
    return repairs.propose_repairs(read_bronze_tables(spark, data_dir))


def implausible_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag the customers whose dates parse but fail plausibility checks."""
    return values.find_implausible_dates(read_bronze_tables(spark, data_dir), run_date)


def purchase_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag average purchases that are outliers for their customer type."""
    return outliers.find_purchase_outliers(read_bronze_table(spark, data_dir, PROFILES))


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which customers a full refresh would add, remove or change."""
    existing = read_bronze_tables(spark, data_dir)
    return changes.snapshot_diff(existing, read_delivered_records(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical distribution drift between a delivery and the existing tables."""
    existing = read_bronze_tables(spark, data_dir)
    return changes.category_drift(existing, read_delivered_records(spark, data_dir))
