"""Entry points for the table-building jobs, which read their inputs from a data directory.

Output is written under ``lake_root``, or under a new scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS
from clientela.inputs import read_delivered_records, read_line_table, read_bronze_tables
from clientela.operators.projection import preview
from clientela.plans import variants
from clientela.plans.history import build_customer_history
from clientela.plans.restore import restore_tables
from clientela.plans.silver import (
    consolidate,
    publish_silver,
    publish_silver_strictly,
    sample_silver_rows,
)
from clientela.sources.lake import Lake
from clientela.sources.sql_statements import recover_records, split_statements


def silver_consolidate(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join and clean the three Bronze tables into the Silver customer table."""
    return publish_silver(
        Lake.at(spark, lake_root), read_bronze_tables(spark, data_dir)
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show five Silver rows and the schema, without building the table."""
    return preview(sample_silver_rows(read_bronze_tables(spark, data_dir)))


def silver_strict_check(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return all unparseable codes and dates, and publish Silver only if there are none."""
    _, violations = publish_silver_strictly(
        Lake.at(spark, lake_root), read_bronze_tables(spark, data_dir)
    )
    return violations


def silver_typed_and_filled(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write Silver with numeric measures and defaults for missing values in all text columns."""
    df = variants.cast_and_fill_defaults(
        consolidate(read_bronze_tables(spark, data_dir))
    )
    return Lake.at(spark, lake_root).table("silver", "clientes_tipado").publish(df)


def silver_one_row_per_customer(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write Silver from the delivery, deduplicated so that the customer code is a primary key."""
    df = variants.build_deduplicated_silver(read_delivered_records(spark, data_dir))
    return Lake.at(spark, lake_root).table("silver", "clientes_unicos").publish(df)


def silver_masked_export(
    spark: SparkSession, data_dir: str, secret: str, lake_root: str | None = None
) -> DataFrame:
    """Write a pseudonymized Silver export for analysts, with personal details removed."""
    df = variants.build_masked_silver(read_bronze_tables(spark, data_dir), secret)
    return Lake.at(spark, lake_root).table("export", "clientes_enmascarado").publish(df)


def masked_export_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the masked export with a public demo secret, writing to scratch space only."""
    return silver_masked_export(spark, data_dir, "demo-secret")


def customer_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity period for each version."""
    df = build_customer_history(
        CUSTOMERS.format.parse(read_line_table(spark, data_dir, CUSTOMERS))
    )
    return Lake.at(spark, lake_root).table("silver", "clientes_historial").publish(df)


def dump_split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump files into SQL statements."""
    return split_statements(read_line_table(spark, data_dir, CUSTOMERS))


def dump_recover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump as SQL to recover customer records that line-by-line ingestion drops."""
    lines = read_line_table(spark, data_dir, CUSTOMERS)
    return recover_records(lines, "clientes", CUSTOMERS.format.columns)


def dump_restore_all_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Restore every table in the dump using the schema from its DDL, and return a summary."""
    return restore_tables(
        Lake.at(spark, lake_root), read_line_table(spark, data_dir, CUSTOMERS)
    )
