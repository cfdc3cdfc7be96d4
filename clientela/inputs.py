"""Table readers for the queries that take ``(spark, data_dir)``.

A data directory is either a lake or a flat directory with one ``<table>.parquet`` per table. It
contains the Bronze tables, the raw line tables of a delivery, or both.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import FEEDS, Feed, FeedDataFrames
from clientela.operators.parallel import run_in_parallel
from clientela.sources import filesystem
from clientela.sources.lake import Lake, Table, TableError
from clientela.sources.text_files import LINE_SCHEMA

# Default reference date for age calculations and future-date checks.
RUN_DATE = date(2026, 1, 1)


def resolve_table_path(
    spark: SparkSession, data_dir: str, layer: str, name: str
) -> str:
    """Return a table's path in a data directory. Raises ``TableError`` if it does not exist."""
    flat_path = f"{data_dir.rstrip('/')}/{name}.parquet"
    for path in (flat_path, Lake(spark, data_dir).path(layer, name)):
        if filesystem.exists(spark, path):
            return path
    raise TableError(f"There is no table {name} in {data_dir}.")


def read_bronze_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's Bronze table."""
    return Table(spark, resolve_table_path(spark, data_dir, "bronze", feed.name)).read()


def read_bronze_tables(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedDataFrames:
    """Read the Bronze tables of the given feeds in parallel."""
    return dict(
        zip(
            feeds,
            run_in_parallel(
                spark, lambda feed: read_bronze_table(spark, data_dir, feed), feeds
            ),
        )
    )


def read_line_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw line table."""
    path = resolve_table_path(spark, data_dir, "raw", feed.lines_table)
    return spark.read.schema(LINE_SCHEMA).parquet(path, recursiveFileLookup=True)


def read_line_tables(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedDataFrames:
    """Read the raw line tables of the given feeds."""
    return {feed: read_line_table(spark, data_dir, feed) for feed in feeds}


def read_delivered_records(spark: SparkSession, data_dir: str) -> FeedDataFrames:
    """Parse each feed's raw lines into records with their line ID, source file and arrival time."""
    return {
        feed: feed.format.parse(read_line_table(spark, data_dir, feed))
        for feed in FEEDS
    }
