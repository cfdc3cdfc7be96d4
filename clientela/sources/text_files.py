"""Read raw text files into DataFrames with one row per line."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from clientela.operators.ordered import BlockedWindow
from clientela.operators.projection import evaluate_once
from clientela.sources import filesystem
from clientela.sources.scratch import materialize

# Line table schema: one row per line of a feed, with its source file, position and arrival time.
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp, line_text string"
# A file, directory or glob, or a list of them.
Paths = str | list[str]

_NOT_UTF8 = " is not valid UTF-8."


@dataclass(frozen=True)
class LineFormat(ABC):
    """Base class for line-based text formats whose records have the given columns."""

    columns: tuple[str, ...]

    @abstractmethod
    def parse(self, lines_df: DataFrame, further_columns: bool = False) -> DataFrame:
        """Parse a line table into one row per record: line metadata first, then record values.

        With ``further_columns``, any undeclared columns named in the files are appended.
        """

    def parse_files(self, raw_df: DataFrame) -> DataFrame:
        """Parse ``read_lines`` output into records, keeping every column in the files."""
        return self.parse(self.checked(raw_df).select("line_text"))

    def read(self, spark: SparkSession, path: Paths) -> DataFrame:
        """Read and parse the text files at a path or glob."""
        return self.parse_files(read_lines(spark, path))

    def checked(self, raw_df: DataFrame) -> DataFrame:
        """Add this format's validation to ``read_lines`` output so invalid lines fail the scan."""
        return raw_df

    def type_of(self, column: str) -> DataType:
        """Return the data type a column is ingested as."""
        return StringType()


def validate_utf8(raw_df: DataFrame) -> DataFrame:
    """Add a check to ``read_lines`` output that fails the scan on invalid UTF-8."""
    error_expr = F.raise_error(F.concat("file_name", F.lit(_NOT_UTF8)))
    validated_text = F.when(F.is_valid_utf8("line_text"), F.col("line_text")).otherwise(
        error_expr
    )
    return evaluate_once(raw_df, "line_text", validated_text)


@contextmanager
def encoding_errors() -> Iterator[None]:
    """Re-raise a ``validate_utf8`` failure as a ``UnicodeError`` that names the file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"\S+{_NOT_UTF8}", str(error)):
            raise UnicodeError(match[0]) from error
        raise


def list_files(spark: SparkSession, path: Paths) -> DataFrame:
    """List files without opening them: ``path``, plus name and arrival time as in ``read_lines``."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "path",
    )


def read_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read a file, directory or glob in splits, so that no file has to fit in a single task.

    Within a file, (split_start, scan_order) increases with line position. The values depend on
    this scan's input splits and must not be compared across scans.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line_text"),
    )


def read_lines_if_present(spark: SparkSession, pattern: str) -> DataFrame | None:
    """Return ``read_lines`` output, or None if no files match or all of them are empty."""
    if not filesystem.count_matches(spark, pattern):
        return None
    raw_df = read_lines(spark, pattern)
    return None if raw_df.isEmpty() else raw_df


def number_lines(raw_df: DataFrame, last_id: int = 0) -> DataFrame:
    """Convert ``read_lines`` output to a line table with sequential IDs after ``last_id``.

    Only one row per split is sorted. A line's ID and number are its split's offsets plus its
    position in the split. The scan is materialized first so that both steps see the same splits.
    """
    materialized_df = materialize(raw_df)
    split_key = ["file_name", "split_start"]
    split_stats_df = materialized_df.groupBy(*split_key).agg(
        F.count("*").alias("lines"),
        F.min("scan_order").alias("first_order"),
        F.min("received_at").alias("arrival"),
    )
    arrival_window = BlockedWindow(group=(), order=split_key, block=F.col("arrival"))
    file_offset = F.min("in_feed").over(Window.partitionBy("file_name"))
    offsets_df = arrival_window.with_total_before(
        split_stats_df, F.col("lines"), "in_feed"
    ).select(
        *split_key,
        "first_order",
        "in_feed",
        (F.col("in_feed") - file_offset).alias("in_file"),
    )
    position_in_split = F.col("scan_order") - F.col("first_order") + 1
    return materialized_df.join(materialize(offsets_df), split_key).select(
        (F.col("in_feed") + position_in_split + last_id).alias("line_id"),
        "file_name",
        (F.col("in_file") + position_in_split).alias("line_no"),
        "received_at",
        "line_text",
    )
