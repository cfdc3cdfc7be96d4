"""Small-file compaction that preserves a table's data and partition layout."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import FEEDS, Feed
from clientela.operators.frames import create_local_df
from clientela.operators.parallel import run_in_parallel
from clientela.plans.partitions import partition_filter
from clientela.sources.lake import Lake, Partition, Table

TARGET_BYTES = 128 << 20
REPORT_SCHEMA = (
    "feed string, row_count bigint, files_before bigint, files_after bigint, "
    "bytes_after bigint, largest_file_bytes bigint"
)
# Compression ratios change when files are merged, so reaching the target may take several passes.
_MAX_PASSES = 4

log = logging.getLogger(__name__)


class PartitionFileStats(NamedTuple):
    """A partition's data file count, total size and largest file size, with sizes in bytes."""

    files: int
    size: int
    largest: int

    def is_tidy(self, target_bytes: int, spare_files: int) -> bool:
        """Return whether the partition can skip compaction.

        Files must average at least half the target size, allowing for ``spare_files`` extra files,
        and no file may exceed twice the target.
        """
        max_files = 2 * self.size // target_bytes
        return (
            self.files <= max_files + spare_files and self.largest <= 2 * target_bytes
        )


def get_partition_file_stats(table: Table) -> dict[Partition, PartitionFileStats]:
    """Aggregate file statistics per partition in Spark, using only the file listing."""
    files = table.spark.read.load(table.path, "binaryFile", pathGlobFilter="*.parquet")
    stats = files.groupBy(*table.partition_by).agg(
        F.count("*"), F.sum("length"), F.max("length")
    )
    return {
        row[:-3]: PartitionFileStats(*row[-3:]) for row in stats.collect() if row[-3]
    }


def _repartition_to_target_files(
    df: DataFrame, table: Table, file_counts: dict[Partition, int]
) -> DataFrame:
    """Distribute each table partition's stored rows evenly, with one task per target file."""
    assignments, task_offset = [], 0
    for partition, num_files in file_counts.items():
        assignments.append((list(partition), task_offset, num_files))
        task_offset += num_files
    assignments_df = create_local_df(
        table.spark, assignments, "_values array<bigint>, _first int, _files int"
    )
    partition_values = F.array(*table.partition_by).cast("array<bigint>")
    task_id = F.col("_first") + F.pmod(
        F.hash(F.monotonically_increasing_id()), "_files"
    )
    return (
        df.withColumn("_values", partition_values)
        .join(F.broadcast(assignments_df), "_values")
        .withColumn("_task", task_id)
        .repartitionById(task_offset, "_task")
        .drop("_values", "_first", "_files", "_task")
    )


def compact(
    table: Table, target_bytes: int = TARGET_BYTES, spare_files: int = 1
) -> None:
    """Rewrite partitions with too many or oversized files. No data is lost if interrupted."""
    table.recover()
    for attempt in range(_MAX_PASSES + 1 if table.exists() else 0):
        file_counts = {
            partition: math.ceil(stats.size / target_bytes)
            for partition, stats in get_partition_file_stats(table).items()
            if not stats.is_tidy(target_bytes, spare_files)
        }
        if not file_counts:
            return
        if attempt == _MAX_PASSES:
            log.warning(
                "The rows of %s do not fit files of %d bytes.", table.path, target_bytes
            )
            return
        df = table.read(merge_schemas=True).where(partition_filter(table, file_counts))
        table.update(
            lambda: df,
            file_counts,
            lambda staged: _repartition_to_target_files(staged, table, file_counts),
        )


def compact_bronze(lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the Bronze tables and return row and file statistics for each non-empty table."""

    def compact_feed(feed: Feed) -> tuple | None:
        table = lake.table("bronze", feed.name).as_stored()
        table.recover()
        if not table.exists():
            return None
        files_before = sum(
            stats.files for stats in get_partition_file_stats(table).values()
        )
        compact(table, target_bytes)
        file_counts, sizes, max_sizes = zip(*get_partition_file_stats(table).values())
        return (
            feed.name,
            table.read().count(),
            files_before,
            sum(file_counts),
            sum(sizes),
            max(max_sizes),
        )

    reports = filter(None, run_in_parallel(lake.spark, compact_feed, FEEDS))
    return create_local_df(lake.spark, reports, REPORT_SCHEMA).where(
        F.col("row_count") > 0
    )
