"""Helpers for reading line streams and starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clientela.feeds import Feed, FeedDataFrames
from clientela.operators.frames import union_by_name
from clientela.plans.compaction import compact
from clientela.plans.partitions import rebalance
from clientela.sources.lake import Lake, Table
from clientela.sources.scratch import scratch_scope
from clientela.sources.text_files import LINE_SCHEMA

COMPACT_EVERY = 32


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under a line table's folder as a stream.

    A profile file is parsed using its header, so it must arrive within one batch. Limit the batch
    size for that feed only if no source file spans multiple Parquet files.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def union_streams(lines: FeedDataFrames) -> DataFrame:
    """Union the line streams, tagged by feed, so they share one query and one checkpoint."""
    return union_by_name(
        stream_df.withColumn("feed", F.lit(feed.name))
        for feed, stream_df in lines.items()
    )


def filter_feed_lines(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's lines from a batch of the unioned streams."""
    return batch_df.where(F.col("feed") == feed.name).drop("feed")


def build_foreach_batch_writer(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each batch and its id to a handler, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch has its own session. Compressing cached lines takes longer than scanning them.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        batch_df.persist()
        try:
            with scratch_scope():
                batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def stage_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write a batch to the table's staging area, so ``append_batch`` only has to move the files."""
    table.stage_once(rebalance(df, *table.partition_by), batch_id)


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table exactly once, and periodically compact small files.

    A partition is rewritten only when it has far more files than its size requires. Compaction
    becomes less frequent as the partition grows, which keeps the cost per batch bounded.
    """
    table.append_once(rebalance(df, *table.partition_by), batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact(table, spare_files=COMPACT_EVERY)


def start(
    writer: DataStreamWriter, lake: Lake, job: str, every: str | None
) -> StreamingQuery:
    """Start a streaming job with its checkpoint in the lake.

    ``every`` is the trigger interval, such as '5 minutes'. Without one, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=lake.path("checkpoints", job)
    )
