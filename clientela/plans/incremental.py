"""Idempotent, incremental ingestion of new files.

A run stages its rows, then commits by recording its files in a ledger. If it fails before the
commit, the next run reuses its run number and overwrites the partial output. If it fails after,
the next run finishes publishing the staged rows. Each file is therefore ingested exactly once.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.feeds import FEEDS, Feed, FeedDataFrames
from clientela.operators.frames import create_local_df, union_by_name
from clientela.operators.joins import lookup_join
from clientela.operators.parallel import run_in_parallel
from clientela.sources import filesystem
from clientela.sources.lake import Lake, Table
from clientela.sources.scratch import materialize, scratch_scope
from clientela.sources.text_files import (
    encoding_errors,
    list_files,
    number_lines,
    read_lines,
)

LEDGER_TABLE = "landed_files"
LEDGER_SCHEMA = (
    "feed string, file_name string, run_no int, line_count bigint, records bigint"
)
# Maximum number of raw files per archive run. Runs repeat until all files are archived.
FILES_PER_RUN = 50_000
_RUN = "run_no"
# One row per archived file, with the highest line id of the run that archived it.
_ARCHIVED_SCHEMA = "file_name string, last_line_id bigint"


def _committed_runs(table: Table) -> range:
    return range(
        1,
        filesystem.count_matches(table.spark, f"{table.path}/{_RUN}=*/_committed") + 1,
    )


def _commit(table: Table, run_no: int, df: DataFrame) -> None:
    partition = table.partition(run_no)
    partition.overwrite(df)
    filesystem.write_text(table.spark, f"{partition.path}/_committed", "")


def read_ledger(lake: Lake) -> DataFrame:
    """Return one row per ingested file, with its run number, line count and record count."""
    ledger = lake.table("bronze", LEDGER_TABLE, _RUN)
    return ledger.read_partitions(
        StructType.fromDDL(LEDGER_SCHEMA), _committed_runs(ledger)
    )


def _find_new_files(lines: FeedDataFrames, ledger: DataFrame) -> DataFrame:
    """Return the line count and first line id of files not in the ledger. Reads no line text."""
    all_lines = union_by_name(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in lines.items()
    )
    files = all_lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_id")
    )
    return files.join(ledger, ["feed", "file_name"], "left_anti")


def _filter_lines_from_id(lines: DataFrame, first_id: int | None) -> DataFrame:
    """Return the lines from ``first_id`` onwards, or no lines if it is None.

    Predicate pushdown lets the scan skip the row groups of earlier files.
    """
    return (
        lines.limit(0)
        if first_id is None
        else lines.where(F.col("line_id") >= first_id)
    )


def _publish_run(lake: Lake, run_no: int) -> None:
    for feed in FEEDS:
        lake.table("bronze", feed.name).admit(run_no)


def ingest_new_files(lake: Lake, lines: FeedDataFrames) -> int | None:
    """Append records to Bronze from files that are not yet in the ledger.

    ``lines`` holds a line table of complete files for every feed. Files are identified by feed and
    name, so identical content under a new name is ingested again. Returns the run number recorded
    in the ledger, or None if there are no new files.
    """
    ledger = lake.table("bronze", LEDGER_TABLE, _RUN)
    run_no = len(_committed_runs(ledger)) + 1

    def stage_feed(feed: Feed) -> DataFrame:
        recent_lines = _filter_lines_from_id(lines[feed], first_ids.get(feed.name))
        new_lines = lookup_join(
            recent_lines,
            new_files.where(F.col("feed") == feed.name),
            "file_name",
            "left_semi",
        )
        records = feed.format.parse(new_lines, further_columns=True).drop("line_no")
        records = records.withColumn(_RUN, F.lit(run_no))
        staged = lake.table("bronze", feed.name).stage_append(records, run_no)
        return staged.select(F.lit(feed.name).alias("feed"), "file_name")

    _publish_run(lake, run_no - 1)
    with scratch_scope():
        new_files = materialize(_find_new_files(lines, read_ledger(lake)))
        first_ids = dict(
            new_files.groupBy("feed").agg(F.min("first_id")).take(len(FEEDS))
        )
        if not first_ids:
            return None
        staged_records = union_by_name(run_in_parallel(lake.spark, stage_feed, FEEDS))
        counts = staged_records.groupBy("feed", "file_name").agg(
            F.count("*").alias("records")
        )
        entries = (
            new_files.join(counts, ["feed", "file_name"], "left")
            .drop("first_id")
            .fillna(0)
        )
        _commit(ledger, run_no, entries)
    _publish_run(lake, run_no)
    return run_no


def _read_archived_files(ledger: Table, runs: range) -> DataFrame:
    return ledger.read_partitions(StructType.fromDDL(_ARCHIVED_SCHEMA), runs)


def _find_unarchived_files(ledger: Table, pattern: str) -> Iterator[Row]:
    """Yield raw files missing from the archive ledger, without reading their contents."""
    if filesystem.count_matches(ledger.spark, pattern):
        archived_files = _read_archived_files(ledger, _committed_runs(ledger))
        new_files = list_files(ledger.spark, pattern).join(
            archived_files, "file_name", "left_anti"
        )
        yield from new_files.orderBy("received_at", "file_name").toLocalIterator()


def archive_new_files(
    lake: Lake, raw_dir: str, files_per_run: int = FILES_PER_RUN
) -> None:
    """Append unarchived raw files to the lake's line tables.

    The line tables feed the audits, incremental ingestion and streams. A file is identified by its
    full path, and its modification time is used as its arrival time. A ledger tracks archived
    files, so neither the files nor their archived lines are read again.
    """

    def archive_feed(feed: Feed) -> None:
        table = lake.table("raw", feed.lines_table, _RUN)
        ledger = lake.table("raw", f"{feed.lines_table}_ledger", _RUN)
        filesystem.make_folder(lake.spark, table.path)
        pending_files = _find_unarchived_files(ledger, feed.files(raw_dir))
        while files := list(islice(pending_files, files_per_run)):
            runs = _committed_runs(ledger)
            last_id = (
                _read_archived_files(ledger, runs[-1:])
                .agg(F.max("last_line_id"))
                .first()[0]
                or 0
            )
            raw_lines = read_lines(
                lake.spark, [filesystem.escape_glob(file.path) for file in files]
            )
            partition = table.partition(len(runs) + 1)
            partition.overwrite(number_lines(feed.format.checked(raw_lines), last_id))
            last_id += partition.read().count()
            entries = [(file.file_name, last_id) for file in files]
            _commit(
                ledger,
                len(runs) + 1,
                create_local_df(lake.spark, entries, _ARCHIVED_SCHEMA),
            )

    with scratch_scope(), encoding_errors():
        run_in_parallel(lake.spark, archive_feed, FEEDS)
