"""Bronze ingestion: load each raw feed into its own table without cleaning."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clientela.feeds import FEEDS, Feed, FeedDataFrames
from clientela.operators.parallel import run_in_parallel
from clientela.plans.partitions import publish_keyed
from clientela.sources.lake import Lake, TableError
from clientela.sources.scratch import scratch_scope
from clientela.sources.text_files import encoding_errors, read_lines_if_present

log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """A job's result for one table, with status 'landed', 'missing', 'built' or 'failed'."""

    table_name: str
    status: str
    row_count: int | None = None


OUTCOME_SCHEMA = "table_name string, status string, row_count bigint"
Listener = Callable[[Outcome], None]


def log_outcome(outcome: Outcome) -> None:
    """Log an outcome, at warning level if its table was not written."""
    if outcome.row_count is None:
        log.warning(
            "%s: %s; any earlier table stays as it is",
            outcome.table_name,
            outcome.status,
        )
    else:
        log.info("%s: %s with %d rows", *outcome)


def ingest_feed(lake: Lake, feed: Feed, raw_lines: DataFrame) -> DataFrame:
    """Parse a feed's raw lines, overwrite its Bronze table and return the table."""
    with scratch_scope(), encoding_errors():
        records = feed.format.parse_files(raw_lines)
        return publish_keyed(lake, "bronze", feed.name, records, feed.key(records))


def ingest(
    lake: Lake,
    raw_dir: str,
    listener: Listener = log_outcome,
    max_workers: int = len(FEEDS),
) -> list[Outcome]:
    """Ingest every feed in ``raw_dir``. Missing or empty feeds are reported and skipped."""

    def ingest_and_report(feed: Feed) -> Outcome:
        raw_lines = read_lines_if_present(lake.spark, feed.files(raw_dir))
        if raw_lines is None:
            outcome = Outcome(feed.name, "missing")
        else:
            outcome = Outcome(
                feed.name, "landed", ingest_feed(lake, feed, raw_lines).count()
            )
        listener(outcome)
        return outcome

    return run_in_parallel(lake.spark, ingest_and_report, FEEDS, max_workers)


def read_bronze(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> FeedDataFrames:
    """Read each feed's Bronze table. Raises ``TableError`` if one is missing."""
    tables = run_in_parallel(
        lake.spark, lambda feed: lake.table("bronze", feed.name).read(), feeds
    )
    return dict(zip(feeds, tables))


def require_columns(bronze: FeedDataFrames) -> None:
    """Raise ``TableError`` unless the tables have every column that Silver needs."""
    for feed, df in bronze.items():
        present = {name.lower() for name in df.columns}
        required = (feed.code_column, *feed.silver_columns)
        if missing := [name for name in required if name not in present]:
            raise TableError(f"{feed.name} lacks {', '.join(missing)}.")
