"""The command line: ``python -m clientela COMMAND ...``. It exits with 1 if a job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS, FEEDS, PROFILES, Feed
from clientela.identity import queries as identity
from clientela.inputs import read_line_tables, resolve_table_path, read_bronze_table
from clientela.models import queries as models
from clientela.operators.projection import preview
from clientela.plans import queries as plans
from clientela.plans import steps
from clientela.plans.bronze import ingest
from clientela.plans.compaction import compact_bronze
from clientela.plans.erasure import erase_customers
from clientela.plans.incremental import archive_new_files, ingest_new_files
from clientela.plans.refresh import RefreshFailed, rebuild_silver, refresh
from clientela.plans.upsert import upsert_files
from clientela.quality import queries as quality
from clientela.reports import queries as reports
from clientela.sources.lake import Lake, TableError
from clientela.sources.scratch import scratch_scope
from clientela.streaming import customers, monitoring, signups
from clientela.streaming.runtime import read_line_stream

log = logging.getLogger(__name__)

JOBS = {
    name: job
    for module in (plans, quality, identity, reports, models, steps)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    job.__name__: job
    for job in (
        customers.land_dump,
        customers.upsert_details,
        customers.keep_silver_current,
        signups.enrich_signups,
        signups.land_distinct_signups,
        signups.count_daily_signups,
        monitoring.watch_feed_health,
        monitoring.watch_signups,
    )
}


def _refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Land a delivery and rebuild Silver."""
    refresh(lake, args.raw, args.strict)


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the Bronze tables with a delivery."""
    ingest(lake, args.raw)


def _silver(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Silver from the lake's Bronze tables."""
    preview(rebuild_silver(lake, args.strict))


def _upsert(lake: Lake, args: argparse.Namespace) -> None:
    """Merge a partial delivery into Bronze and Silver by customer code."""
    upsert_files(lake, args.raw)


def _archive(lake: Lake, args: argparse.Namespace) -> None:
    """Add new raw files to the line tables, which audits and streams read."""
    archive_new_files(lake, args.raw)


def _append(lake: Lake, args: argparse.Namespace) -> None:
    """Archive new raw files and append their records to Bronze."""
    archive_new_files(lake, args.raw)
    ingest_new_files(lake, read_line_tables(lake.spark, lake.root))


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Rewrite the small files of the Bronze tables as few large ones."""
    compact_bronze(lake, args.target_mb << 20).show()


def _erase(lake: Lake, args: argparse.Namespace) -> None:
    """Remove customers from the Bronze tables and Silver, and keep a receipt."""
    erase_customers(lake, lake.spark.read.parquet(args.keys)).show()


def _run(lake: Lake, args: argparse.Namespace) -> None:
    """Run an audit, report, model or single step, and show its result."""
    job = JOBS[args.job]
    secret = args.secret_file.read_text().strip() if args.secret_file else ""
    offered = {"lake_root": lake.root, "run_date": args.run_date, "secret": secret}
    options = {
        name: offered[name]
        for name in inspect.signature(job).parameters
        if name in offered
    }
    rows = job(lake.spark, args.data or lake.root, **options)
    if args.save:
        rows = lake.table("reports", args.job).publish(rows)
    rows.show()


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Follow the line tables with a streaming job."""
    spark = lake.spark
    job = STREAMS[args.job]
    data_dir = args.data or lake.root
    if job is signups.enrich_signups:
        signups.publish_directory(lake, read_bronze_table(spark, data_dir, CUSTOMERS))

    def follow(feed: Feed) -> DataFrame:
        max_files = None if feed == PROFILES else args.max_files
        return read_line_stream(
            spark,
            resolve_table_path(spark, data_dir, "raw", feed.lines_table),
            max_files,
        )

    job({feed: follow(feed) for feed in FEEDS}, lake, args.every).awaitTermination()


def _format_job_list(jobs: dict[str, Callable]) -> str:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    return "\n".join(["jobs:", *summaries])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clientela", description="Consolidate customer feeds."
    )
    parser.set_defaults(by_range=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Callable, jobs: dict | None = None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=jobs and _format_job_list(jobs),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(handler=handler)
        if jobs:
            added.add_argument(
                "job", choices=jobs, metavar="JOB", help="one of the jobs below"
            )
            added.add_argument(
                "--data", help="read from this folder or lake; write to --lake"
            )
        added.add_argument("--lake", required=True, help="root folder of the lake")
        return added

    landings = [
        command(handler) for handler in (_refresh, _ingest, _upsert, _archive, _append)
    ]
    for landing in landings:
        landing.add_argument(
            "--raw", required=True, help="folder of the delivered files"
        )
    builds = landings[0], command(_silver)
    for build in builds:
        build.add_argument(
            "--strict", action="store_true", help="fail on a bad code or date"
        )
    for writer in (*builds, landings[1]):
        writer.add_argument(
            "--by-range", action="store_true", help="lay tables out for merges"
        )
    command(_compact).add_argument(
        "--target-mb", type=int, default=128, help="MiB per file"
    )
    command(_erase).add_argument(
        "--keys", required=True, help="Parquet table with id_cliente"
    )

    run = command(_run, JOBS)
    run.add_argument(
        "--save", action="store_true", help="keep the result in the reports layer"
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today(), help="yyyy-MM-dd"
    )
    run.add_argument(
        "--secret-file", type=Path, help="local file with the masked export's secret"
    )
    stream = command(_stream, STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or the like"
    )
    stream.add_argument(
        "--max-files", type=int, help="dump and sign-up Parquet files per batch"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command in the session that ``spark-submit`` configured; return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clientela").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("clientela").getOrCreate()
    try:
        with scratch_scope():
            args.handler(Lake(spark, args.lake, by_range=args.by_range), args)
    except (RefreshFailed, TableError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
