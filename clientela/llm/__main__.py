"""Command-line interface: ``python -m clientela.llm JOB --data FOLDER [--out TABLE]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clientela.llm import queries
from clientela.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.near_duplicate_groups,
        queries.repeated_bytes,
        queries.license_matches,
        queries.document_perplexities,
        queries.token_round_trip,
        queries.packing_manifest,
        queries.chat_examples,
        queries.exact_top_neighbours,
        queries.approximate_top_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session that ``spark-submit`` configured."""
    parser = argparse.ArgumentParser(
        "clientela.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the <table>.parquet inputs"
        )
        subparser.add_argument(
            "--out", help="new Parquet folder; without it, rows are shown"
        )
    args = parser.parse_args(argv)
    with scratch_scope():
        result_df = JOBS[args.job](
            SparkSession.builder.appName("clientela").getOrCreate(), args.data
        )
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
