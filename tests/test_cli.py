"""Tests for the command-line interface, using synthetic deliveries."""

import pytest

from clientela.cli import JOBS, STREAMS, main
from clientela.feeds import CUSTOMERS, PROFILES, SIGNUPS
from clientela.streaming.customers import traced_dump_table
from tests.compare import assert_rows
from tests.tables import HEADER, make_insert_statement, write_delivery, write_text


def test_refresh_fails_until_all_feeds_are_ingested(lake, tmp_path):
    def run_refresh(folder, lines_by_feed):
        return main(
            [
                "refresh",
                "--lake",
                lake.root,
                "--raw",
                write_delivery(folder, lines_by_feed),
            ]
        )

    assert (
        run_refresh(
            tmp_path / "first",
            {CUSTOMERS: [make_insert_statement(1)], SIGNUPS: ["1, App"]},
        )
        == 1
    )
    assert run_refresh(tmp_path / "second", {PROFILES: [HEADER]}) == 0

    export_args = ["run", "silver_masked_export", "--lake", lake.root]
    assert main(export_args) == 1
    # This is a dummy secret used only for testing.
    assert (
        main(
            [
                *export_args,
                "--secret-file",
                write_text(tmp_path / "secret", ["made-up"]),
            ]
        )
        == 0
    )
    assert_rows(
        lake.table("export", "clientes_enmascarado").read().select("birth_year"),
        [(1990,)],
    )


def test_audits_and_streams_read_archived_files(lake, tmp_path):
    raw_dir = write_delivery(
        tmp_path / "raw", {CUSTOMERS: [make_insert_statement(1), "COMMIT;"]}
    )
    assert main(["append", "--lake", lake.root, "--raw", raw_dir]) == 0
    assert_rows(lake.table("bronze", CUSTOMERS.name).read().select("codigo"), ["1"])

    assert main(["run", "dump_rejected_lines", "--lake", lake.root, "--save"]) == 0
    rejected_df = lake.table("reports", "dump_rejected_lines").read()
    assert_rows(rejected_df.select("line_no", "reason"), [(2, "not_insert")])

    assert main(["stream", "land_dump", "--lake", lake.root]) == 0
    assert_rows(traced_dump_table(lake).read().select("line_id", "codigo"), [(1, "1")])


@pytest.mark.parametrize(("command", "jobs"), [("run", JOBS), ("stream", STREAMS)])
def test_help_lists_every_job(command, jobs, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(jobs) <= set(capsys.readouterr().out.split())
