"""Tests for archiving, appending and upserting deliveries. All customer data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from clientela.feeds import CUSTOMERS, FEEDS, CUSTOMER_KEY, PROFILES, SIGNUPS
from clientela.inputs import read_line_table
from clientela.plans import incremental, upsert
from clientela.plans.bronze import ingest
from clientela.plans.incremental import archive_new_files, ingest_new_files, read_ledger
from clientela.plans.refresh import refresh
from clientela.plans.silver import SILVER_TABLE
from clientela.plans.upsert import upsert_delivery, upsert_files
from clientela.sources.lake import Table, TableError
from tests.compare import assert_rows, collect_rows
from tests.tables import (
    HEADER,
    DeliveredFile,
    list_parquet_files,
    make_insert_statement,
    make_lines_df,
    make_records_df,
    session_settings,
    write_delivery,
    write_text,
)


def stop(*_):
    raise InterruptedError


def test_archiving_assigns_unique_sequential_line_ids(spark, lake, tmp_path):
    files = {
        "clientes_1.sql": [f"line {n}" for n in range(150)],
        "clientes [2] 100%.sql": ["", "same", "same"],
        "clientes_3.sql": ["last"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        for batch in (list(files)[:1], list(files)[1:]):
            for name in batch:
                write_text(tmp_path / "raw" / name, files[name])
            archive_new_files(lake, str(tmp_path / "raw"), files_per_run=1)
    archived_df = read_line_table(spark, lake.root, CUSTOMERS).select(
        "line_id", "line_no", "line_text"
    )
    line_ids = [line_id for line_id, _, _ in collect_rows(archived_df)]
    assert sorted(line_ids) == list(range(1, 155))
    expected = [line for lines in files.values() for line in enumerate(lines, start=1)]
    assert_rows(archived_df.drop("line_id"), expected)


def test_archiving_reads_ledger_without_scanning_archive(spark, lake, tmp_path):
    raw_dir = write_delivery(tmp_path / "raw", {CUSTOMERS: ["one", "two"]})
    archive_new_files(lake, raw_dir)
    archive = lake.table("raw", CUSTOMERS.lines_table, "run_no")
    for file in list_parquet_files(archive.path):
        # Corrupted on purpose, so that any scan of the archive would fail.
        file.write_bytes(b"not Parquet")
    write_text(tmp_path / "raw" / "clientes_2.sql", ["three"])
    archive_new_files(lake, raw_dir)
    assert_rows(
        archive.partition(2).read().select("line_id", "line_text"), [(3, "three")]
    )


def test_ingestion_interrupted_after_commit_completes_on_retry(
    spark, lake, monkeypatch
):
    lines_by_feed = {feed: make_lines_df(spark) for feed in FEEDS}
    lines_by_feed[CUSTOMERS] = make_lines_df(
        spark, DeliveredFile("1.sql", 0, [make_insert_statement(1)])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental.filesystem, "move_files", stop)
        ingest_new_files(lake, lines_by_feed)
    assert ingest_new_files(lake, lines_by_feed) is None
    assert_rows(lake.table("bronze", CUSTOMERS.name).read().select("codigo"), ["1"])


def test_single_row_upsert_after_refresh_preserves_other_partitions(lake, tmp_path):
    initial = {
        CUSTOMERS: [make_insert_statement(1), make_insert_statement(900_000)],
        PROFILES: [HEADER, "1,A"],
        SIGNUPS: ["1"],
    }
    raw_dir = write_delivery(tmp_path / "stored", initial)
    for target_lake in (replace(lake, by_range=True), lake):
        refresh(target_lake, raw_dir)
        files_before = list_parquet_files(lake.root, "*/ventas/*/key_range=0")
        silver_df = upsert_files(
            lake, write_delivery(tmp_path / "raw", {SIGNUPS: ["900000, App"]})
        )
        assert_rows(
            silver_df.select(CUSTOMER_KEY, "canal_registro"),
            [(1, "sin_dato"), (900_000, "app")],
        )
        assert len(files_before) == 4
        assert list_parquet_files(lake.root, "*/ventas/*/key_range=0") == files_before


def test_interrupted_ingestion_loads_each_file_exactly_once(spark, lake, monkeypatch):
    def make_delivery(dump_ids):
        return {
            CUSTOMERS: make_lines_df(
                spark,
                *(
                    DeliveredFile(f"{n}.sql", n, ["", make_insert_statement(n)])
                    for n in dump_ids
                ),
            ),
            PROFILES: make_lines_df(spark, DeliveredFile("1.csv", 0, [HEADER])),
            SIGNUPS: make_lines_df(spark),
        }

    assert ingest_new_files(lake, make_delivery([1])) == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "_commit", stop)
        ingest_new_files(lake, make_delivery([1, 2]))
    assert ingest_new_files(lake, make_delivery([1, 2, 3])) == 2
    assert ingest_new_files(lake, make_delivery([1, 2, 3])) is None

    assert_rows(
        lake.table("bronze", CUSTOMERS.name).read().select("codigo"), ["1", "2", "3"]
    )
    assert_rows(
        read_ledger(lake).drop("feed"),
        [
            ("1.csv", 1, 1, 0),
            ("1.sql", 1, 2, 1),
            ("2.sql", 2, 2, 1),
            ("3.sql", 2, 2, 1),
        ],
    )


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(
    spark, lake, tmp_path, monkeypatch
):
    def make_customers_df(*rows):
        return make_records_df(spark, CUSTOMERS, [(*row, *[None] * 5) for row in rows])

    def list_first_partition_files():
        return sorted(Path(lake.root).glob("*/ventas/*/key_range=0/*.parquet"))

    initial = {
        CUSTOMERS: make_customers_df(
            ("1", "old"), ("01", "old"), ("2", "kept"), ("x", "old")
        ),
        PROFILES: make_records_df(spark, PROFILES, []),
        SIGNUPS: make_records_df(spark, SIGNUPS, [(900_000, "orphan", None, None)]),
    }
    for feed in FEEDS:
        lake.table("bronze", feed.name).replace(initial[feed])
    upsert_delivery(lake, {CUSTOMERS: make_customers_df(("+1", "new"), (None, "new"))})
    files_before = list_first_partition_files()

    raw_dir = write_delivery(
        tmp_path / "raw", {CUSTOMERS: [make_insert_statement(900_000, "far")]}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert, "_revise_silver", stop)
        upsert_files(lake, raw_dir)
    assert_rows(
        upsert_files(lake, raw_dir).select(CUSTOMER_KEY, "nombre", "canal_registro"),
        [
            (1, "New", "sin_dato"),
            (2, "Kept", "sin_dato"),
            (None, "New", "sin_dato"),
            (900_000, "Far", "orphan"),
        ],
    )
    assert files_before and list_first_partition_files() == files_before


def test_upsert_preserves_extra_columns_with_special_names(lake, tmp_path, as_if_large):
    hot_key_profiles = ["codigo_cliente,nota 1.5", *["7,kept"] * 9]
    initial = {
        CUSTOMERS: [make_insert_statement(7)],
        PROFILES: hot_key_profiles,
        SIGNUPS: ["7"],
    }
    ingest(lake, write_delivery(tmp_path / "stored", initial))
    updates = {PROFILES: ["_cell,codigo_cliente", "x,8"]}
    upsert_files(lake, write_delivery(tmp_path / "delivered", updates))
    merged_df = lake.table("bronze", PROFILES.name).read()
    assert_rows(
        merged_df.select("codigo_cliente", "`nota 1.5`", "_cell_in_file"),
        [("7", "kept", None)] * 9 + [("8", None, "x")],
    )


def test_new_tables_and_rebuilt_partitions_are_written_once(
    lake, tmp_path, monkeypatch
):
    original_overwrite = Table.overwrite
    written_paths = []

    def spy_overwrite(table, df, is_whole=True):
        written_paths.append(table.path)
        original_overwrite(table, df, is_whole)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    initial = {
        CUSTOMERS: [make_insert_statement(1)],
        PROFILES: [HEADER, "1,A"],
        SIGNUPS: ["1"],
    }
    refresh(replace(lake, by_range=True), write_delivery(tmp_path / "stored", initial))
    assert sum("/clientes_" in path for path in written_paths) == 4
    silver_df = upsert_files(
        lake, write_delivery(tmp_path / "raw", {SIGNUPS: ["1, App"]})
    )
    assert sum(SILVER_TABLE in path for path in written_paths) == 2
    assert_rows(silver_df.select(CUSTOMER_KEY, "canal_registro"), [(1, "app")])


def test_any_later_upsert_recovers_partially_written_silver(
    lake, tmp_path, monkeypatch, as_if_large
):
    original_overwrite = Table.overwrite

    def fail_silver_overwrite(table, df, is_whole=True):
        if not table.path.endswith(SILVER_TABLE):
            return original_overwrite(table, df, is_whole)
        original_overwrite(table.partition(-1), table.spark.range(0))
        raise InterruptedError

    initial = {
        CUSTOMERS: [make_insert_statement(-1), make_insert_statement(900_000)],
        PROFILES: [HEADER, "1,A"],
        SIGNUPS: ["1"],
    }
    refresh(replace(lake, by_range=True), write_delivery(tmp_path / "stored", initial))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", fail_silver_overwrite)
        upsert_files(
            lake, write_delivery(tmp_path / "first", {SIGNUPS: ["-1, Web"] * 9})
        )
    with pytest.raises(TableError, match="interrupted"):
        lake.table("silver", SILVER_TABLE).read()
    silver_df = upsert_files(
        lake, write_delivery(tmp_path / "second", {SIGNUPS: ["900000, App"]})
    )
    assert_rows(
        silver_df.select(CUSTOMER_KEY, "canal_registro"),
        [(-1, "web")] * 9 + [(900_000, "app")],
    )
