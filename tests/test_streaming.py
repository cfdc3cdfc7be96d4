"""Tests for late-arriving data and idempotent batch replay in streaming jobs. All input is synthetic."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clientela.feeds import CUSTOMERS, FEEDS, CUSTOMER_KEY, PROFILES, SIGNUPS
from clientela.plans.bronze import read_bronze
from clientela.plans.silver import consolidate
from clientela.sources.lake import Table, TableError
from clientela.streaming import customers, monitoring, runtime, signups
from clientela.streaming.runtime import read_line_stream
from tests.compare import assert_rows, assert_same_table
from tests.tables import (
    HEADER,
    DeliveredFile,
    make_arrow_lines,
    at_hour,
    list_parquet_files,
    make_insert_statement,
    make_records_df,
)


class Inbox:
    """Test harness that writes lines to per-feed source directories and runs streaming jobs on them."""

    def __init__(self, lake, base_dir):
        self.lake, self.next_id = lake, 1
        self.folders = {feed: Path(base_dir, feed.name) for feed in FEEDS}
        for path in self.folders.values():
            path.mkdir()

    def add(self, feed, hour, *lines):
        table = make_arrow_lines(
            [DeliveredFile(f"file {self.next_id}", hour, lines)], self.next_id
        )
        pq.write_table(table, self.folders[feed] / f"{self.next_id}.parquet")
        self.next_id += len(lines)

    def run(self, job):
        spark = self.lake.spark
        line_streams = {
            feed: read_line_stream(spark, str(path))
            for feed, path in self.folders.items()
        }
        job(line_streams, self.lake).awaitTermination()

    def run_with_a_stop(self, job):
        """Interrupt the job after a batch is written but before it is committed, then restart it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def patched_foreach_batch(writer, handler):
            def process_and_interrupt(batch_df, batch_id):
                handler(batch_df, batch_id)
                raise InterruptedError

            return original_foreach_batch(writer, process_and_interrupt)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                self.run(job)
        self.run(job)


@pytest.fixture
def inbox(lake, tmp_path):
    return Inbox(lake, tmp_path)


def test_dump_lines_are_ingested_exactly_once(lake, inbox):
    inbox.add(CUSTOMERS, 9, make_insert_statement(1), "-- no record")
    inbox.run(customers.land_dump)
    inbox.add(CUSTOMERS, 0, make_insert_statement(1))
    inbox.run(customers.land_dump)
    ingested_df = customers.traced_dump_table(lake).read()
    assert_rows(ingested_df.select("line_id", "codigo"), [(1, "1"), (3, "1")])


def test_upsert_keeps_latest_record_with_out_of_order_input(lake, inbox):
    inbox.add(
        CUSTOMERS,
        5,
        make_insert_statement(1, "newer"),
        make_insert_statement(2, "older"),
        make_insert_statement("x"),
    )
    inbox.run(customers.upsert_details)
    inbox.add(CUSTOMERS, 0, make_insert_statement(1, "older"))
    inbox.add(CUSTOMERS, 5, make_insert_statement(2, "newer"))
    inbox.run_with_a_stop(customers.upsert_details)
    latest_df = customers.latest_details_table(lake).read()
    assert_rows(latest_df.select(CUSTOMER_KEY, "nombre"), [(1, "Newer"), (2, "Newer")])


def test_default_rows_are_replaced_when_match_arrives(lake, inbox):
    def read_silver():
        return (
            customers.streaming_silver_table(lake)
            .read()
            .select(CUSTOMER_KEY, "tipo_cliente", "canal_registro")
        )

    inbox.add(CUSTOMERS, 0, make_insert_statement(1))
    inbox.add(SIGNUPS, 0, "900000, Early")
    inbox.run(customers.keep_silver_current)
    assert_rows(read_silver(), [(1, None, "sin_dato")])
    inbox.add(PROFILES, 900, HEADER, "1,A", "1,B")
    inbox.add(CUSTOMERS, 900, make_insert_statement(900_000))
    inbox.run_with_a_stop(customers.keep_silver_current)
    assert_rows(
        read_silver(),
        [(1, "A", "sin_dato"), (1, "B", "sin_dato"), (900_000, None, "early")],
    )


def test_new_signup_does_not_rewrite_fully_matched_rows(lake, inbox):
    inbox.add(CUSTOMERS, 0, make_insert_statement(999), make_insert_statement(1))
    inbox.add(PROFILES, 0, HEADER, "999,A")
    inbox.add(SIGNUPS, 0, "999, App", "999, Web")
    inbox.run(customers.keep_silver_current)
    silver_table = customers.streaming_silver_table(lake)
    files_before = list_parquet_files(silver_table.path, "*/awaits=0")
    inbox.add(SIGNUPS, 1, "999, Till", "1, Till")
    inbox.run(customers.keep_silver_current)
    assert files_before and files_before < list_parquet_files(
        silver_table.path, "*/awaits=0"
    )
    expected_channels = [(999, "app"), (999, "web"), (999, "till"), (1, "till")]
    assert_rows(
        silver_table.read().select(CUSTOMER_KEY, "canal_registro"), expected_channels
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_batch_does_not_rewrite_its_own_default_rows(
    lake, inbox, monkeypatch, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    original_update, rewritten_keys = Table.update, []

    def update_and_interrupt(table, build_df, *args):
        rewritten_keys.extend(row[CUSTOMER_KEY] for row in build_df().collect())
        original_update(table, build_df, *args)
        raise InterruptedError

    inbox.add(CUSTOMERS, 0, make_insert_statement(63), make_insert_statement(64))
    inbox.run(customers.keep_silver_current)
    inbox.add(CUSTOMERS, 1, make_insert_statement(65))
    inbox.add(SIGNUPS, 1, "63, App")
    monkeypatch.setattr(Table, "update", update_and_interrupt)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inbox.run(customers.keep_silver_current)
    inbox.run(customers.keep_silver_current)
    assert rewritten_keys == [64]
    silver_df = (
        customers.streaming_silver_table(lake)
        .read()
        .select(CUSTOMER_KEY, "canal_registro")
    )
    assert_rows(silver_df, [(63, "app"), (64, "sin_dato"), (65, "sin_dato")])
    assert customers.streaming_bronze_table(lake, CUSTOMERS).read().count() == 3


def test_streaming_silver_matches_batch_result_and_is_compacted(
    lake, inbox, monkeypatch
):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 2)
    rng = random.Random(0)
    for batch_id in range(4):
        codes = [rng.choices([*range(9), "x"], k=4) for _ in FEEDS]
        inbox.add(
            CUSTOMERS,
            0,
            *(make_insert_statement(code, f"name {batch_id}") for code in codes[0]),
        )
        inbox.add(PROFILES, 0, HEADER, *(f"{code},{batch_id}" for code in codes[1]))
        inbox.add(SIGNUPS, 0, *(f"{code}, {batch_id}" for code in codes[2]))
        inbox.run(customers.keep_silver_current)
    silver_table = customers.streaming_silver_table(lake)
    assert_same_table(
        silver_table.read().drop(*silver_table.partition_by),
        consolidate(read_bronze(lake)),
    )
    files_per_dir = Counter(
        file.parent for file in list_parquet_files(lake.root, "*/ventas/c*/**")
    )
    assert len(files_per_dir) <= 2 * len(FEEDS) + 5
    assert max(files_per_dir.values()) <= 2


def test_signups_are_enriched_with_each_distinct_customer_name(spark, lake, inbox):
    with pytest.raises(TableError, match="directory"):
        inbox.run(signups.enrich_signups)
    customer_rows = [("1", name, *[None] * 5) for name in ("ana", " ANA", None)]
    signups.publish_directory(lake, make_records_df(spark, CUSTOMERS, customer_rows))
    inbox.add(SIGNUPS, 0, "1, App", "2, App", "x, App")
    inbox.run_with_a_stop(signups.enrich_signups)
    assert_rows(
        signups.enriched_table(lake).read().select(CUSTOMER_KEY, "nombre", "is_known"),
        [(1, "Ana", True), (1, None, True), (2, None, False), (None, None, False)],
    )


def test_duplicates_are_dropped_regardless_of_lateness(lake, inbox):
    inbox.add(SIGNUPS, 0, "1, App", "01,App", "x")
    inbox.run(signups.land_distinct_signups)
    inbox.add(SIGNUPS, 9_000, "1, App", "y", "1, App ")
    inbox.run_with_a_stop(signups.land_distinct_signups)
    distinct_df = (
        signups.distinct_table(lake).read().select("codigo_cliente", "canal_registro")
    )
    assert_rows(distinct_df, [(1, "App"), (1, "App "), (None, None)])


def test_deduplication_prunes_partitions_and_uses_no_state_store(lake, inbox):
    inbox.add(SIGNUPS, 0, "1, App", "900000, App")
    inbox.run(signups.land_distinct_signups)
    assert not list(Path(lake.root, "checkpoints").rglob("state"))
    table = signups.distinct_table(lake)
    for file in list_parquet_files(table.path, "key_range=0"):
        # Corrupt the file so that any scan of this partition would fail.
        file.write_bytes(b"not Parquet")
    inbox.add(SIGNUPS, 1, "900000, App", "900000, Web")
    inbox.run(signups.land_distinct_signups)
    assert_rows(
        table.partition(6).read().select("canal_registro"), [("App",), ("Web",)]
    )


@pytest.mark.parametrize(
    ("job", "table", "copies"),
    [
        (signups.enrich_signups, signups.enriched_table, 4),
        (signups.land_distinct_signups, signups.distinct_table, 1),
    ],
)
def test_signup_batches_are_compacted_into_one_file(
    lake, inbox, monkeypatch, job, table, copies
):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 2)
    signups.publish_directory(lake, make_records_df(lake.spark, CUSTOMERS, []))
    for batch_id in range(4):
        inbox.add(SIGNUPS, batch_id, "9, again", f"{batch_id}, {batch_id}")
        (inbox.run_with_a_stop if batch_id % 2 else inbox.run)(job)
    expected_channels = ["0", "1", "2", "3", *["again"] * copies]
    assert_rows(table(lake).read().select("canal_registro"), zip(expected_channels))
    assert len(list_parquet_files(table(lake).path, "*")) == 1


def test_late_signup_updates_count_for_its_signup_date(lake, inbox):
    inbox.add(SIGNUPS, 7, "1, App, A, 2021-01-01", "2, , A, never")
    inbox.run(signups.count_daily_signups)
    inbox.add(SIGNUPS, 3, "x, APP, A, 2021-01-01")
    inbox.run_with_a_stop(signups.count_daily_signups)
    assert_rows(
        signups.daily_table(lake).read().drop("year"),
        [(date(2021, 1, 1), "app", 2, at_hour(7)), (None, "sin_dato", 1, at_hour(7))],
    )


def test_late_line_is_counted_in_its_hourly_window(lake, inbox):
    inbox.add(PROFILES, 1.5, HEADER, "1,A")
    inbox.add(SIGNUPS, 50, "")
    inbox.run(monitoring.watch_feed_health)
    inbox.add(PROFILES, 1, HEADER, "x,A")
    inbox.run_with_a_stop(monitoring.watch_feed_health)
    assert_rows(
        monitoring.health_table(lake).read().drop("batch_id", "period"),
        [
            ("clientes_info", at_hour(1), 4, 2, 2, 1),
            ("clientes_extra", at_hour(50), 1, 0, 1, 0),
        ],
    )


def test_signup_within_grace_period_closes_alert_regardless_of_processing_order(
    lake, inbox
):
    inbox.add(CUSTOMERS, 100, *(make_insert_statement(code) for code in (1, 2, 3, 4)))
    inbox.add(SIGNUPS, 52, "1, App")
    inbox.run(monitoring.watch_signups)
    inbox.add(SIGNUPS, 148, "2, App")
    inbox.add(SIGNUPS, 148.001, "3, App")
    inbox.add(SIGNUPS, 51.999, "4, App")
    inbox.add(CUSTOMERS, 190, make_insert_statement(5))
    inbox.run_with_a_stop(monitoring.watch_signups)
    alerts_df = monitoring.alerts_table(lake).read()
    assert alerts_df.count() == 3
    assert_rows(
        monitoring.get_overdue_alerts(alerts_df).select(CUSTOMER_KEY),
        [(3,), (4,), (5,)],
    )
    assert_rows(
        monitoring.get_overdue_alerts(alerts_df, at_hour(200)).select(CUSTOMER_KEY),
        [(3,), (4,)],
    )
