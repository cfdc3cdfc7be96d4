"""Tests for table compaction and customer erasure. All records are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientela.cli import main
from clientela.feeds import CUSTOMERS, CUSTOMER_KEY, PROFILES, SIGNUPS
from clientela.operators.frames import create_local_df
from clientela.plans.bronze import read_bronze
from clientela.plans.compaction import compact, compact_bronze
from clientela.plans.erasure import erase_customers
from clientela.plans.refresh import refresh
from clientela.plans.silver import SILVER_TABLE, consolidate
from clientela.sources.lake import Table
from tests.compare import assert_rows, assert_same_table
from tests.tables import (
    HEADER,
    list_parquet_files,
    make_insert_statement,
    write_delivery,
)

DELIVERY = {
    CUSTOMERS: [
        make_insert_statement("007", "gone"),
        make_insert_statement("+7", "gone"),
        make_insert_statement(8),
        make_insert_statement("x"),
    ],
    PROFILES: [HEADER, " 7 ,gone", "8,A"],
    SIGNUPS: ["7, gone", "7, gone", "900000, gone", "x, App"],
}
EXPECTED_RECEIPT = [
    ("clientes_sql", 7, 2),
    ("clientes_info", 7, 1),
    ("clientes_extra", 7, 2),
    ("clientes_extra", 900_000, 1),
    ("clientes_consolidado", 7, 4),
]


def interrupt_overwrite(monkeypatch, table_name, job):
    original_adopt = Table._adopt

    def truncate_partition_and_fail(table, *args, **kwargs):
        if not table.path.endswith(table_name):
            return original_adopt(table, *args, **kwargs)
        table.partition(*[0] * len(table.partition_by)).overwrite(table.spark.range(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_adopt", truncate_partition_and_fail)
        job()


@pytest.mark.parametrize("files", [1, 60])
def test_compaction_approximates_target_file_size_and_preserves_rows(
    spark, lake, monkeypatch, files
):
    df = spark.range(9_000, numPartitions=files).select(
        F.sha1(F.hex("id")).alias("nota 1.5")
    )
    table = lake.table("bronze", SIGNUPS.name)
    target_bytes = 64 << 10
    table.replace(df)
    interrupt_overwrite(
        monkeypatch, SIGNUPS.name, lambda: compact_bronze(lake, target_bytes)
    )
    [report] = compact_bronze(lake, target_bytes).collect()
    sizes = [file.stat().st_size for file in list_parquet_files(table.path)]
    assert (report.row_count, *report[-3:]) == (
        9_000,
        len(sizes),
        sum(sizes),
        max(sizes),
    )
    assert len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
    assert max(sizes) <= 2 * target_bytes
    assert_same_table(table.read().toDF("note"), df.toDF("note"))


def test_compaction_skips_already_compact_partition(spark, lake):
    df = spark.range(80, numPartitions=8).withColumn(
        "part", (F.col("id") > 3).cast("int")
    )
    table = lake.table("silver", "numbers", "part")
    table.overwrite(df)
    files_before = list_parquet_files(table.path, "part=0")
    compact(table)
    assert (
        list_parquet_files(table.path, "part=0"),
        len(list_parquet_files(lake.root)),
    ) == (files_before, 2)
    assert_same_table(table.read(), df)


@pytest.mark.parametrize("by_range", [False, True])
def test_erasure_removes_all_copies_and_recovers_from_interruption(
    spark, lake, tmp_path, monkeypatch, by_range
):
    refresh(
        replace(lake, by_range=by_range), write_delivery(tmp_path / "raw", DELIVERY)
    )
    keys_df = create_local_df(
        spark, [(7,), (7,), (900_000,), (5,), (None,)], f"{CUSTOMER_KEY} int"
    )
    interrupt_overwrite(
        monkeypatch, PROFILES.name, lambda: erase_customers(lake, keys_df)
    )
    for _ in range(2):
        assert_rows(erase_customers(lake, keys_df), EXPECTED_RECEIPT)
    silver_df = lake.table("silver", SILVER_TABLE).read().drop("key_range")
    assert_rows(silver_df.select(CUSTOMER_KEY), [(8,), (None,)])
    assert_same_table(silver_df, consolidate(read_bronze(lake)))
    contents = (
        pq.ParquetFile(file).read().to_pylist()
        for file in list_parquet_files(lake.root)
    )
    assert "gone" not in str(list(contents)).lower()


def test_erasure_splits_large_partition_across_tasks(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("clientela.sources.lake.ROWS_PER_TASK", 100)
    skewed_delivery = {**DELIVERY, SIGNUPS: ["7, gone", *["8, App"] * 450]}
    refresh(
        replace(lake, by_range=True), write_delivery(tmp_path / "raw", skewed_delivery)
    )
    erase_customers(lake, create_local_df(spark, [(7,)], f"{CUSTOMER_KEY} int"))
    files = list_parquet_files(lake.table("silver", SILVER_TABLE).path, "key_range=0")
    rows_per_file = [pq.ParquetFile(file).metadata.num_rows for file in files]
    assert sum(rows_per_file) == 450
    assert max(rows_per_file) <= 100


def test_erase_and_compact_run_from_cli(spark, lake, tmp_path):
    raw_dir = write_delivery(tmp_path / "raw", DELIVERY)
    keys_path = str(tmp_path / "keys")
    create_local_df(spark, [(7,)], f"{CUSTOMER_KEY} bigint").write.parquet(keys_path)
    commands = (
        ["ingest", "--by-range", "--raw", raw_dir],
        ["erase", "--keys", keys_path],
        ["compact"],
    )
    assert [main([*command, "--lake", lake.root]) for command in commands] == [0, 0, 0]
    assert_rows(read_bronze(lake)[CUSTOMERS].select("codigo"), ["8", "x"])
