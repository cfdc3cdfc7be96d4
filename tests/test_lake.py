"""Tests for lake tables and scratch tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from clientela.operators.frames import create_local_df
from clientela.sources import filesystem
from clientela.sources.filesystem import move_files
from clientela.sources.lake import Table, TableError
from clientela.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.compare import assert_rows


@pytest.fixture
def table(spark, lake):
    table = lake.table("silver", "numbers", "part")
    table.replace(create_local_df(spark, [(1, 1), (2, 2)], "value int, part int"))
    return table


def read_scaled_partition(table):
    return table.read().where("part = 1").withColumn("value", F.col("value") * 10)


def test_reading_missing_table_raises(lake):
    with pytest.raises(TableError, match="no table"):
        lake.table("bronze", "absent").read()


def test_update_can_read_target_table_and_preserves_other_partitions(table):
    files_before = sorted(Path(table.path, "part=2").iterdir())
    table.update(lambda: read_scaled_partition(table))
    assert_rows(table.read(), [(10, 1), (2, 2)])
    assert sorted(Path(table.path, "part=2").iterdir()) == files_before


def interrupt_overwrite(monkeypatch, write_fn):
    def truncate_partition_and_fail(self, *_, **__):
        self.partition(1).overwrite(self.spark.range(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_adopt", truncate_partition_and_fail)
        write_fn()


def test_interrupted_update_is_completed_by_next_update(table, monkeypatch):
    interrupt_overwrite(
        monkeypatch, lambda: table.update(lambda: read_scaled_partition(table))
    )
    with pytest.raises(TableError, match="interrupted"):
        table.read()
    table.update(lambda: table.read().where("part = 2"))
    assert_rows(table.read(), [(10, 1), (2, 2)])


def test_failed_write_preserves_existing_table(spark, lake):
    table = lake.table("bronze", "flat")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).select(1 / (F.col("id") - 99)))
    assert_rows(spark.read.parquet(table.path), [(0,), (1,)])


def test_replace_interrupted_after_staging_is_readable(table, monkeypatch):
    interrupt_overwrite(
        monkeypatch, lambda: table.replace(read_scaled_partition(table))
    )
    assert_rows(table.read(), [(10, 1)])
    table.recover()
    assert_rows(table.spark.read.parquet(table.path), [(10, 1)])


def test_empty_table_preserves_columns(table):
    table.replace(table.read().limit(0))
    assert (table.read().columns, table.read().count()) == (["value", "part"], 0)


def test_append_is_idempotent_after_interrupted_file_move(spark, table, monkeypatch):
    def move_one_partition_and_fail(*args):
        move_files(*args[:-1], "part=1/*.parquet")
        raise InterruptedError

    df = create_local_df(spark, [(3, 1), (4, 5)], "value int, part int")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move_files", move_one_partition_and_fail)
        table.append_once(df, 7)
    for _ in range(2):
        table.append_once(df, 7)
    assert_rows(table.read(), [(1, 1), (2, 2), (3, 1), (4, 5)])


def test_update_rejects_mismatched_partitioning(lake, table):
    with pytest.raises(TableError, match="another job"):
        lake.table("silver", "numbers", "value").update(table.read)


def test_scratch_scope_removes_only_its_own_tables(spark):
    root = Path(get_scratch_root(spark))
    outer_df = materialize(spark.range(2))
    paths_before = set(root.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert set(root.iterdir()) > paths_before
    assert set(root.iterdir()) == paths_before
    assert outer_df.count() == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
