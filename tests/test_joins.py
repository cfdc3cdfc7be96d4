"""Tests that skew-safe joins match native Spark joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from clientela.operators import skew
from clientela.operators.frames import create_local_df
from clientela.operators.joins import (
    drop_keys,
    inner_join,
    keep_keys,
    left_join,
    lookup_join,
)
from tests.compare import assert_rows, assert_same_table
from tests.tables import session_settings

# Join key -> row count in each of the three input DataFrames.
ROW_COUNTS_BY_KEY = {
    1: (9, 7, 5),
    2: (1, 0, 30),
    3: (30, 1, 0),
    4: (0, 30, 2),
    0: (1, 1, 1),
    -1: (2, 9, 1),
    -(2**31): (6, 1, 1),
    2**31 - 1: (1, 0, 0),
    None: (20, 20, 1),
}


@pytest.fixture
def inputs(spark, as_if_large):
    def make_input_df(side):
        rows = [
            (key, n % 4)
            for key, counts in ROW_COUNTS_BY_KEY.items()
            for n in range(counts[side])
        ]
        return create_local_df(spark, rows, f"key int, value_{side} int")

    return [make_input_df(side) for side in range(3)]


@pytest.mark.parametrize("key", ["key", "string(key)", "array(timestamp_seconds(key))"])
def test_left_join_matches_native_join(inputs, key):
    base_df, first_df, second_df = (df.withColumn("key", F.expr(key)) for df in inputs)
    expected_df = base_df.join(first_df, "key", "left").join(second_df, "key", "left")
    joined_df = left_join(base_df, [first_df, second_df], "key")
    string_key = F.col("key").cast("string")
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_table(
        joined_df.withColumn("key", string_key),
        expected_df.withColumn("key", string_key),
    )


@pytest.mark.parametrize(
    ("join", "how"),
    [(inner_join, "inner"), (keep_keys, "left_semi"), (drop_keys, "left_anti")],
)
def test_two_way_joins_match_native_joins(inputs, join, how):
    left_df, right_df, _ = inputs
    assert_same_table(
        join(left_df, right_df, "key"), left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_lookup_join_on_composite_key_with_and_without_broadcast(
    spark, inputs, broadcast_bytes
):
    df = inputs[0].dropna()
    lookup_df = df.where("key < 3").groupBy("key", "value_0").count()
    expected_df = df.join(lookup_df, df.columns, "left")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert_same_table(lookup_join(df, lookup_df, df.columns), expected_df)


def test_hot_keys_beyond_limit_are_still_joined(inputs, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", 0)
    left_df, right_df, _ = inputs
    assert skew.find_hot_keys([left_df, right_df], "key") == [(1, [9, 7])]
    assert_same_table(
        left_join(left_df, [right_df], "key"), left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize(("hot_side", "hot_key"), [(0, 7), (1, 7), (0, None)])
def test_hot_key_is_distributed_across_partitions(spark, hot_side, hot_key):
    df = spark.range(90_000)
    input_dfs = [
        df.select(df.id.cast("int").alias("key"), df.id.alias(name)) for name in "ab"
    ]
    skewed_key = F.when(F.col("key") % 3 == 1, hot_key).otherwise(F.col("key"))
    input_dfs[hot_side] = input_dfs[hot_side].withColumn("key", skewed_key)
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: 1_500}):
        assert [key.value for key in skew.find_hot_keys(input_dfs, "key")] == [hot_key]
        partition_counts_df = (
            left_join(input_dfs[0], input_dfs[1:], "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 25_000


def make_duplicate_key_dfs(spark, num_keys, rows_per_key):
    key = (F.col("id") % num_keys).cast("int").alias("key")
    return [
        spark.range(num_keys * count).select(key, F.col("id").alias(f"value_{side}"))
        for side, count in enumerate(rows_per_key)
    ]


def test_all_high_fanout_keys_are_detected(spark):
    hot_keys = skew.find_hot_keys(
        make_duplicate_key_dfs(spark, 100, (40, 40, 20_000)), "key"
    )
    assert sorted(hot_keys) == [(key, [40, 40, 20_000]) for key in range(100)]


def test_high_fanout_key_is_distributed_across_partitions(spark):
    base_df, *other_dfs = make_duplicate_key_dfs(spark, 1, (40, 40, 1_000))
    partition_counts_df = (
        left_join(base_df, other_dfs, "key").groupBy(F.spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 1_600_000
    assert max_partition_rows < total_rows / 3


@pytest.mark.parametrize(
    ("threshold", "is_hinted"), [("7k", False), ("8KB", True), (-1, False)]
)
def test_lookup_is_broadcast_only_within_threshold(spark, capsys, threshold, is_hinted):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup_join(spark.range(9), spark.range(1_000), "id").explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted


def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, inputs):
    left_df, right_df, _ = inputs
    sc = spark.sparkContext
    joined_rdd = left_join(left_df, [right_df], "key").rdd
    first_half = sc.runJob(joined_rdd, list, range(4))
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = sc.runJob(joined_rdd, list, range(4, joined_rdd.getNumPartitions()))
    assert_rows(left_df.join(right_df, "key", "left"), first_half + second_half)
