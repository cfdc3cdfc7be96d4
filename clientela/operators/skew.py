"""Detection of hot keys, which produce too many rows for one task.

For joins that can fan out, keys are counted exactly: a few dozen rows in one input can make a key
hot, and sampling would miss them. For lookup joins, a hot key has enough rows to be found by
sampling. Either way, the counts only affect how work is partitioned.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators.frames import union_by_name

# A key is hot when its output row count exceeds this session setting.
HOT_KEY_ROWS_SETTING = "spark.clientela.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# The hot key list is broadcast, so it is capped at this size or ten per shuffle partition,
# whichever is larger. Any key beyond the cap produces under a tenth of an average task's rows.
MAX_HOT_KEYS = 10_000
HOT_KEYS_PER_PARTITION = 10
# Expected number of sampled rows for a key at the hot key threshold (single input only).
_SAMPLES_PER_HOT_KEY = 1_000


class HotKey(NamedTuple):
    """A key's value and its row count in each input, or 1 where the key is absent."""

    value: object
    rows: list[float]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions_setting = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(initial_partitions_setting, None) or default_partitions)


def find_hot_keys(inputs: Sequence[DataFrame], key: str) -> list[HotKey]:
    """Find keys that produce too many rows when the other inputs are left-joined to the first.

    A count above 1 guarantees that the input has the key. Null keys count only in the first input.
    """
    spark = inputs[0].sparkSession
    threshold, key_dfs, sample_fraction = (
        hot_key_rows(spark),
        [df.select(key) for df in inputs],
        1.0,
    )
    if len(key_dfs) == 1 and threshold > _SAMPLES_PER_HOT_KEY:
        sample_fraction = _SAMPLES_PER_HOT_KEY / threshold
        key_dfs = [key_dfs[0].sample(sample_fraction, seed=0)]

    tagged_keys = union_by_name(
        df.withColumn("side", F.lit(side)) for side, df in enumerate(key_dfs)
    )
    counts = [
        F.greatest(F.count_if(F.col("side") == side) / sample_fraction, F.lit(1.0))
        for side in range(len(key_dfs))
    ]
    hot_keys = (
        tagged_keys.where(F.col(key).isNotNull() | (F.col("side") == 0))
        .groupBy(key)
        .agg(F.array(counts).alias("rows"), math.prod(counts).alias("joined"))
        .where(F.col("joined") > threshold)
        .orderBy(F.desc("joined"))
        .limit(
            max(MAX_HOT_KEYS, HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark))
        )
    )
    return [HotKey(row[key], row["rows"]) for row in hot_keys.toArrow().to_pylist()]
