"""Update only the table partitions affected by a delivery or batch.

Customer tables are range-partitioned by customer key. Keys are assigned sequentially, so new
records tend to fall in a few ranges, whereas hash partitioning would touch every partition.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY
from clientela.operators.frames import union_by_name
from clientela.operators.key_sets import get_word_start_keys
from clientela.sources.lake import Lake, Partition, Table

KEY_RANGE = "key_range"
BATCH = "batch_id"
# Boolean column that marks the rows for ``delete_rows`` to remove.
DELETE_FLAG = "_goes"
# Optional column that splits the rows of a hot key across multiple write tasks.
SPLIT_ID = "_piece"
# 2**17 keys per range gives 32,768 ranges of 32-bit keys, plus one for null.
_RANGE_BITS = 17
NULL_KEY_RANGE = 2 ** (31 - _RANGE_BITS)


def with_key_range(df: DataFrame, key: Column | str = CUSTOMER_KEY) -> DataFrame:
    """Add the key range partition column."""
    key_range = F.coalesce(F.shiftright(key, _RANGE_BITS), F.lit(NULL_KEY_RANGE))
    return df.withColumn(KEY_RANGE, key_range)


def filter_key_ranges(df: DataFrame, ranges: set[int]) -> DataFrame:
    """Filter to the given key ranges, or return all rows if there is no key range column."""
    return df.where(F.col(KEY_RANGE).isin(ranges)) if KEY_RANGE in df.columns else df


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the id of the source batch as a column."""
    return df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))


def get_affected_partitions(df: DataFrame, partition_column: str) -> set[int]:
    """Collect the distinct partition values. Every partition column has bounded cardinality."""
    return set(df.agg(F.collect_set(partition_column)).first()[0])


def get_key_ranges(packed_keys: DataFrame) -> set[int]:
    """Return the key ranges that contain the packed keys."""
    return get_affected_partitions(
        with_key_range(get_word_start_keys(packed_keys, CUSTOMER_KEY)), KEY_RANGE
    )


def partition_filter(table: Table, partitions: Iterable[Partition]) -> Column:
    """Build a predicate that matches the given partitions and enables partition pruning."""
    partition_key = F.concat_ws(
        "/", *(F.col(name).cast("string") for name in table.partition_by)
    )
    return partition_key.isin(["/".join(map(str, values)) for values in partitions])


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance to avoid small files while still splitting large partitions across tasks."""
    return df.hint("rebalance", *columns) if columns else df


def rebalance_by_key_range(
    df: DataFrame, key: Column | str = CUSTOMER_KEY
) -> DataFrame:
    """Add the key range column and rebalance by it for a partitioned write."""
    columns = [KEY_RANGE, SPLIT_ID] if SPLIT_ID in df.columns else [KEY_RANGE]
    return rebalance(with_key_range(df, key), *columns).drop(SPLIT_ID)


def publish_keyed(
    lake: Lake, layer: str, name: str, df: DataFrame, key: Column
) -> DataFrame:
    """Overwrite a customer table, range-partitioned if the lake or the existing table is."""
    table = lake.table(layer, name, KEY_RANGE)
    if not lake.by_range and table.stored_layout() != table.partition_by:
        return lake.table(layer, name).publish(df.drop(SPLIT_ID))
    if not table.exists():
        return table.create(rebalance_by_key_range(df, key)).drop(KEY_RANGE)
    return table.publish(with_key_range(df.drop(SPLIT_ID), key)).drop(KEY_RANGE)


def merge_into(
    table: Table, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge changes into a table, rewriting only the affected partitions.

    ``merge_fn`` takes the union of those partitions and the changes, and returns the new rows. It
    must be idempotent, since the stored rows may already include the changes after a restart.
    """
    partition_column = table.partition_by[0]
    partitions = get_affected_partitions(changes, partition_column)

    def merge_partitions() -> DataFrame:
        existing = table.read_partitions(changes.schema, partitions)
        return merge_fn(union_by_name([existing, changes]))

    if partitions:
        table.update(merge_partitions)


def delete_rows(table: Table, flagged: DataFrame) -> None:
    """Delete the rows where ``DELETE_FLAG`` is true, rewriting only the affected partitions.

    ``flagged`` must hold complete partitions with that column added, read from a table that
    needs no recovery.
    """
    affected_partitions = (
        flagged.where(F.col(DELETE_FLAG)).select(*table.partition_by).distinct()
    )
    if partitions := [tuple(values) for values in affected_partitions.collect()]:
        retained = flagged.where(
            partition_filter(table, partitions) & ~F.col(DELETE_FLAG).eqNullSafe(True)
        )
        table.update(lambda: retained.drop(DELETE_FLAG), partitions)
