"""Equi-joins that handle key skew in any input.

Adaptive query execution cannot split the right side of a left join, or a join whose input is
another join or an aggregate. It also measures skew by input bytes rather than output rows. These
joins detect hot keys first and fall back to plain Spark joins if there are none.

Each hot key gets a salt grid with one dimension per input. A row is assigned one salt in its own
dimension and replicated across the others, so every combination of rows joins in exactly one grid
cell. All other keys have a single cell. The inputs are then shuffled once, by cell.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from clientela.operators.frames import create_local_df
from clientela.operators.skew import (
    HotKey,
    hot_key_rows,
    find_hot_keys,
    get_shuffle_partitions,
)

_CELLS_PER_PARTITION = 4
_CELL_COLUMN = "_cell"
_JOIN_KEY_COLUMN = "_key"


def left_join(
    base: DataFrame, others: Sequence[DataFrame], key: str, piece: str | None = None
) -> DataFrame:
    """Left-join each of ``others`` to ``base`` on ``key``.

    Duplicate keys multiply rows. Rows of ``base`` with a null key are kept but never match. If
    given, ``piece`` names an output column holding each row's salt cell number, which downstream
    steps can use to split hot keys too.
    """
    return _skew_aware_join(
        base, others, key, "left", find_hot_keys([base, *others], key), piece=piece
    )


def inner_join(base: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner-join two DataFrames on ``key``. Null keys never match."""
    return _skew_aware_join(
        base, [other], key, "inner", find_hot_keys([base, other], key)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per key.

    The table is broadcast if it is within the session's threshold; ``materialize`` it first so its
    size is known. Otherwise both sides are shuffled and hot keys in ``rows`` are salted. Composite
    keys must not contain nulls.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)
    if isinstance(on, list):
        rows, lookup_df = (
            df.withColumn(_JOIN_KEY_COLUMN, F.struct(on)) for df in (rows, lookup_df)
        )
        return lookup_join(rows, lookup_df.drop(*on), _JOIN_KEY_COLUMN, how).drop(
            _JOIN_KEY_COLUMN
        )
    hot_keys = [
        HotKey(value, [*counts, 1]) for value, counts in find_hot_keys([rows], on)
    ]
    return _skew_aware_join(rows, [lookup_df], on, how, hot_keys, can_multiply=False)


def keep_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys`` (left semi join)."""
    return lookup_join(rows, keys.select(key).distinct(), key, "left_semi")


def drop_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or not in ``keys`` (left anti join)."""
    return lookup_join(rows, keys.select(key).distinct(), key, "left_anti")


def _skew_aware_join(
    base: DataFrame,
    others: Sequence[DataFrame],
    key: str,
    how: str,
    hot_keys: Sequence[HotKey],
    can_multiply: bool = True,
    piece: str | None = None,
) -> DataFrame:
    others = [other.where(F.col(key).isNotNull()) for other in others]
    if not hot_keys:
        joined = reduce(lambda rows, other: rows.join(other, key, how), others, base)
        return joined.withColumn(piece, F.lit(0)) if piece else joined

    spark = base.sparkSession
    salt_count_cols = [f"_slices_{side}" for side in range(1 + len(others))]
    grids = _build_salt_grids(
        spark, hot_keys, base.schema[key].dataType, salt_count_cols
    )
    joined = _assign_salt_cells(base, key, grids, salt_count_cols, 0)
    if can_multiply:
        # An explicit partition count stops AQE from coalescing cells whose input is small in bytes.
        joined = joined.repartition(get_shuffle_partitions(spark), _CELL_COLUMN)
    for side, other in enumerate(others, start=1):
        salted = _assign_salt_cells(other, key, grids, salt_count_cols, side).drop(
            key, *salt_count_cols
        )
        right = salted.withColumnRenamed(_CELL_COLUMN, "_partner")
        joined = joined.join(right, F.col(_CELL_COLUMN) == F.col("_partner"), how)
        if how == "left":
            # A key salted on this side is known to match, so drop unmatched rows from empty cells.
            joined = joined.where(
                F.col("_partner").isNotNull() | (F.col(salt_count_cols[side]) == 1)
            )
        joined = joined.drop("_partner")
    if piece:
        joined = joined.withColumn(piece, _extract_cell_number(base, key))
    return joined.drop(_CELL_COLUMN, *salt_count_cols)


def _parse_size_bytes(size: str) -> float:
    """Parse a Spark size string, such as '256k', '1.5 GiB' or '-1', into bytes."""
    number, unit = re.match(
        r"\s*(-?[\d.]+(?:e\+\d+)?)\s*([kmgtpe]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** ("kmgtpe".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    spark = df.sparkSession
    [(plan,)] = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=df).collect()
    size = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)[1]
    return _parse_size_bytes(size) <= _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _build_salt_grids(
    spark: SparkSession,
    hot_keys: Sequence[HotKey],
    key_type: DataType,
    salt_count_cols: list[str],
) -> DataFrame:
    """Return one row per hot key with the number of salts for each input."""
    rows_per_cell = hot_key_rows(spark)
    max_cells = get_shuffle_partitions(spark) * _CELLS_PER_PARTITION
    rows = [
        (key, *_compute_salt_counts(counts, rows_per_cell, max_cells))
        for key, counts in hot_keys
    ]
    fields = [
        StructField("_hot_key", key_type),
        *(StructField(c, IntegerType()) for c in salt_count_cols),
    ]
    return create_local_df(spark, rows, StructType(fields))


def _compute_salt_counts(
    row_counts: Sequence[float], rows_per_cell: int, max_cells: int
) -> list[int]:
    """Return the number of salts for each input.

    Doubles the salt count of the input with the most rows per salt until a cell's output fits
    ``rows_per_cell`` or the grid reaches ``max_cells``.
    """
    salt_counts = [1] * len(row_counts)
    while math.prod(salt_counts) < max_cells:
        rows_per_salt = [
            count / num_salts for count, num_salts in zip(row_counts, salt_counts)
        ]
        if math.prod(rows_per_salt) <= rows_per_cell:
            break
        salt_counts[rows_per_salt.index(max(rows_per_salt))] *= 2
    return salt_counts


def _assign_salt_cells(
    rows: DataFrame, key: str, grids: DataFrame, salt_count_cols: list[str], side: int
) -> DataFrame:
    """Salt each row and replicate it to its cells, numbered with one mixed-radix digit per input.

    The salt depends on the row's content and partition, never on row order or randomness. This
    still spreads out duplicate rows, and a retried task assigns the same cells.
    """
    num_salts = F.col(salt_count_cols[side])
    inner_size = math.prod(map(F.col, salt_count_cols[:side]), start=F.lit(1))
    outer_size = math.prod(map(F.col, salt_count_cols[side + 1 :]), start=F.lit(1))
    row_hash = F.hash(F.spark_partition_id(), rows["*"])
    salt = F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    replica = F.col("_copy")
    cell_number = (
        replica % inner_size
        + salt * inner_size
        + (replica - replica % inner_size) * num_salts
    )
    return (
        rows.join(F.broadcast(grids), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        .fillna(1, salt_count_cols)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), inner_size * outer_size - 1))
        )
        .withColumn(_CELL_COLUMN, _cell_id(rows, key, cell_number))
        .drop("_hot_key", "_copy")
    )


def _cell_id(rows: DataFrame, key: str, cell_number: Column) -> Column:
    """Combine a key and cell number into one value. Integer keys use a long for faster sorting."""
    if rows.schema[key].dataType != IntegerType():
        return F.struct(F.col(key).alias("key"), cell_number.alias("number"))
    return F.shiftleft(cell_number.cast("bigint"), 33) + F.coalesce(key, F.lit(2**32))


def _extract_cell_number(rows: DataFrame, key: str) -> Column:
    if rows.schema[key].dataType != IntegerType():
        return F.col(_CELL_COLUMN)["number"]
    return F.shiftright(F.col(_CELL_COLUMN) + 2**31, 33).cast("int")
