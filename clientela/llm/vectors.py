"""Shared vector search utilities: input filtering, sharded search and top-k selection.

An embedding table has an integer ``vec_id`` and a numeric array ``embedding``. When vectors differ
in length, the shorter ones are treated as zero-padded.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.arrays import list_view, lengths_to_parent_indices, concat_ranges
from clientela.operators.skew import get_shuffle_partitions
from clientela.sources.scratch import materialize

_TASKS_PER_PARTITION = 4


class VectorCollection(NamedTuple):
    """A materialized table (unique ``row``, ``vec_id``, ``vector``, ``is_query``) and its sizes."""

    rows: DataFrame
    size: int
    queries: int
    width: int


def filter_finite_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``is_query`` for finite vectors with a non-null id."""
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.where(F.col("vec_id").isNotNull() & is_finite)


def squared_norm(vector_col: str) -> Column:
    """Return the squared L2 norm of a vector column."""
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x * x)


def materialize_vectors(vectors: DataFrame) -> VectorCollection:
    """Assign row ids and materialize the result so the ids are stable across task retries."""
    indexed_df = materialize(vectors.withColumn("row", F.monotonically_increasing_id()))
    num_rows, num_queries, dim = indexed_df.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    return VectorCollection(indexed_df, num_rows, num_queries, dim or 1)


def as_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padded to ``dim`` columns."""
    values, offsets = list_view(vectors.combine_chunks())
    if len(values) == len(vectors) * dim:
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[
        lengths_to_parent_indices(np.diff(offsets)), concat_ranges(0, np.diff(offsets))
    ] = values
    return matrix


def assign_partition(num_rows: int, rows_per_partition: int) -> tuple[Column, int]:
    """Return a hash partition id column and the partition count for a target partition size."""
    num_partitions = max(1, math.ceil(num_rows / rows_per_partition))
    return F.pmod(F.xxhash64("row"), F.lit(num_partitions)).cast("int"), num_partitions


def search_cells(
    candidates: DataFrame,
    shards: range,
    queries: DataFrame,
    num_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of candidate ``shard`` in ``shards`` and query ``block``."""

    def explode_range(ids: range) -> Column:
        return F.explode(F.sequence(F.lit(ids[0]), F.lit(ids[-1])))

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_fn(shard, block) if len(shard) and len(block) else pa.table({})

    # Cells are small in bytes but compute-heavy, so AQE must not coalesce their partitions.
    max_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(candidates.sparkSession)
    partitioning = min(len(shards) * num_blocks, max_tasks), "shard", "block"
    in_range_df = candidates.where(F.col("shard").between(shards[0], shards[-1]))
    left = in_range_df.withColumn(
        "block", explode_range(range(num_blocks))
    ).repartition(*partitioning)
    # Both sides derive from the same table, so re-alias the columns to avoid an ambiguous cogroup.
    right = (
        queries.toDF(*queries.columns)
        .withColumn("shard", explode_range(shards))
        .repartition(*partitioning)
    )
    return (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInArrow(
            search_cell, f"query long, query_id long, vec_id long, score {score_type}"
        )
    )


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores with their ``rank``, breaking ties by lowest ``vec_id``."""
    window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def build_neighbour_table(
    block: pa.Table,
    query_indices: np.ndarray,
    neighbour_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    """Build the search result table for the queries at ``query_indices`` in ``block``."""
    query_cols = {
        "query": block["row"].take(query_indices),
        "query_id": block["vec_id"].take(query_indices),
    }
    return pa.table(query_cols | {"vec_id": neighbour_ids, "score": scores})
