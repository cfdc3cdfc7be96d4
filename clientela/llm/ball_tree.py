"""Exact top-k inner-product search using branch and bound over one ball tree per shard.

Scores within a node are bounded above by <query, centre> + |query| * radius. Each query visits the
child with the higher bound first and prunes nodes whose bound is below its current kth score.
Shards are searched in waves of increasing size, each seeded with the kth scores found so far.
See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", KDD 2012.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.vectors import (
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    build_neighbour_table,
    assign_partition,
    search_cells,
    squared_norm,
    materialize_vectors,
)
from clientela.operators.frames import union_by_name
from clientela.sources.scratch import materialize

_WAVE_GROWTH_FACTOR = 8
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max
# Inner products below these limits are exact in doubles and longs, respectively.
_FITS_DOUBLE, _FITS_LONG = 2.0**52, 2.0**62
# Pad each radius by this fraction of (radius + |centre|) to absorb rounding error in the bounds.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A ball tree node over ``rows`` of a matrix, split in half along their widest direction."""

    def __init__(self, matrix: np.ndarray, rows: np.ndarray, leaf_rows: int):
        points = matrix[rows]
        self.rows = rows
        self.centre = points.mean(axis=0)
        self.children = ()
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        if len(rows) > leaf_rows:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            halves = np.array_split(
                rows[np.argsort(points @ (right_pivot - left_pivot))], 2
            )
            self.children = tuple(
                BallTreeNode(matrix, half, leaf_rows) for half in halves
            )


class TopKSearch:
    """Top-k search state for a block of queries that traverse one shard's tree as a batch."""

    def __init__(self, shard: pa.Table, block: pa.Table, width: int, k: int):
        self.vectors, self.queries = (
            as_matrix(table["vector"], width) for table in (shard, block)
        )
        self.vec_ids = shard["vec_id"].to_numpy()
        self.rows = shard["row"].to_numpy()
        self.own_rows, self.norms = block["row"].to_numpy(), np.linalg.norm(
            self.queries, axis=1
        )
        self.floors = block["floor"].fill_null(-_TOP_SCORE).to_numpy().copy()
        self.scores, self.ids = np.full((2, len(block), k), _NO_SCORE)
        self.vector_norms = np.linalg.norm(self.vectors, axis=1)
        self.scored = 0

    def _bounds(self, node: BallTreeNode, query_idx: np.ndarray) -> np.ndarray:
        bounds = (
            self.queries[query_idx] @ node.centre + self.norms[query_idx] * node.radius
        )
        return np.maximum(bounds, -_TOP_SCORE)

    def visit(self, node: BallTreeNode, query_idx: np.ndarray) -> None:
        """Search ``node`` for the given queries, pruning subtrees that cannot improve their top k."""
        if not len(query_idx):
            return
        if not node.children:
            self._scan(node.rows, query_idx)
            return
        left, right = node.children
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self.visit(
            left, query_idx[left_first & (left_bounds >= self.floors[query_idx])]
        )
        self.visit(right, query_idx[right_bounds >= self.floors[query_idx]])
        self.visit(
            left, query_idx[~left_first & (left_bounds >= self.floors[query_idx])]
        )

    def _products(self, rows: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        """Compute the queries' inner products with ``rows`` using the fastest exact arithmetic."""
        queries = self.queries[query_idx]
        vectors = self.vectors[rows]
        norms = self.norms[query_idx], self.vector_norms[rows]
        if norms[0].max() * norms[1].max() < _FITS_DOUBLE:
            return (queries @ vectors.T).astype(np.int64)
        left, right = (
            m.clip(-_FITS_LONG, _FITS_LONG).astype(np.int64) for m in (queries, vectors)
        )
        scores = left @ right.T
        for query, row in np.argwhere(np.outer(*norms) >= _FITS_LONG):
            exact_score = sum(
                int(a) * int(b) for a, b in zip(queries[query], vectors[row])
            )
            scores[query, row] = min(max(exact_score, -_TOP_SCORE), _TOP_SCORE)
        return scores

    def _scan(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        scores = self._products(rows, query_idx)
        scores[self.own_rows[query_idx, None] == self.rows[rows]] = _NO_SCORE
        self.scored += scores.size
        k = self.scores.shape[1]
        thresholds = self.floors[query_idx]
        if (
            len(rows) > k
            and (exceeds_k := (scores >= thresholds[:, None]).sum(axis=1) > k).any()
        ):
            thresholds[exceeds_k] = np.partition(scores[exceeds_k], -k)[:, -k]
        query, column = np.nonzero(scores >= thresholds[:, None])

        updated = query_idx[np.unique(query)]
        query_keys = np.concatenate([updated.repeat(k), query_idx[query]])
        merged_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query, column]]
        )
        merged_ids = np.concatenate(
            [self.ids[updated].ravel(), self.vec_ids[rows[column]]]
        )
        order = np.lexsort((merged_ids, ~merged_scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantise each component x to floor(scale * x), dropping rows whose bounds could overflow."""

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < _FITS_DOUBLE, F.floor(x).cast("double")).otherwise(x)

    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: x * scale))
    valid_vectors = scaled.where(squared_norm("vector") < 2.0**1000)
    return valid_vectors.withColumn("vector", F.transform("vector", safe_floor))


def exact_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: float = 1024,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` other rows by inner product for each row matching ``is_query``.

    Components are quantised to floor(``scale`` * x), so scores are exact integers. Scores that
    overflow a long are clamped to +/-(2^63 - 1). The output columns are ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties are broken by ascending ``vec_id``. ``shard_rows``,
    ``block_rows`` and ``leaf_rows`` bound task memory and do not affect the result.

    A row is excluded if its id or vector is null, a component is null or non-finite, or its scaled
    norm is at least 2^500, far beyond the float32 range. Empty vectors are treated as zero vectors.
    Rows with duplicate ids remain separate queries and candidates. Other columns are ignored, and
    empty input produces empty output.
    """
    collection = materialize_vectors(
        _quantise_vectors(filter_finite_vectors(embeddings, is_query), scale)
    )
    shard_expr, num_shards = assign_partition(collection.size, shard_rows)
    block_expr, num_blocks = assign_partition(collection.queries, block_rows)
    candidates = collection.rows.withColumn("shard", shard_expr)
    queries = collection.rows.where("is_query").withColumn("block", block_expr)
    width = collection.width

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        state = TopKSearch(shard, block, width, k)
        state.visit(
            BallTreeNode(state.vectors, np.arange(len(shard)), leaf_rows),
            np.arange(len(block)),
        )
        is_hit = state.scores > _NO_SCORE
        return build_neighbour_table(
            block, is_hit.nonzero()[0], state.ids[is_hit], state.scores[is_hit]
        )

    wave = range(1)
    wave_queries = queries.withColumn("floor", F.lit(None).cast("bigint"))
    top_k = top_k_per_query(
        search_cells(candidates, wave, wave_queries, num_blocks, search, "long"), k
    )
    while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH_FACTOR, num_shards)):
        top_k = materialize(top_k)
        thresholds = (
            top_k.where(F.col("rank") == k)
            .select("query", "score")
            .toDF("row", "floor")
        )
        wave_queries = queries.join(thresholds, "row", "left")
        wave_results = search_cells(
            candidates, wave, wave_queries, num_blocks, search, "long"
        )
        top_k = top_k_per_query(union_by_name([top_k.drop("rank"), wave_results]), k)
    return top_k.select("query_id", "rank", "vec_id", "score")
