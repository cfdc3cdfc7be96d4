"""Approximate inner-product search using multi-index hashing and exact reranking.

Each vector is quantised to a learned binary code. Each shard indexes its codes, retrieves the
candidates within a Hamming radius of the query code, and reranks them using the original vectors.
The radius is calibrated on the exact neighbours of a query sample, found by brute force over all
rows. This maintains recall on any dataset, while the speedup depends on the data distribution.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import Batches, lengths_to_parent_indices
from clientela.llm.hamming import CODE_BITS, BinaryQuantiser, MultiIndex
from clientela.llm.vectors import (
    VectorCollection,
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    build_neighbour_table,
    assign_partition,
    search_cells,
    squared_norm,
    materialize_vectors,
)
from clientela.operators.frames import create_local_df, union_by_name
from clientela.sources.scratch import materialize

_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _sample_vectors(vectors_df: DataFrame, sample_size: int) -> pa.Table:
    return (
        vectors_df.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    )


def calibrate_radius(
    collection: VectorCollection,
    quantiser: BinaryQuantiser,
    k: int,
    recall: float,
    trial_queries: int,
) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` on a sample of queries."""
    query_sample = _sample_vectors(collection.rows.where("is_query"), trial_queries)
    dim = collection.width
    queries = as_matrix(query_sample["vector"], dim)
    query_row_ids = query_sample["row"].to_numpy()
    query_codes = quantiser.query_codes(queries)

    def search_brute_force(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            vectors = as_matrix(pa.chunked_array([batch["vector"]]), dim)
            scores = queries @ vectors.T
            scores[query_row_ids[:, None] == batch["row"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(batch)) - 1)[:, :k]
            query_idx = np.indices(top_k.shape)[0].ravel()
            row_idx = top_k.ravel()
            distance = np.bitwise_count(
                query_codes[query_idx] ^ quantiser.candidate_codes(vectors)[row_idx]
            )
            columns = [
                query_idx,
                batch["vec_id"].take(row_idx),
                scores[query_idx, row_idx],
                distance.astype(int),
            ]
            yield pa.record_batch(columns, ["query", "vec_id", "score", "distance"])

    schema = "query long, vec_id long, score double, distance long"
    scored_df = collection.rows.mapInArrow(search_brute_force, schema).where(
        F.col("score") > -math.inf
    )
    distances = (
        top_k_per_query(scored_df, k)
        .select("distance")
        .toArrow()["distance"]
        .to_numpy()
    )
    return int(np.quantile(distances, recall, method="higher"))


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    quantiser: BinaryQuantiser,
    radius: int,
    k: int,
    min_candidates: int,
) -> pa.Table:
    """Return the top ``k`` per query, expanding the radius until ``min_candidates`` rows match."""
    dim = len(quantiser.mean) - 1
    vectors = as_matrix(shard["vector"], dim)
    queries = as_matrix(query_block["vector"], dim)
    vec_ids = shard["vec_id"].to_numpy()
    row_ids = shard["row"].to_numpy()
    index = MultiIndex(quantiser.candidate_codes(vectors))

    def find_top_k(
        query: np.ndarray, query_code: int, query_row_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for search_radius in range(radius, CODE_BITS + 1):
            candidates = index.within(query_code, search_radius)
            if (
                len(candidates := candidates[row_ids[candidates] != query_row_id])
                >= min_candidates
            ):
                break
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        if len(candidates) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
        return vec_ids[candidates[top_k]], scores[top_k]

    query_codes = quantiser.query_codes(queries).tolist()
    neighbour_ids, scores = zip(
        *map(find_top_k, queries, query_codes, query_block["row"].to_numpy())
    )
    query_idx = lengths_to_parent_indices(np.array([len(ids) for ids in neighbour_ids]))
    return build_neighbour_table(
        query_block, query_idx, np.concatenate(neighbour_ids), np.concatenate(scores)
    )


def approximate_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 4_096,
    trial_queries: int = 256,
    shard_rows: int = 32_768,
    block_rows: int = 1_024,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each ``is_query`` row.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``, excluding self-matches and
    breaking ties by ascending ``vec_id``. The quantiser is fitted on ``sample_rows`` vectors, and
    the radius is calibrated for ``recall`` on ``trial_queries`` queries. Every row is indexed.
    Queries with fewer than ``k`` candidates are retried with a larger radius, so each returns
    ``k`` rows, or all other rows if fewer exist.

    Rows are excluded if the id or vector is null, a component is null or non-finite, or the
    squared norm is zero or overflows. Rows with duplicate ids are treated as separate queries and
    candidates. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    vectors_df = filter_finite_vectors(embeddings, is_query).withColumn(
        "square", squared_norm("vector")
    )
    collection = materialize_vectors(
        vectors_df.where((F.col("square") > 0) & (F.col("square") < math.inf))
    )
    if not collection.queries or collection.size < 2:
        return create_local_df(embeddings.sparkSession, (), _NEIGHBOUR_SCHEMA)
    max_norm = math.sqrt(collection.rows.agg(F.max("square")).first()[0])
    sample = _sample_vectors(collection.rows, sample_rows)
    quantiser = BinaryQuantiser(as_matrix(sample["vector"], collection.width), max_norm)
    radius = calibrate_radius(collection, quantiser, k, recall, trial_queries)
    shard_col, num_shards = assign_partition(collection.size, shard_rows)

    def search_top_k(
        queries_df: DataFrame, num_queries: int, min_candidates: int
    ) -> DataFrame:
        block_col, num_blocks = assign_partition(num_queries, block_rows)
        candidates_df = search_cells(
            collection.rows.withColumn("shard", shard_col),
            range(num_shards),
            queries_df.withColumn("block", block_col),
            num_blocks,
            lambda shard, block: _search_shard(
                shard, block, quantiser, radius, k, min_candidates
            ),
            "double",
        )
        return top_k_per_query(candidates_df, k)

    queries_df = collection.rows.where("is_query")
    top_k_df = materialize(search_top_k(queries_df, collection.queries, 0))
    completed_df = top_k_df.where(F.col("rank") == min(k, collection.size - 1)).select(
        "query"
    )
    if num_incomplete := collection.queries - completed_df.count():
        retry_df = queries_df.join(completed_df.toDF("row"), "row", "left_anti")
        top_k_df = union_by_name(
            [
                top_k_df.join(completed_df, "query", "left_semi"),
                search_top_k(retry_df, num_incomplete, k),
            ]
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
