"""Exact and approximate vector search, verified against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientela.llm import queries
from clientela.llm.ball_tree import BallTreeNode, TopKSearch, exact_neighbours
from clientela.llm.expected_sql import EXACT_TOP_NEIGHBOURS
from clientela.llm.hamming import MultiIndex
from clientela.llm.multi_index import approximate_neighbours
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.made_up import (
    generate_clustered_vectors,
    make_embeddings_df,
    make_invalid_vectors,
)

MAX_LONG = 2**63 - 1


def quantise_rows(rows):
    """Quantise vector components to Python integers, which cannot overflow."""
    return [
        (vec_id, np.array([math.floor(x * 1024) for x in v], object))
        for vec_id, v in rows
    ]


def brute_force_top_k(rows, query_step, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query in np.flatnonzero(ids % query_step == 0):
        scores = (vectors * vectors[query]).sum(axis=1).clip(-MAX_LONG, MAX_LONG)
        ranking = sorted(
            set(range(len(ids))) - {query}, key=lambda i: (-scores[i], ids[i])
        )
        yield from (
            (ids[query], rank, ids[i], scores[i])
            for rank, i in enumerate(ranking[:k], 1)
        )


def recall(actual, expected):
    ground_truth = {(query, vec_id): score for query, _, vec_id, score in expected}
    hits = [
        (ground_truth[q, vec_id], score)
        for q, _, vec_id, score in actual
        if (q, vec_id) in ground_truth
    ]
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)
    assert len(actual) == len(ground_truth)
    return len(hits) / len(ground_truth)


def every(step):
    return F.col("vec_id") % step == 0


@pytest.mark.parametrize("magnitude", [1, 100_000])
def test_multi_round_exact_search_handles_ties_and_edge_cases(spark, magnitude):
    rows = list(enumerate((generate_clustered_vectors(300, 6, 0) * magnitude).tolist()))
    rows += [(300 + n, rows[0][1]) for n in range(15)] + [rows[20], (400, [0.0] * 6)]
    edge_cases = [*make_invalid_vectors(6), (500, [1e30] * 6), (600, []), (610, [-2.0])]
    neighbours_df = exact_neighbours(
        make_embeddings_df(spark, rows + edge_cases),
        every(10),
        shard_rows=30,
        block_rows=20,
        leaf_rows=4,
    )
    padded = [*rows, (500, [1e30] * 6), (600, [0.0] * 6), (610, [-2.0, *[0.0] * 5])]
    assert_rows(neighbours_df, brute_force_top_k(quantise_rows(padded), 10, 10))


def test_large_magnitude_vectors_score_exactly_within_long_range(spark):
    vectors = [
        [1.0, 1.0],
        [9e9, 0.001],
        [3e38, -3e38],
        [-3e38, 0.0],
        [-3e38, 1.0],
        [0.0, 0.0],
    ]
    rows = list(enumerate(vectors))
    embeddings_df = make_embeddings_df(spark, [*rows, (6, [1e200, 0.0])])
    assert_rows(
        exact_neighbours(embeddings_df, every(1), leaf_rows=1),
        brute_force_top_k(quantise_rows(rows), 1, 10),
    )


def test_bounds_prune_candidates_and_shared_lower_bounds_prune_more():
    vectors = np.floor(generate_clustered_vectors(4_000, 8, 1) * 1024)
    shard = pa.table(
        {"row": range(4_000), "vec_id": range(4_000), "vector": vectors.tolist()}
    )

    def run_search(lower_bounds):
        search = TopKSearch(
            shard, shard[:50].append_column("floor", lower_bounds), 8, 10
        )
        search.visit(BallTreeNode(search.vectors, np.arange(4_000), 16), np.arange(50))
        return search

    baseline_search = run_search(pa.nulls(50, pa.int64()))
    bounded_search = run_search(pa.array(baseline_search.scores[:, 0]))
    assert bounded_search.scored < baseline_search.scored < 0.15 * 50 * 4_000


@pytest.mark.parametrize("size", [1, 300, 70_000])
def test_probing_finds_all_codes_within_hamming_radius(size):
    codes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    index = MultiIndex(codes)
    query = int(codes[0]) ^ 0b1001
    for radius in (0, 1, 2, 3, 7, 18, 25, 30, 64):
        expected = np.flatnonzero(np.bitwise_count(codes ^ np.uint64(query)) <= radius)
        assert index.within(query, radius).tolist() == expected.tolist()


@pytest.mark.parametrize(("width", "spread"), [(12, 0.3), (96, 0.3), (48, 30)])
def test_recall_on_clustered_and_unclustered_vectors(spark, width, spread):
    rows = list(enumerate(generate_clustered_vectors(1_500, width, 2, spread).tolist()))
    embeddings_df = make_embeddings_df(
        spark, [*rows, *make_invalid_vectors(width), (-100, [0.0] * width)]
    )
    neighbours_df = approximate_neighbours(
        embeddings_df, every(5), trial_queries=100, shard_rows=600, block_rows=200
    )
    assert recall(collect_rows(neighbours_df), brute_force_top_k(rows, 5, 20)) >= 0.9


@pytest.mark.parametrize("search", [exact_neighbours, approximate_neighbours])
def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(
    spark, search
):
    rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (1, [-1.0]),
    ]
    neighbours_df = search(make_embeddings_df(spark, rows), every(10))
    assert_rows(
        neighbours_df.drop("score"), [(0, 1, 3), (0, 2, 3), (0, 3, 7), (0, 4, 1)]
    )
    for insufficient_rows in ([], rows[:1], rows[1:]):
        assert_rows(search(make_embeddings_df(spark, insufficient_rows), every(10)), [])


def test_exact_and_approximate_search_on_sample_data(spark, sample_dir):
    exact_df = queries.exact_top_neighbours(spark, sample_dir)
    assert_matches_sql(exact_df, EXACT_TOP_NEIGHBOURS, sample_dir)
    rows = collect_rows(queries.read_table(spark, sample_dir, "embeddings"))
    approximate_rows = collect_rows(
        queries.approximate_top_neighbours(spark, sample_dir)
    )
    assert recall(approximate_rows, brute_force_top_k(rows, 20, 20)) >= 0.9
