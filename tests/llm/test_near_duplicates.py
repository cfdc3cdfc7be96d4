"""Near-duplicate grouping, verified against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clientela.llm.linking import find_spanning_edges
from clientela.llm.minhash import MinHashLSH, build_shingle_sets
from clientela.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from clientela.llm.queries import near_duplicate_groups, read_table
from clientela.operators.components import connected_components
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows, threshold):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    member_ids = [{rows[i][0] for i in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_groups_edge_cases_chains_and_pairs_at_threshold(spark):
    texts = [
        *("Short ONE", "short\tone\n", "short É", "short é"),
        *(make_numbered_words(0, 104), make_numbered_words(0, 84)),
        *(make_numbered_words(200, 304), make_numbered_words(200, 283)),
        *(
            make_numbered_words(1_000 + 9 * step, 1_104 + 9 * step)
            for step in range(12)
        ),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts), (None, "short one")]
    assert_rows(
        group_near_duplicates(make_documents_df(spark, rows)),
        brute_force_near_duplicates(rows, Fraction(4, 5)),
    )


def test_groups_cluster_near_threshold_across_blocks(spark, as_if_large):
    original = generate_text(300, "crowd")
    texts = [replace_random_words(original, n % 9, n) for n in range(120)]
    rows = list(
        enumerate(
            [*texts, *(replace_random_words(text, 2, text) for text in texts[::4])]
        )
    )
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), 0.85, block_rows=16
    )
    assert_rows(groups_df, brute_force_near_duplicates(rows, Fraction(85, 100)))


def test_comparisons_scale_linearly_for_large_component(spark):
    size = 6_000
    comparisons = spark.sparkContext.accumulator(0)

    def make_link_predicate(rows):
        nodes = rows["node"].to_numpy()

        def are_both_nonzero(left, right):
            comparisons.add(len(left))
            return nodes[left] * nodes[right] > 0

        return are_both_nonzero

    members_df = spark.range(size).selectExpr(
        "7L group", "id node", "1L weight", "0D remoteness"
    )
    edges_df = find_spanning_edges(
        members_df,
        members_df.selectExpr("node", "'' AS text"),
        make_link_predicate,
        200,
    )
    assert_rows(
        connected_components(edges_df).select("component", "size").distinct(),
        [(1, size - 1)],
    )
    assert comparisons.value < 5 * size


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text(104, "passage")
    original_plausible = MinHashLSH.plausible
    comparisons = spark.sparkContext.accumulator(0)

    def plausible_spy(lsh, rows):
        predicate = original_plausible(lsh, rows)
        return lambda left, right: comparisons.add(len(left)) or predicate(left, right)

    monkeypatch.setattr(MinHashLSH, "plausible", plausible_spy)
    # Rows in the first half match the passage itself but not each other; the rest match nothing.
    rows = [
        (n, f"{passage} {n} {generate_text(19 if n < 1_000 else 29, n)}")
        for n in range(2_000)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, [*rows, (2_000, passage)]), block_rows=100
    )
    expected = [(n, n if 1_000 <= n < 2_000 else 0) for n in range(2_001)]
    assert_rows(groups_df.drop("n_shingles"), expected)
    assert 0 < comparisons.value < 600 * len(rows)


def test_loaded_rows_scale_linearly_for_long_version_chain(spark, monkeypatch):
    original_confirmed = MinHashLSH.confirmed
    rows_loaded = spark.sparkContext.accumulator(0)

    def confirmed_spy(lsh, rows):
        rows_loaded.add(len(rows))
        return original_confirmed(lsh, rows)

    monkeypatch.setattr(MinHashLSH, "confirmed", confirmed_spy)
    # Every 500th step falls just below the similarity threshold, and one version has many near duplicates.
    starts = [9 * n + 3 * (n // 500) for n in range(1_500)]
    texts = [make_numbered_words(start, start + 104) for start in starts]
    rows = list(enumerate([*texts, *(f"{texts[700]} {n}" for n in range(40))]))
    groups_df = group_near_duplicates(make_documents_df(spark, rows), block_rows=16)
    expected = [(n, n - n % 500 if n < len(texts) else 500) for n, _ in rows]
    assert_rows(groups_df.drop("n_shingles"), expected)
    assert 0 < rows_loaded.value < MinHashLSH(0.8, 5, 1e-6).bands * len(rows)


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1.0), (40, 0.0)])
def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, surviving
):
    lsh = MinHashLSH(0.8, 1, 1e-6)
    pair_starts = np.arange(0, 1_000, 2)
    texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in pair_starts
        for size in (100, shared)
    ]
    signatures, bands = lsh.sketch(build_shingle_sets(pa.array(texts), 1))
    batch = pa.record_batch(
        {"signature": [signature.tobytes() for signature in signatures]}
    )
    assert lsh.plausible(batch)(pair_starts, pair_starts + 1).mean() == surviving
    assert (bands[pair_starts] == bands[pair_starts + 1]).any(
        axis=1
    ).mean() >= surviving


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(300, 1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 2, 1)),
        (3, replace_random_words(text, 2, 1)),
        (None, text),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[1], rows[4]])


def test_empty_input_returns_no_groups(spark):
    assert_rows(group_near_duplicates(make_documents_df(spark, [])), [])


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_near_duplicates(rows, Fraction(85, 100))
    ]
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)
