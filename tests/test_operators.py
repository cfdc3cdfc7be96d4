"""Tests comparing the generic operators with brute-force results on seeded random data."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clientela.operators import similarity
from clientela.operators.components import connected_components
from clientela.operators.frames import create_local_df
from clientela.operators.ordered import BlockedWindow, top_n_per_group, last_per_group
from clientela.operators.parallel import run_in_parallel
from clientela.operators.quantiles import exact_quantiles
from clientela.operators.similarity import near_pairs
from clientela.sources.scratch import materialize
from tests.compare import assert_rows, collect_rows


def test_first_and_last_per_group(spark):
    df = create_local_df(
        spark, [(1, 2), (1, 1), (1, 3), (None, 5), (None, 4)], "g int, at int"
    )
    assert_rows(top_n_per_group(df, ["g"], ["at"]), [(1, 1), (None, 4)])
    assert_rows(last_per_group(df, ["g"], ["at"]), [(1, 3), (None, 5)])


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        (BlockedWindow.with_total_before, lambda values, i: sum(values[:i])),
        (BlockedWindow.with_previous, lambda values, i: [None, *values][i]),
        (BlockedWindow.with_next, lambda values, i: [*values, None][i + 1]),
    ],
)
def test_blocked_window_propagates_values_across_blocks(spark, step, expected):
    rng = random.Random(1)
    groups = {size: sorted(rng.sample(range(-50, 50), size)) for size in (1, 5, 60)}
    rows = [
        (group, value, expected(values, i))
        for group, values in groups.items()
        for i, value in enumerate(values)
    ]
    window = BlockedWindow(["g"], ["value"], F.floor(F.col("value") / 7))
    df = create_local_df(spark, [row[:2] for row in rows], "g int, value int")
    assert_rows(step(window, df, F.col("value"), "result"), rows)


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [5],
        "ties": [0] * 50 + [1, 2],
        "one bin": [10**9 + rng.randrange(999) for _ in range(202)],
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randrange(9)) for _ in range(501)],
    }
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(len(values) * p) - 1]
                for p in probabilities.values()
            ),
        )
        for group, values in groups.items()
    ]
    df = create_local_df(spark, rows, "g string, value bigint")
    assert_rows(exact_quantiles(df, "g", "value", probabilities), expected)


@pytest.mark.parametrize("edges_per_task", [30, 1_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, edges_per_task
):
    nodes = random.Random(3).sample(range(-500, 500), 305)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:303]
    pair = nodes[303:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
        *[pair, pair[::-1]],
    ]
    expected = [
        (n, min(component), len(component))
        for component in (chain, star, cycle, pair)
        for n in component
    ]
    edges_df = create_local_df(spark, edges, "a int, b int")
    assert_rows(connected_components(edges_df, edges_per_task), expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("bucket_rows", [4, 1_000])
def test_near_pairs_finds_all_matches_regardless_of_block_size(spark, bucket_rows):
    rng = random.Random(4)

    def make_random_text():
        suffix = "".join(rng.choices("abñ\U0001f600", k=rng.randrange(7)))
        return rng.choice(["", "maría "]) + suffix

    rows = [
        (rng.randrange(200), rng.choice("xxxxy"), make_random_text())
        for _ in range(260)
    ]
    expected = {}
    for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
        sorted(rows), 2
    ):
        if (
            id_a != id_b
            and block_a == block_b
            and (distance := edit_distance(text_a, text_b)) <= 2
        ):
            expected[id_a, id_b] = min(distance, expected.get((id_a, id_b), distance))
    df = create_local_df(spark, rows, "id int, block string, text string")
    assert_rows(near_pairs(df, bucket_rows), [(*ids, d) for ids, d in expected.items()])


@pytest.mark.parametrize("shape", ["{varied}{0}{1}", "{same}{0}{1}", "{0}{same}{1}"])
def test_near_pairs_bounds_intermediate_rows_for_long_common_substrings(
    spark, monkeypatch, shape
):
    rng, materialized_dfs = random.Random(5), []
    common_parts = {
        "varied": "".join(rng.choices("abcdefg ", k=210)),
        "same": "a" * 100,
    }
    affix_pairs = [
        ["".join(rng.choices("abcd", k=3)) for _ in "ab"] for _ in range(200)
    ]
    rows = [
        (n, "x", shape.format(*affixes, **common_parts))
        for n, affixes in enumerate(affix_pairs)
    ]
    input_df = create_local_df(spark, rows, "id int, block string, text string")

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    all_pairs_df = input_df.join(
        input_df.toDF("id_b", "block", "other"), "block"
    ).where("id < id_b")
    expected_df = all_pairs_df.selectExpr(
        "id", "id_b", "levenshtein(text, other) AS d"
    ).where("d <= 2")
    assert_rows(near_pairs(input_df), collect_rows(expected_df))
    assert (
        sum(df.count() for df in materialized_dfs)
        < 25 * len(rows) + expected_df.count()
    )


def test_parallel_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: results.append(6 // n), [0, 1, 2, 3, 6])
    assert sorted(results) == [1, 2, 3, 6]
