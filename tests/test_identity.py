"""Tests for fuzzy matching and learned record linkage. All people and national IDs are synthetic."""

import random
from collections import Counter
from itertools import combinations, cycle

import pytest
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMERS
from clientela.identity import queries
from clientela.identity.linkage import (
    build_banded_attributes,
    compute_block_sizes,
    count_pairs_by_pattern,
    propose_merges,
)
from clientela.identity.matching import MATCH_ATTRIBUTES
from tests.compare import assert_rows, collect_rows
from tests.tables import make_records_df


def generate_person(rng):
    rut_body = str(rng.randrange(10**7, 10**8))
    checksum = sum(
        int(digit) * weight for digit, weight in zip(rut_body[::-1], cycle(range(2, 8)))
    )
    return [
        f"given {rng.randrange(60)}",
        f"family {rng.randrange(900)}",
        f"town {rng.randrange(25)}",
        f"{rut_body}-{'0123456789K'[-checksum % 11]}",
        f"{rng.randrange(1940, 2000)}-0{rng.randrange(1, 10)}-{rng.randrange(10, 29)}",
    ]


def generate_people_with_duplicates(n_people, n_duplicates):
    """Generate people and duplicates, each duplicate with one attribute changed and its code offset by ``n_people``."""
    rng = random.Random(1)
    people = [generate_person(rng) for _ in range(n_people)]
    for original in people[:n_duplicates]:
        duplicate = list(original)
        changed_index = rng.randrange(len(original))
        duplicate[changed_index] = rng.choice(
            [None, generate_person(rng)[changed_index]]
        )
        people.append(duplicate)
    return [(str(code), *attributes, None) for code, attributes in enumerate(people)]


def test_matches_similar_names_with_same_municipality_and_birth_date(
    spark, awkward_dir, as_if_large
):
    pairs_df = queries.similar_customer_pairs(spark, awkward_dir)
    assert_rows(pairs_df, [(1, 2, 0), (1, 3, 2), (2, 3, 2)])


def test_empty_input_returns_no_matches(spark, empty_dir):
    assert_rows(queries.similar_customer_pairs(spark, empty_dir), [])
    assert_rows(queries.learned_record_linkage(spark, empty_dir), [])


def test_agreement_pattern_counts_match_brute_force(spark):
    records_df = build_banded_attributes(
        make_records_df(spark, CUSTOMERS, generate_people_with_duplicates(150, 40))
    )
    people = set(collect_rows(records_df.select(*MATCH_ATTRIBUTES)))
    value_counts = [Counter(values) for values in zip(*people)]

    def get_agreement_band(left, right, counts):
        return (
            (counts[left].bit_length() + 1) // 2
            if left == right and left is not None
            else 0
        )

    expected = Counter(
        tuple(map(get_agreement_band, *pair, value_counts))
        for pair in combinations(people, 2)
    )
    assert count_pairs_by_pattern(records_df) == expected


def test_block_counting_sizes_partitions_by_record_count(spark):
    records_df = build_banded_attributes(
        make_records_df(spark, CUSTOMERS, generate_people_with_duplicates(400, 0))
    )
    block_sizes_df = compute_block_sizes(records_df, records_per_task=20)
    block_rows = collect_rows(block_sizes_df.withColumn("task", F.spark_partition_id()))
    blocks_per_task = Counter(row[-1] for row in block_rows)
    assert len(blocks_per_task) == 20
    assert max(blocks_per_task.values()) <= 20 * 2 ** len(MATCH_ATTRIBUTES)
    assert_rows(compute_block_sizes(records_df), [row[:-1] for row in block_rows])


def test_common_surname_raises_match_probability_less_than_rare_surname(spark):
    people = [list(row) for row in generate_people_with_duplicates(4_000, 300)]
    for row in people[1_000:1_106]:
        row[2] = "common"
    surnames = {-2: ("rare", "rare"), -4: ("common", "common"), -6: ("common", "other")}
    for code, pair in surnames.items():
        shared_fields = "town 1", None, f"1930-01-0{-code}", None
        people += [
            [str(code + n), f"name {code}", pair[n], *shared_fields] for n in (0, 1)
        ]
    merges_df = propose_merges(make_records_df(spark, CUSTOMERS, people), threshold=0.5)
    links = {row.id_a: row for row in merges_df.where("id_a < 0").collect()}
    assert "apellido" in links[-4].agree_on
    assert (
        links[-2].match_probability
        > links[-4].match_probability
        > links[-6].match_probability
    )


def generate_people_with_shared_attributes(n_people):
    """Generate distinct people with the same municipality and birth date."""
    rng = random.Random(2)
    people = (generate_person(rng) for _ in range(n_people))
    return [
        (str(10**6 + code), given_name, surname, "centro", rut, "1980-01-01", None)
        for code, (given_name, surname, _, rut, _) in enumerate(people)
    ]


@pytest.mark.parametrize("crowd", [0, 1_000])
def test_linkage_finds_duplicates_without_labels(spark, crowd):
    n_people, n_duplicates = 2_000, 150
    placeholder_rows = [
        (str(-code), "null", "", None, "0-0", "1900-01-01", None)
        for code in range(1, 30)
    ]
    customers = (
        generate_people_with_duplicates(n_people, n_duplicates)
        + placeholder_rows
        + generate_people_with_shared_attributes(crowd)
    )
    merges_df = propose_merges(make_records_df(spark, CUSTOMERS, customers))
    predicted_pairs = set(collect_rows(merges_df.select("merge_into", "id_b")))
    true_pairs = {(code, code + n_people) for code in range(n_duplicates)}
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
