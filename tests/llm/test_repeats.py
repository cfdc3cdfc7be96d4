"""Suffix arrays and repeated-substring removal, verified against brute force."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientela.llm import repeats
from clientela.llm.queries import read_table, repeated_bytes
from clientela.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_remove_repeats(rows, min_length):
    """Yield each document's ID, byte length, maximal removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    result_rows = repeats.find_repeats(
        make_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept_bytes)
        for r in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, min_length))


def assert_suffix_and_lcp_arrays(symbols):
    text = bytes([*symbols, 0])
    array = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda i: text[i : i + 600]
    )
    predecessors, plcp = compute_permuted_lcp(array, suffix_array)
    pairs = [(text[i : i + 600], text[j : j + 600]) for i, j in enumerate(predecessors)]
    assert plcp[:-1].tolist() == [len(commonprefix(pair)) for pair in pairs[:-1]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, repetitions):
    assert_suffix_and_lcp_arrays(symbols * repetitions)


def test_sorts_suffixes_of_long_text_in_blocks():
    assert_suffix_and_lcp_arrays(
        (
            generate_text(60, 0)
            + generate_text(5_000, 1)
            + generate_text(60, 0)
            + "zzzz"
        ).encode()
    )


def test_handles_edge_cases_duplicates_and_passages_at_length_threshold(
    spark, as_if_large
):
    passage = generate_text(90, "passage")[:200]
    short_passage = generate_text(90, "short")[:199]
    original = generate_text(400, "original", "cc")
    split_passage = generate_text(90, "halves")[:300]
    texts = [
        *(f"<{passage}>", f"[{passage}]", f"<{short_passage}>", f"[{short_passage}]"),
        *(original, original, replace_random_words(original, 6, 1)),
        *(split_passage, split_passage[:150], split_passage[150:]),
        *(
            generate_text(50, "inside") + "|" + generate_text(50, "inside"),
            "ab" * 101,
            "ab" * 50,
            "y" * 200,
        ),
    ]
    assert_matches_brute_force(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(texts)], 200)


@pytest.mark.parametrize("size", [1, 12])
def test_random_two_letter_texts_match_brute_force_with_small_shards(spark, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(50)]
    assert_matches_brute_force(spark, rows, size, shard_bytes=300)


def test_line_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    line = generate_text(40, "line")[:190]
    original_unique_windows = repeats.unique_windows

    def unique_windows_with_memory_limit(shard, size):
        if shard["bytes"].nbytes > 40_000:
            raise MemoryError
        return original_unique_windows(shard, size)

    monkeypatch.setattr(repeats, "unique_windows", unique_windows_with_memory_limit)
    rows = [
        (n, generate_text(20, n) + line + generate_text(20, -n)) for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, 200, shard_bytes=8_000)


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    shared = generate_text(60, 1)
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cɩ{shared}èd"),
        (3, shared),
        (4, None),
        (5, "clean"),
    ]
    cleaned_df = repeats.remove_repeats(make_documents_df(spark, rows))
    assert cleaned_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "ab"), (2, "cd"), (4, None), (5, "clean")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_remove_repeats(
            rows, 200
        )
    ]
    assert_rows(repeated_bytes(spark, sample_dir), expected)
