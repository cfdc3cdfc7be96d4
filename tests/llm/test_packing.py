"""Sequence packing emits every token exactly once, in full windows and load-balanced steps."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientela.llm.packing import (
    CONTEXT_SIZES,
    assemble_sequences,
    pack_documents,
    plan_steps,
)
from clientela.llm.queries import BYTE_TOKENIZER, packing_manifest, read_table
from clientela.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_rows, assert_same_table, collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack(df, **options):
    return pack_documents(df, resolve_tokenizer_path(BYTE_TOKENIZER), 1, **options)


def flatten_windows(steps):
    return [window for step in steps for device in step for window in device]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_places_each_token_once_and_pads_at_most_one_window(lengths):
    windows = flatten_windows(plan_steps(lengths, (4, 16, 32), devices=3))
    positions = [
        (piece.document, piece.start + offset)
        for window in windows
        for piece in window.pieces
        for offset in range(piece.length)
    ]
    assert sorted(positions) == [
        (doc, offset) for doc, size in enumerate(lengths) for offset in range(size)
    ]
    assert all(
        sum(piece.length for piece in w.pieces) + w.gap == w.size for w in windows
    )
    assert sum(window.gap != 0 for window in windows) <= 1


def test_fills_long_window_from_shorter_tier_and_keeps_remainder_in_short_window():
    windows = flatten_windows(plan_steps([24, 8, 5, 3], (8, 32), devices=1))
    assert [(w.size, [p.length for p in w.pieces]) for w in windows] == [
        (32, [24, 8]),
        (8, [5, 3]),
    ]


def test_balances_attention_cost_across_devices():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 4_000).astype(int) + 1
    steps = list(plan_steps(lengths.tolist(), CONTEXT_SIZES, devices=4))
    assert {window.size for window in flatten_windows(steps)} == set(CONTEXT_SIZES)
    assert all(
        len({window.size for window in flatten_windows([step])}) == 1 for step in steps
    )
    costs = np.array(
        [[sum(w.attention_cost() for w in device) for device in step] for step in steps]
    )
    assert costs.mean(axis=1).sum() > 0.99 * costs.max(axis=1).sum()


def test_packs_all_tokens_of_edge_case_documents(spark, encode):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, generate_text(n, n)) for n in range(80))]
    pieces = pack(
        make_documents_df(spark, rows), tiers=(32, 128), pool_bytes=20_000
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *t) for doc_id, ids in encoded for t in enumerate(ids)
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_text(20, n)) for n in range(40)]
    forward_df, reversed_df = (
        make_documents_df(spark, order).coalesce(1) for order in (rows, rows[::-1])
    )
    assert_same_table(pack(forward_df), pack(reversed_df))


def test_sequences_are_assembled_and_padded(spark, encode):
    sequences_df = assemble_sequences(
        pack(make_documents_df(spark, [(1, "a b c")]), tiers=(8,)), pad_id=9
    )
    padded = np.array([*encode("a b c"), 9, 9, 9, 9], "<u4").tobytes()
    assert collect_rows(sequences_df.select("piece_lengths", "ids")) == [([4], padded)]


def test_empty_input_returns_no_pieces(spark):
    assert_rows(pack(make_documents_df(spark, [])), [])


def test_packs_sample_data_contiguously_with_minimal_padding(spark, sample_dir, encode):
    rows = read_table(spark, sample_dir, "documents").collect()
    token_ids = {row.doc_id: encode(row.text) for row in rows}
    sequence_lengths = defaultdict(int)
    for piece in packing_manifest(spark, sample_dir).orderBy("offset").collect():
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(piece_tokens),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert sum(size not in CONTEXT_SIZES for size in sequence_lengths.values()) <= 1
