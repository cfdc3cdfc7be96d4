"""Test that BPE tree concatenation produces the same token ids as whole-text encoding."""

import json
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientela.llm import bpe, tokens
from clientela.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    token_round_trip,
)
from clientela.llm.tokens import Encoder, resolve_tokenizer_path
from clientela.operators.frames import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

# Synthetic fragments that pre-tokenizers, normalisers and merges treat specially.
FRAGMENTS = [
    *"ab 7.,!'\n\té\u0316\u0301  Σİ漢🙂",
    *(
        "'s",
        "'re",
        "the",
        "ing",
        "\u1112",
        "\u1161",
        "\u11ab",
        "<|endoftext|>",
        "<|endof",
        "\r\n",
    ),
]
RUNS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 40, 300])
)
TEXTS = st.lists(RUNS, max_size=60).map(
    lambda runs: "".join(text * n for text, n in runs)
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoder(request):
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_text())


def encode_with_tree(text, leaf_chars, encoder):
    leaves = bpe.split_into_leaves(text, leaf_chars)
    nodes = [
        bpe.Node(leaf, np.array(encoder.encode(leaf), np.int32)) for leaf in leaves
    ]
    return bpe.merge_nodes(nodes, encoder).ids.tolist()


@settings(max_examples=150)
@given(text=TEXTS, leaf_chars=st.sampled_from([7, 150, 700]))
def test_tree_encoding_matches_whole_text_encoding(encoder, text, leaf_chars):
    assert encode_with_tree(text, leaf_chars, encoder) == encoder.encode(text)


@settings(max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_word_caching_preserves_token_ids(encoder, texts):
    assert encoder.by_words
    assert encoder.encode_all(pa.array(texts)).to_pylist() == list(
        map(encoder.encode, texts)
    )


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for text in (generate_text(200, seed) for seed in range(5)):
        assert encoder.encode_all(pa.array([text])).to_pylist() == [
            encoder.encode(text)
        ]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    assert encoder.encode_all(pa.array(["a, b"])).to_pylist() == [
        encoder.encode("a, b")
    ]


def test_join_reencodes_only_small_window_in_text_without_spaces(encoder, monkeypatch):
    text = generate_text(4_000, 1).replace(" ", "")
    encode = encoder.encode
    input_lengths = []
    halves = [
        bpe.Node(half, np.array(encode(half)))
        for half in bpe.split_into_leaves(text, len(text) - 1)
    ]
    monkeypatch.setattr(
        encoder, "encode", lambda part: input_lengths.append(len(part)) or encode(part)
    )
    assert bpe.join(*halves, encoder).ids.tolist() == encode(text)
    assert sum(input_lengths) < len(text) / 10


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_cases_match_tokenizer_across_multiple_shuffle_levels(spark, name):
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), path, leaf_chars=300, fan_in=32
    )
    decoded_rows = collect_rows(bpe.decode_documents(encoded_df, path))
    actual = Counter((doc_id, tuple(ids), text) for doc_id, ids, text in decoded_rows)
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)
        ] += 1
    assert actual == expected
    if name == BYTE_TOKENIZER:
        assert {text for _, _, text in actual} == {
            text or "" for _, text in EDGE_CASE_DOCUMENTS
        }


def test_decode_skips_null_and_out_of_range_ids(spark):
    invalid_rows = [(1, None), (2, [None, -1, 10**6, 64])]
    encoded_df = create_local_df(spark, invalid_rows, "doc_id long, ids array<int>")
    decoded_df = bpe.decode_documents(
        encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert_rows(decoded_df.drop("ids"), [(1, ""), (2, "a")])


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert_rows(
        bpe.decode_documents(
            bpe.encode_documents(make_documents_df(spark, []), path), path
        ),
        [],
    )


def test_round_trip_digests_match_tokenizer_on_sample(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_rows(token_round_trip(spark, sample_dir), expected)
