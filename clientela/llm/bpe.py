"""Byte-pair encoding and decoding of arbitrarily long texts, using a tree merge to encode.

A long text is recursively halved, ignoring word boundaries, and its leaves are encoded in separate
tasks. Adjacent nodes are then merged bottom-up. Splitting can change the tokens near a boundary, so
each merge re-encodes a window around it, doubling the window until its tokens match both sides.

The result is exact: a token sequence is a text's encoding if every adjacent pair is also adjacent
in some encoding, and the matching tokens guarantee this on both sides of the window.
"""

import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import MEGABYTE, Batches, rebatch_by_bytes, rebatch_by_group
from clientela.llm.corpus import select_id_and_text
from clientela.llm.tokens import Encoder, SharedTokenizer

_INITIAL_WINDOW_RADIUS = 128
# The match must exceed the pre-tokenizer's lookahead, e.g. for a contraction or an added token.
_MIN_MATCHING_TOKENS = 8
_ENCODE_BATCH_BYTES = 8 * MEGABYTE
_DECODE_BATCH_ROWS = 256
_SUBTREE_KEY = ["doc_id", "digest", "parent"]
_NODE_SCHEMA = (
    "doc_id long, digest binary, copies long, place long, text string, ids array<int>"
)


class Node(NamedTuple):
    """A text span and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _skip_combining_marks(text: str, pos: int, step: int) -> int:
    """Advance ``pos`` by ``step`` until it no longer splits a letter from its combining marks."""
    while 0 < pos < len(text) and unicodedata.category(text[pos]).startswith("M"):
        pos += step
    return min(max(pos, 0), len(text))


def _leaf_count(num_chars: int, leaf_chars: int) -> int:
    """Return the smallest power-of-two leaf count that keeps leaves within ``leaf_chars``."""
    return 1 << (max(num_chars - 1, 0) // leaf_chars).bit_length()


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text into leaves, exceeding ``leaf_chars`` only to keep combining marks attached."""
    num_leaves = _leaf_count(len(text), leaf_chars)
    offsets = [0]
    for leaf in range(1, num_leaves + 1):
        offsets.append(
            _skip_combining_marks(
                text, max(offsets[-1], len(text) * leaf // num_leaves), 1
            )
        )
    return [text[start:stop] for start, stop in pairwise(offsets)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _count_replaced_tokens(
    node_ids: np.ndarray, edge_ids: np.ndarray, window_ids: np.ndarray, min_matches: int
) -> int | None:
    """Count a node's trailing tokens replaced by the window, or None if too few before them match.

    ``edge_ids`` encodes only the part of the node inside the window. It starts where the window
    starts and ends where the node ends, which aligns the two without character offsets.
    """
    num_replaced = len(edge_ids) - _common_prefix_length(edge_ids, window_ids)
    return (
        num_replaced
        if _common_prefix_length(node_ids[::-1], edge_ids[::-1])
        >= num_replaced + min_matches
        else None
    )


def join(left: Node, right: Node, encoder: Encoder) -> Node:
    """Merge two adjacent nodes, re-encoding the text around their boundary."""
    min_matches = max(
        [_MIN_MATCHING_TOKENS, *(len(token.encode()) for token in encoder.added_tokens)]
    )
    radius = _INITIAL_WINDOW_RADIUS
    while True:
        tail = left.text[
            _skip_combining_marks(left.text, len(left.text) - radius, -1) :
        ]
        head = right.text[: _skip_combining_marks(right.text, radius, 1)]
        window_ids = np.array(encoder.encode(tail + head), np.int32)
        # A node that lies entirely inside the window needs no matching tokens.
        min_left = min_matches * (tail != left.text)
        min_right = min_matches * (head != right.text)
        if not min_left and not min_right:
            return Node(tail + head, window_ids)
        tail_ids, head_ids = (
            np.array(encoder.encode(text), np.int32) for text in (tail, head)
        )
        replaced_left = _count_replaced_tokens(left.ids, tail_ids, window_ids, min_left)
        replaced_right = _count_replaced_tokens(
            right.ids[::-1], head_ids[::-1], window_ids[::-1], min_right
        )
        if replaced_left is not None and replaced_right is not None:
            start = len(tail_ids) - replaced_left
            stop = len(window_ids) - len(head_ids) + replaced_right
            if start <= stop:
                prefix_ids = left.ids[: len(left.ids) - replaced_left]
                ids = np.concatenate(
                    [prefix_ids, window_ids[start:stop], right.ids[replaced_right:]]
                )
                return Node(left.text + right.text, ids)
        radius *= 2


def merge_nodes(nodes: Sequence[Node], encoder: Encoder) -> Node:
    """Merge consecutive nodes with a binary tree reduction."""
    if len(nodes) == 1:
        return nodes[0]
    mid = len(nodes) // 2
    return join(
        merge_nodes(nodes[:mid], encoder), merge_nodes(nodes[mid:], encoder), encoder
    )


def _distribute_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Shuffle the texts' leaves across tasks, deduplicating identical rows into a ``copies`` count."""

    def split_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", MEGABYTE):
            leaves = [
                split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("leaves", pa.array(leaves))

    return (
        texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .mapInArrow(split_batches, "doc_id long, digest binary, leaves array<string>")
        .select("doc_id", "digest", F.posexplode("leaves").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(F.count("*").alias("copies"))
        .select("doc_id", "digest", "copies", F.col("place").cast("bigint"), "text")
    )


def _encode_leaves(leaves: Batches, tokenizer: SharedTokenizer) -> Batches:
    for batch in rebatch_by_bytes(leaves, "text", _ENCODE_BATCH_BYTES):
        yield batch.append_column("ids", tokenizer.encoder.encode_all(batch["text"]))


def _partition_by_subtree(nodes: DataFrame, fan_in: int) -> DataFrame:
    """Co-locate each group of ``fan_in`` consecutive nodes of a text, sorted by position."""
    partitioned = nodes.withColumn(
        "parent", F.floor(F.col("place") / fan_in)
    ).repartition(*_SUBTREE_KEY)
    return partitioned.sortWithinPartitions("digest", "doc_id", "place")


def _merge_subtrees(subtrees: Batches, tokenizer: SharedTokenizer) -> Batches:
    for batch, offsets in rebatch_by_group(
        rebatch_by_bytes(subtrees, "text", MEGABYTE), _SUBTREE_KEY
    ):
        ids = (ids.values.to_numpy() for ids in batch["ids"])
        nodes = list(map(Node, batch["text"].to_pylist(), ids))
        roots = [
            merge_nodes(nodes[a:b], tokenizer.encoder) for a, b in pairwise(offsets)
        ]
        yield (
            batch.select(["doc_id", "digest", "copies", "parent"])
            .take(offsets[:-1])
            .rename_columns({"parent": "place"})
            .append_column("text", pa.array([root.text for root in roots]))
            .append_column(
                "ids", pa.array([root.ids for root in roots], pa.list_(pa.int32()))
            )
        )


def _decode_batches(batches: Batches, tokenizer: SharedTokenizer) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            chunk = batch[start : start + _DECODE_BATCH_ROWS]
            yield chunk.append_column(
                "decoded", tokenizer.encoder.decode_all(chunk["ids"])
            )


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    leaf_chars: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its text, adding no special tokens.

    Texts of up to ``leaf_chars`` characters form a single leaf and are encoded without a shuffle.
    The leaves of longer texts are shuffled, and each further shuffle merges ``fan_in`` nodes. If
    ``decode`` is set, the final stage also adds the ``decoded`` column, as in ``decode_documents``.

    Null or empty text produces an empty array. Each input row produces one output row, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if leaf_chars < 1 or fan_in < 2:
        raise ValueError("A leaf needs a character, and a join needs two nodes.")
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def build_output(df: DataFrame, final_step: Callable[..., Batches]) -> DataFrame:
        def finalize_batches(batches: Batches) -> Batches:
            nodes = final_step(batches, tokenizer)
            id_batches = (batch.select(["doc_id", "copies", "ids"]) for batch in nodes)
            return _decode_batches(id_batches, tokenizer) if decode else id_batches

        schema = (
            "doc_id long, copies long, ids array<int>" + ", decoded string" * decode
        )
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        return (
            df.mapInArrow(finalize_batches, schema)
            .withColumn("copies", copy_index)
            .drop("copies")
        )

    texts = select_id_and_text(documents)
    is_long = F.length("text") > leaf_chars
    encoded_short = build_output(
        texts.where(~is_long).withColumn("copies", F.lit(1).cast("bigint")),
        _encode_leaves,
    )
    max_text_bytes = (
        documents.agg(F.max(F.octet_length(F.col("text").cast("string")))).first()[0]
        or 0
    )
    if max_text_bytes <= leaf_chars:
        return encoded_short

    df, step, leaves_per_node = (
        _distribute_leaves(texts.where(is_long), leaf_chars),
        _encode_leaves,
        1,
    )
    while leaves_per_node < _leaf_count(max_text_bytes, leaf_chars):
        nodes = df.mapInArrow(partial(step, tokenizer=tokenizer), _NODE_SCHEMA)
        df, step, leaves_per_node = (
            _partition_by_subtree(nodes, fan_in),
            _merge_subtrees,
            leaves_per_node * fan_in,
        )
    return encoded_short.union(build_output(df, step))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` text, including special tokens.

    Null or empty arrays decode to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer = SharedTokenizer(encoded.sparkSession, tokenizer_file)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded.select(F.col("doc_id").cast("bigint"), ids).mapInArrow(
        partial(_decode_batches, tokenizer=tokenizer),
        "doc_id long, ids array<int>, decoded string",
    )
