"""Exact substring deduplication across a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is the minimum hash
of its n-grams. Identical windows have the same anchor, so sharding by anchor puts all occurrences
of a substring in one suffix array, regardless of input partition. Consecutive windows with the same
anchor are shuffled together as an *anchor run*. Hashes are only used for partitioning; equality is
checked on the bytes.

1. Count the anchors. Runs with a unique anchor do not need their bytes shuffled.
2. Extract the remaining runs and deduplicate them, keeping a count. Re-anchor the runs of skewed
   anchors on longer n-grams until every shard is small.
3. Build each shard's suffix array by induced sorting, and find repeated windows from the longest
   common prefix (LCP) array.

These steps emit the *unique* windows, each of which belongs to a single document. Even a passage
found in a third of all documents is therefore a single row after the first aggregation, and is
never joined back to its source documents.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_array,
    rebatch_by_bytes,
    byte_view,
    differs_from_previous,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
)
from clientela.llm.corpus import (
    ROW_KEY,
    row_key_columns,
    materialize_phase,
    join_on_row_key,
)
from clientela.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

MIN_REPEAT_BYTES = 200
SHARD_BYTES = MEGABYTE // 2

# N-gram size as a fraction of the window in each anchoring pass. The last hashes the whole window.
_NGRAM_FRACTIONS = (0.25, 0.64, 0.88, 0.97, 1.0)
_WINDOWS_PER_BATCH = 1 << 15
_SPAN_SCHEMA = "id_key long, text_key long, start long, stop long"


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. Only ``periodic`` runs can contain duplicate windows."""

    source: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_anchor_runs(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    size: int,
    ngram_size: int,
) -> Iterator[AnchorRuns]:
    """Split the window ranges given by ``starts`` and ``window_counts`` at each anchor change."""
    chunk_counts = -(-window_counts // _WINDOWS_PER_BATCH)
    source_idx = lengths_to_parent_indices(chunk_counts)
    window_offsets = concat_ranges(0, chunk_counts) * _WINDOWS_PER_BATCH
    window_counts = np.minimum(
        window_counts[source_idx] - window_offsets, _WINDOWS_PER_BATCH
    )
    starts, lengths = starts[source_idx] + window_offsets, window_counts + size - 1
    batch_starts = np.flatnonzero(
        differs_from_previous(np.cumsum(lengths) // _WINDOWS_PER_BATCH)
    )
    for batch in np.split(np.arange(len(window_counts)), batch_starts)[1:]:
        text = np.concatenate(
            [data[start : start + n] for start, n in zip(starts[batch], lengths[batch])]
        )
        hashes = hash_ngrams(text, ngram_size)
        anchors = sliding_min(hashes, size - ngram_size + 1)
        chunk_starts = lengths_to_offsets(lengths[batch])[:-1]
        is_boundary = np.append(differs_from_previous(anchors), True)
        is_boundary[chunk_starts] = is_boundary[chunk_starts + window_counts[batch]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        # The anchor's n-gram recurs if it leaves the window without the anchor changing.
        anchor_recurs = (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        chunk_idx = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
        run_offsets, chunk_idx = (
            boundaries[:-1] - chunk_starts[chunk_idx],
            batch[chunk_idx],
        )
        runs = AnchorRuns(
            source_idx[chunk_idx],
            starts[chunk_idx] + run_offsets,
            np.diff(boundaries),
            anchors[boundaries[:-1]].view(np.int64),
            np.logical_or.reduceat(anchor_recurs, boundaries[:-1]),
        )
        yield AnchorRuns(
            *(column[run_offsets < window_counts[chunk_idx]] for column in runs)
        )


def _extract_anchor_runs(
    rows: DataFrame, size: int, gram_share: float, with_bytes: bool
) -> DataFrame:
    """Extract anchor runs from the window ``spans`` of ``bytes``, whose text offset is ``start``."""
    ngram_size = math.ceil(size * gram_share)

    def split_batch(batch: pa.RecordBatch) -> Batches:
        data, offsets = byte_view(batch["bytes"])
        row_idx = batch["spans"].value_parent_indices().to_numpy()
        starts, stops = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        offset_deltas = (batch["start"].to_numpy() - offsets[:-1])[row_idx]
        metadata = {
            name: batch[name].to_numpy()[row_idx] for name in (*ROW_KEY, "copies")
        }
        for runs in split_anchor_runs(
            data, offsets[row_idx] + starts, stops - starts, size, ngram_size
        ):
            run_starts = runs.first + offset_deltas[runs.source]
            columns = {name: metadata[name][runs.source] for name in ROW_KEY}
            columns |= {
                "start": run_starts,
                "stop": run_starts + runs.windows,
                "anchor": runs.anchor,
            }
            columns |= {
                "copies": metadata["copies"][runs.source],
                "periodic": runs.periodic,
            }
            if with_bytes:
                lengths = runs.windows + size - 1
                content = data[concat_ranges(runs.first, lengths)]
                columns["bytes"] = binary_array(content, lengths_to_offsets(lengths))
            yield pa.record_batch(columns)

    def split_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "bytes", 4 * MEGABYTE):
            yield from split_batch(batch)

    schema = (
        f"{_SPAN_SCHEMA}, anchor long, copies long, periodic boolean"
        + ", bytes binary" * with_bytes
    )
    return rows.select(*ROW_KEY, "start", "copies", "bytes", "spans").mapInArrow(
        split_batches, schema
    )


def _complement_spans(spans: Column, length: Column) -> Column:
    """Return the complement of ``spans`` in ``[0, length)``. Starts and stops must be ascending."""
    spans = F.coalesce(spans.cast("array<struct<start:bigint,stop:bigint>>"), F.array())
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("bigint")).alias("start")
    stops = F.array_append(spans["start"], length.cast("bigint")).alias("stop")
    return F.filter(F.arrays_zip(starts, stops), lambda gap: gap["start"] < gap["stop"])


def _windows_outside(spans: Column, content: Column, size: int) -> Column:
    return _complement_spans(spans, F.octet_length(content) - size + 1)


def _collect_spans_by_text(spans_df: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return spans_df.groupBy(ROW_KEY).agg(sorted_spans.alias("unique"))


def _find_unique_anchor_runs(texts: DataFrame, size: int) -> DataFrame:
    """Return each text's window spans that are ``unique`` because no other run has their anchor."""
    all_windows_df = texts.withColumn(
        "spans", _windows_outside(F.lit(None), F.col("bytes"), size)
    )
    occurrence_count = F.sum(F.col("periodic").cast("int") + 1).alias("sightings")
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "stop")]
    runs_df = _extract_anchor_runs(
        all_windows_df, size, _NGRAM_FRACTIONS[0], with_bytes=False
    )
    anchor_counts_df = runs_df.groupBy("anchor").agg(occurrence_count, *location_aggs)
    return _collect_spans_by_text(anchor_counts_df.where(F.col("sightings") == 1))


def _deduplicate_anchor_runs(
    rows: DataFrame, size: int, gram_share: float
) -> DataFrame:
    """Deduplicate anchor runs. A run's location is only meaningful when ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    runs_df = _extract_anchor_runs(rows, size, gram_share, with_bytes=True)
    return runs_df.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _assign_shards(candidates_df: DataFrame, size: int, shard_bytes: int) -> DataFrame:
    """Assign each distinct run a ``shard``, splitting anchors that exceed ``shard_bytes``."""
    balanced_dfs = []
    total_bytes = F.sum(F.octet_length("bytes"))
    for gram_share in _NGRAM_FRACTIONS:
        runs_df = materialize_phase(
            _deduplicate_anchor_runs, candidates_df, size, gram_share
        )
        anchor_sizes_df = runs_df.groupBy("anchor").agg(total_bytes.alias("weight"))
        skewed_df = materialize(
            anchor_sizes_df.where(F.col("weight") > shard_bytes).select("anchor")
        )
        if gram_share == 1 or skewed_df.isEmpty():
            balanced_dfs.append(runs_df)
            break
        balanced_dfs.append(lookup_join(runs_df, skewed_df, "anchor", "left_anti"))
        candidates_df = lookup_join(
            runs_df, skewed_df, "anchor", "left_semi"
        ).withColumn("spans", _windows_outside(F.lit(None), F.col("bytes"), size))
    num_shards = math.ceil(
        (union_by_name(balanced_dfs).agg(total_bytes).first()[0] or 1) / shard_bytes
    )
    return union_by_name(balanced_dfs).withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    )


def unique_windows(shard: pa.Table, size: int) -> pa.Table:
    """Return the spans of windows that occur once in a shard, as offsets into their source text."""
    data, offsets = byte_view(shard["bytes"].combine_chunks())
    # Each run ends with the separator 1, so matching windows cannot cross run boundaries.
    text = np.append(np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0))
    prev_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    run_starts = offsets[:-1] + np.arange(len(shard))
    is_single_copy = shard["copies"].to_numpy() == 1
    is_unique = np.zeros(len(text), bool)
    is_unique[
        concat_ranges(
            run_starts[is_single_copy], np.diff(offsets)[is_single_copy] - size + 1
        )
    ] = True
    is_unique[lcp >= size] = is_unique[prev_suffix[lcp >= size]] = False

    starts, stops = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row_idx = np.searchsorted(run_starts, starts, "right") - 1
    offset_deltas = shard["start"].to_numpy()[row_idx] - run_starts[row_idx]
    keys = {name: shard[name].take(row_idx) for name in ROW_KEY}
    return pa.table(
        keys | {"start": starts + offset_deltas, "stop": stops + offset_deltas}
    )


def _find_unique_spans(documents: DataFrame, size: int, shard_bytes: int) -> DataFrame:
    """Return each text's spans of globally unique windows, omitting texts that have none."""
    texts = documents.where(F.octet_length(_text_or_empty()) >= size).select(
        *row_key_columns(),
        F.lit(0).cast("bigint").alias("start"),
        F.lit(1).cast("bigint").alias("copies"),
        _text_or_empty().cast("binary").alias("bytes"),
    )
    unique_runs_df = materialize_phase(_find_unique_anchor_runs, texts, size)
    candidates_df = (
        texts.join(unique_runs_df, ROW_KEY, "left")
        .withColumn("spans", _windows_outside(F.col("unique"), F.col("bytes"), size))
        .where(F.size("spans") > 0)
    )
    shards = _assign_shards(candidates_df, size, shard_bytes).groupBy("shard")
    unique_windows_df = shards.applyInArrow(
        lambda shard: unique_windows(shard, size), _SPAN_SCHEMA
    )
    merged_spans = F.sort_array(F.flatten(F.collect_list("unique"))).alias("unique")
    return (
        union_by_name([unique_runs_df, _collect_spans_by_text(unique_windows_df)])
        .groupBy(ROW_KEY)
        .agg(merged_spans)
    )


def _text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _with_spans(documents: DataFrame, size: int, shard_bytes: int) -> DataFrame:
    """Return each ``document`` with its ``kept`` and ``removed`` byte spans."""
    if size < 1:
        raise ValueError("A repeat must have at least one byte.")
    unique_spans_df = materialize_phase(
        _find_unique_spans, documents, size, shard_bytes
    )
    text = _text_or_empty("document.text")
    duplicate_spans = F.transform(
        _windows_outside(F.col("unique"), text, size),
        lambda span: span.withField("stop", span["stop"] + size - 1),
    )
    return (
        join_on_row_key(documents, unique_spans_df, "left")
        .select(
            "document",
            _complement_spans(duplicate_spans, F.octet_length(text)).alias("kept"),
        )
        .withColumn("removed", _complement_spans(F.col("kept"), F.octet_length(text)))
    )


def _concat_kept_spans(whole_characters: bool) -> Column:
    """Concatenate the ``kept`` spans of the document's text."""

    def concat_spans(content: bytes, spans: list[dict]) -> bytes:
        parts = (content[span["start"] : span["stop"]] for span in spans)
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def concat_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            concat_spans(content.as_py(), spans.as_py())
            for content, spans in zip(contents, span_lists)
        )
        return pa.array(results, pa.binary(), size=len(contents))

    return concat_spans_udf(_text_or_empty("document.text").cast("binary"), "kept")


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that also
    occurs elsewhere in the same or another text. All occurrences are removed, and matches never
    cross text boundaries. ``shard_bytes`` sizes the suffix arrays and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Each input row produces one
    output row, even if its id is null or duplicated; duplicate rows count as repeats of each other.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _with_spans(documents, min_bytes, shard_bytes).select(
        F.col("document.doc_id").cast("bigint").alias("doc_id"),
        F.octet_length(_text_or_empty("document.text")).cast("bigint").alias("n_bytes"),
        "removed",
        _concat_kept_spans(whole_characters=False).alias("kept_bytes"),
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans identified by ``find_repeats`` from ``text``, preserving all columns.

    Partially removed multi-byte characters are dropped, as are rows whose entire text is removed.
    Rows without repeats are unchanged, including those with null or empty text.
    """
    is_unchanged = F.size("removed") == 0
    deduplicated_text = _concat_kept_spans(whole_characters=True).cast("string")
    text = F.when(is_unchanged, F.col("document.text")).otherwise(deduplicated_text)
    return (
        _with_spans(documents, min_bytes, shard_bytes)
        .where(is_unchanged | (F.size("kept") > 0))
        .select(F.col("document").withField("text", text).alias("document"))
        .select("document.*")
    )
