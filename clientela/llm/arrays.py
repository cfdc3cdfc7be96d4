"""Shared NumPy and Arrow helpers for rebatching, ragged arrays, tokenization and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20
# Fixed per-row overhead, so that batches of empty strings are also bounded in size.
_ROW_OVERHEAD_BYTES = 128
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Rebatch by the size of ``column``, ending each batch on the row that reaches ``max_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        ends = buffered_bytes + np.cumsum(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)
        start = 0
        while (stop := int(np.searchsorted(ends, max_bytes)) + 1) <= len(batch):
            full_batch = pa.concat_batches([*buffered, batch[start:stop]])
            buffered = []
            ends, start = ends - ends[stop - 1], stop
            yield full_batch
        if start < len(batch):
            buffered.append(pa.concat_batches([batch[start:]]))
        buffered_bytes = ends[-1]
    if buffered:
        yield pa.concat_batches(buffered)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal keys. Nulls compare equal."""
    codes = (batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys)
    return np.flatnonzero(differs_from_previous(*codes))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows without splitting groups, yielding each batch with its group offsets.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts = find_group_starts(batch, keys)
        remainder = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    for batch in remainder:
        yield batch, np.array([0, len(batch)])


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a non-null string or binary array."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data``. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a non-null numeric list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` symbols."""
    return mix64(
        _sliding_reduce(symbols.astype(np.uint64), width, lambda a, b: mix64(a) + b)
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(values, width, np.minimum)


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def where(self, vocab_mask: pa.Array) -> "Words":
        """Filter word occurrences by ``vocab_mask``, a boolean mask over ``distinct``."""
        token_mask = vocab_mask.to_numpy(zero_copy_only=False)[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~token_mask), self.offsets)
        return Words(
            self.distinct, self.codes[token_mask], self.offsets - dropped_before
        )


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace, lowercasing ASCII letters only."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.where(pc.not_equal(words.distinct, ""))
