"""Suffix array (SA-IS) and permuted LCP array construction for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", DCC
2009, and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", CPM 2009.

The input text is an integer array terminated by a unique 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clientela.llm.arrays import (
    differs_from_previous,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Inducing one block with NumPy costs about as much as inducing this many suffixes sequentially.
_BLOCK_COST = 400


def _induce_sequentially(
    order: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Scan ``order`` left to right, placing each suffix's predecessor at the head of its bucket.

    ``buckets`` maps each suffix to its predecessor's bucket, or to -1 if this scan skips it.
    """
    order, buckets, heads = map(
        memoryview, (order.copy(), buckets, heads.astype(np.int32))
    )
    for suffix in order:
        if (bucket := buckets[suffix]) >= 0:
            order[head := heads[bucket]] = suffix - 1
            heads[bucket] = head + 1
    return np.asarray(order)


def _induce_in_blocks(
    order: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Run a vectorised induction scan for small alphabets. Blocks end at the first empty slot."""
    order = order.copy()
    buckets = buckets.astype(np.int16)
    heads = heads.copy()
    ends = heads + np.bincount(buckets + 1, minlength=len(heads) + 1)[1:]
    cursor = 0
    while len(empty_slots := heads[heads < ends]):
        block = order[cursor : empty_slots[0]]
        cursor = empty_slots[0]
        target_buckets = buckets.take(block)
        counts = np.bincount(target_buckets + 1, minlength=len(heads) + 1)
        by_bucket = np.argsort(target_buckets, kind="stable")[counts[0] :]
        order[concat_ranges(heads, counts[1:])] = block.take(by_bucket) - 1
        heads += counts[1:]
    return order


class _InducedSorter:
    """Classifies suffixes as S-type (smaller than the next) or L-type for induced sorting."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.borders = lengths_to_offsets(np.bincount(text))
        alphabet_size = len(self.borders) - 1
        run_starts = np.flatnonzero(differs_from_previous(text))
        symbols = text[run_starts]
        run_lengths = np.diff(run_starts, append=len(text))
        is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], True), run_lengths)
        self.leftmost_smaller = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
        self.larger_buckets = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self.smaller_buckets = np.insert(
            np.where(is_s_type, alphabet_size - 1 - text, -1)[:-1], 0, -1
        )

        # The number of blocks a bucket needs equals the length of its symbol's longest run.
        block_counts = np.zeros(alphabet_size, np.int64)
        np.maximum.at(block_counts, symbols, run_lengths)
        use_blocks = alphabet_size <= 1024 and block_counts.sum() * _BLOCK_COST < len(
            text
        )
        self.scan = _induce_in_blocks if use_blocks else _induce_sequentially

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given leftmost S-type (LMS) positions."""
        counts = np.bincount(self.text[lms_positions], minlength=len(self.borders) - 1)
        order = np.zeros(len(self.text), np.int32)
        order[concat_ranges(self.borders[1:] - counts, counts)] = lms_positions
        order = self.scan(order, self.larger_buckets, self.borders[:-1])
        reversed_heads = len(order) - self.borders[:0:-1]
        return self.scan(order[::-1], self.smaller_buckets, reversed_heads)[::-1]

    def reduced_text(self) -> np.ndarray:
        """Return the rank of each LMS substring, in text order."""
        text, starts = self.text, self.leftmost_smaller
        lms_indices = np.full(len(text), -1, np.int32)
        lms_indices[starts] = np.arange(len(starts))
        lms_order = lms_indices[self.induce(starts[np.argsort(text[starts])])]
        lms_order = lms_order[lms_order >= 0]
        sorted_starts = starts[lms_order]
        lengths = np.diff(starts, append=starts[-1])[lms_order] + 1

        is_new = differs_from_previous(lengths)
        ties = np.flatnonzero(~is_new)
        pairs = ties[lengths_to_parent_indices(lengths[ties])]
        positions = concat_ranges(sorted_starts[ties], lengths[ties])
        is_new[
            pairs[
                text[positions]
                != text[positions + (sorted_starts[pairs - 1] - sorted_starts[pairs])]
            ]
        ] = True
        ranks = np.empty(len(starts), np.int32)
        ranks[lms_order] = np.cumsum(is_new) - 1
        return ranks


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if np.bincount(text).max() == 1:
        return np.argsort(text)
    sorter = _InducedSorter(text.astype(np.int32))
    return sorter.induce(
        sorter.leftmost_smaller[build_suffix_array(sorter.reduced_text())]
    )


def _find_first_mismatches(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the text position where each ``left`` suffix first differs from its ``right`` suffix."""
    mismatches = left.copy()
    pairs = np.arange(len(left))
    while len(pairs) > _BLOCK_COST:
        matching = np.flatnonzero(text[left] == text[right])
        pairs = pairs[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        mismatches[pairs] = left
    # Compare the few remaining pairs, which have the longest common prefixes, block by block.
    blocks = sliding_window_view(np.pad(text, (0, _BLOCK_COST)), _BLOCK_COST)
    while len(pairs):
        differs = blocks[left] != blocks[right]
        mismatches[pairs], matching = left + differs.argmax(axis=1), ~differs.any(
            axis=1
        )
        pairs = pairs[matching]
        left = left[matching] + _BLOCK_COST
        right = right[matching] + _BLOCK_COST
    return mismatches


def compute_permuted_lcp(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their LCP length, both in text order.

    If both suffixes are preceded by the same symbol, their LCP is one less than the previous
    pair's, so only the remaining (irreducible) pairs are compared.
    """
    previous = np.empty(len(text), np.int64)
    previous[order] = np.roll(order, 1)
    irreducible = np.flatnonzero((np.roll(text, 1) != text[previous - 1])[:-1])
    match_ends = np.arange(len(text))
    match_ends[irreducible] = _find_first_mismatches(
        text, irreducible, previous[irreducible]
    )
    return previous, np.maximum.accumulate(match_ends) - np.arange(len(text))
