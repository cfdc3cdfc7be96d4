"""Shingle sets, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search",
VLDB 2012.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from clientela.llm.arrays import (
    byte_view,
    differs_from_previous,
    hash_ngrams,
    lengths_to_offsets,
    mix64,
    split_words,
)

HASHES_PER_BAND = 5
HASHES_PER_BATCH = 32
# Signatures store one byte per MinHash value, so different values collide with this probability.
_BYTE_COLLISION_PROBABILITY = 1 / 256


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` words is a single shingle. A text with no words has no shingles.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    ngrams = hash_ngrams(
        np.insert(hashes[words.codes], words.offsets[1:].repeat(padding), 0), width
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    sorted_shingles = (
        np.sort(ngrams[start : start + n])
        for start, n in zip(lengths_to_offsets(word_counts + padding), shingle_counts)
    )
    return [shingles[differs_from_previous(shingles)] for shingles in sorted_shingles]


def min_required_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum number of matching signature bytes a pair needs to avoid being pruned.

    With fewer matches, the posterior probability that the similarity reaches ``threshold`` is
    below ``miss_probability``. The prior on the similarity is uniform.
    """
    similarity = (np.arange(10_000) + 0.5) / 10_000
    match_probability = similarity + (1 - similarity) * _BYTE_COLLISION_PROBABILITY
    matches = np.arange(num_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_probability) + (
        num_compared - matches
    ) * np.log1p(-match_probability)
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    posterior = likelihood[:, similarity >= threshold].sum(axis=1) / likelihood.sum(
        axis=1
    )
    return min(num_compared, int((posterior < miss_probability).sum()))


class MinHashLSH:
    """LSH bands and predicates for finding pairs that meet a Jaccard threshold on word shingles.

    The probability that a pair at the threshold shares no band is at most ``miss_probability``.
    """

    def __init__(self, threshold: float, width: int, miss_probability: float):
        if not 0 < threshold <= 1 or not 0 < miss_probability < 1 or width < 1:
            raise ValueError(
                "The threshold, width or miss probability is out of range."
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator()
        band_miss_probability = max(1 - threshold**HASHES_PER_BAND, miss_probability)
        self.bands = math.ceil(
            math.log(miss_probability) / math.log(band_miss_probability)
        )
        num_batches = math.ceil(self.bands * HASHES_PER_BAND / HASHES_PER_BATCH)
        self.floors = [
            min_required_matches(
                (i + 1) * HASHES_PER_BATCH, threshold, miss_probability
            )
            for i in range(num_batches)
        ]
        random_ints = np.random.default_rng(0).integers(
            2**32, size=num_batches * HASHES_PER_BATCH
        )
        self.multipliers = random_ints.astype(np.uint32) | 1

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return matrices of signature bytes and band keys, each with one row per shingle set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        minima = np.zeros((len(self.multipliers), len(shingle_sets)), np.uint64)
        minima[:, sizes > 0] = [
            np.minimum.reduceat(hashes * m, starts) for m in self.multipliers
        ]
        band_keys = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None]
        for rows in np.split(minima[: self.bands * HASHES_PER_BAND], HASHES_PER_BAND):
            band_keys = mix64(band_keys) + rows
        return mix64(minima).astype(np.uint8).T, mix64(band_keys).view(np.int64).T

    def plausible(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that prunes row pairs by incrementally comparing ``signature``."""
        signatures = byte_view(batch["signature"])[0].reshape(
            len(batch), -1, HASHES_PER_BATCH
        )

        def signatures_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_candidate = np.ones(len(left), bool)
            match_counts = np.zeros(len(left), np.int64)
            for i, min_matches in enumerate(self.floors):
                is_equal = (
                    signatures[left[is_candidate], i]
                    == signatures[right[is_candidate], i]
                )
                match_counts[is_candidate] += is_equal.sum(axis=1)
                is_candidate &= match_counts >= min_matches
            return is_candidate

        return signatures_match

    def confirmed(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that verifies candidates by exact Jaccard similarity of ``text``."""
        signatures_match = self.plausible(batch)
        shingle_sets = build_shingle_sets(batch["text"], self.width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        def count_shared_shingles(left: int, right: int) -> int:
            merged = np.sort(np.concatenate([shingle_sets[left], shingle_sets[right]]))
            return np.count_nonzero(merged[1:] == merged[:-1])

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = signatures_match(left, right)
            left, right = left[is_match], right[is_match]
            intersection = np.fromiter(
                map(count_shared_shingles, left, right), np.int64, len(left)
            )
            union = sizes[left] + sizes[right] - intersection
            is_match[is_match] = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            return is_match

        return meets_threshold
