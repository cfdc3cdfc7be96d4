"""Learned 64-bit binary codes for vectors, and a multi-index for Hamming radius search.

See Gong and Lazebnik, "Iterative Quantization", CVPR 2011, and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", CVPR 2012.
"""

import math
from itertools import pairwise

import numpy as np

from clientela.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64

_ROTATION_ITERATIONS = 30


class BinaryQuantiser:
    """Encodes vectors as sign bits after a rotation fitted to minimise quantisation error.

    Candidates are augmented with an extra dimension so that they all have norm ``max_norm``, and
    queries are scaled to the same norm. This reduces maximum inner product search to nearest
    neighbour search by distance, which the codes preserve.
    """

    def __init__(self, sample: np.ndarray, max_norm: float):
        self.reach = max_norm
        points = self._lifted(sample)
        self.mean = points.mean(axis=0)
        points -= self.mean
        components = np.linalg.eigh(points.T @ points).eigenvectors[:, -CODE_BITS:]
        points = points @ components
        target = np.random.default_rng(0).normal(size=(points.shape[1], CODE_BITS))
        for _ in range(_ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            target = points.T @ np.sign(points @ u @ vt)
        self.projection = components @ u @ vt

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.reach
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def candidate_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode candidate vectors for indexing."""
        signs = (self._lifted(vectors) - self.mean) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors for searching the index."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self.candidate_codes(vectors / norms * self.reach)


class _SubstringTable:
    """Hash table of row indices, keyed by each code's bits in the range ``[low, high)``."""

    def __init__(self, codes: np.ndarray, low: int, high: int):
        self.low, self.values = low, 1 << high - low
        keys = ((codes >> np.uint64(low)) % np.uint64(self.values)).astype(np.int64)
        self.rows = np.argsort(keys).astype(np.int32)
        self.sizes = np.bincount(keys, minlength=self.values)
        self.starts, self.occupied = lengths_to_offsets(self.sizes), self.sizes > 0
        hamming_weights = np.bitwise_count(np.arange(self.values))
        self.flips = np.argsort(hamming_weights, stable=True)
        self.flips_below = lengths_to_offsets(np.bincount(hamming_weights))

    def probe(self, code: int, radius: int) -> np.ndarray:
        """Return the rows whose substring is within Hamming distance ``radius`` of the code's."""
        flip_masks = self.flips[
            : self.flips_below[min(radius + 1, len(self.flips_below) - 1)]
        ]
        keys = flip_masks ^ (code >> self.low) % self.values
        keys = keys.compress(self.occupied[keys])
        return self.rows[concat_ranges(self.starts[keys], self.sizes[keys])]


class MultiIndex:
    """Multi-index hashing with one table per substring of about ``log2(len(codes))`` bits."""

    def __init__(self, codes: np.ndarray):
        num_tables = round(CODE_BITS / math.log2(max(len(codes), 256)))
        bit_offsets = [CODE_BITS * i // num_tables for i in range(num_tables + 1)]
        self.codes = codes
        self.tables = [
            _SubstringTable(codes, low, high) for low, high in pairwise(bit_offsets)
        ]

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``.

        The per-table radii, each plus one, sum to ``radius + 1``. By the pigeonhole principle, a
        code that no table returns must differ in more than ``radius`` bits.
        """
        in_radius = np.zeros(len(self.codes), bool)
        for i, table in enumerate(self.tables):
            rows = table.probe(code, (radius - i) // len(self.tables))
            in_radius[rows] = (
                np.bitwise_count(self.codes[rows] ^ np.uint64(code)) <= radius
            )
        return np.flatnonzero(in_radius)
