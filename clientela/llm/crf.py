"""A linear-chain conditional random field that labels words, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientela.llm.arrays import (
    byte_view,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

_HASH_BITS = 17
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (1, 2, 3, 4)
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5


def _hash_to_feature_ids(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(kind)) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected count of each transition.

    ``scores`` has a row per word, and ``offsets`` parts the rows into chains. All chains advance
    together: rows are laid out step by step, with the longest chains first in each step.
    """
    lengths = np.diff(offsets)
    steps = concat_ranges(0, lengths)
    borders = lengths_to_offsets(np.bincount(steps))
    places = borders[steps] + np.argsort(np.argsort(-lengths)).repeat(lengths)
    potentials = np.empty_like(scores)
    potentials[places] = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions - transitions.max()).astype(scores.dtype)
    summing = np.ones_like(moves)

    def neighbours(step: int) -> tuple[slice, slice]:
        before, start, stop = borders[step - 1 : step + 2].tolist()
        return slice(before, before + stop - start), slice(start, stop)

    forward = potentials.copy()
    for before, now in map(neighbours, range(1, len(borders) - 1)):
        reached = (forward[before] @ moves) * potentials[now]
        scale = reached @ summing
        forward[now] = reached / scale
        potentials[now] /= scale

    backward = np.ones_like(scores)
    pairs = np.zeros(moves.shape)
    for before, now in map(neighbours, range(len(borders) - 2, 0, -1)):
        ahead = backward[now] * potentials[now]
        backward[before] = ahead @ moves.T
        pairs += forward[before].T @ ahead
    forward *= backward
    forward /= forward @ summing
    return forward[places], pairs * moves


class WordTagger:
    """Weights of hashed byte n-grams and affixes, of lexicons, and of label transitions.

    ``lexicon`` lists known words, and ``listed[word, label]`` says whose lexicon has each.
    """

    def __init__(self, lexicon: pa.Array, listed: np.ndarray):
        labels = listed.shape[1]
        self.lexicon, self.listed = lexicon, listed
        self.weights = np.zeros((labels, 2**_HASH_BITS + labels), np.float32)
        self.transitions = np.zeros((labels, labels))

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature, the words that have one and its id."""
        words = pc.utf8_lower(words)
        data, offsets = byte_view(words)
        lengths = np.diff(offsets)
        word_at = lengths_to_parent_indices(lengths)
        for size in _AFFIX_BYTES:
            hashes = hash_ngrams(data, size)
            long_enough = np.flatnonzero(lengths >= size)
            yield long_enough, _hash_to_feature_ids(hashes[offsets[long_enough]], 1)
            yield long_enough, _hash_to_feature_ids(
                hashes[offsets[long_enough + 1] - size], 2
            )
            if size in _NGRAM_BYTES:
                inside = word_at[: len(hashes)] == word_at[size - 1 :]
                yield word_at[size - 1 :][inside], _hash_to_feature_ids(
                    hashes[inside], 0
                )
        entries = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        known = np.flatnonzero(entries >= 0)
        word, label = np.nonzero(self.listed[entries[known]])
        yield known[word], 2**_HASH_BITS + label

    def _scores(
        self, features: Iterator[tuple[np.ndarray, np.ndarray]], words: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.weights), words), np.float32)
        for word, feature in features:
            for row, weights in zip(scores, self.weights):
                row += np.bincount(word, weights[feature], words)
        return np.ascontiguousarray(scores.T)

    def marginals(
        self, distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Label probabilities for the chains of words ``distinct[codes]`` between ``offsets``."""
        scores = self._scores(self._features(distinct), len(distinct))
        return forward_backward(scores.take(codes, axis=0), offsets, self.transitions)[
            0
        ]

    def fit(
        self, words: pa.Array, labels: np.ndarray, offsets: np.ndarray, batch: int
    ) -> None:
        """Raise the labelled chains' conditional likelihood by AdaGrad, ``batch`` at a time."""
        squares = np.ones_like(self.weights)
        move_squares = np.ones_like(self.transitions)
        for first, stop in pairwise(
            [*range(0, len(offsets) - 1, batch), len(offsets) - 1]
        ):
            low = offsets[first]
            high = offsets[stop]
            chains = offsets[first : stop + 1]
            word, feature = map(np.concatenate, zip(*self._features(words[low:high])))
            scores = self._scores([(word, feature)], high - low)
            errors, move_errors = forward_backward(
                scores, chains - low, self.transitions
            )
            errors[np.arange(high - low), labels[low:high]] -= 1
            followed = concat_ranges(chains[:-1], np.diff(chains) - 1)
            np.subtract.at(move_errors, (labels[followed], labels[followed + 1]), 1)

            used, feature = np.unique(feature, return_inverse=True)
            gradient = np.stack(
                [np.bincount(feature, error[word]) for error in errors.T]
            )
            squares[:, used] += gradient**2
            self.weights[:, used] -= (
                _LEARNING_RATE * gradient / np.sqrt(squares[:, used])
            )
            move_squares += move_errors**2
            self.transitions -= _TRANSITION_RATE * move_errors / np.sqrt(move_squares)
