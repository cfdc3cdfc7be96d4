"""License notice detection using winnowed fingerprints and banded sequence alignment.

Texts and templates are normalized to letters and digits, and winnowing keeps the minimum hash in
each sliding window of n-grams. An inverted index of template fingerprints locates candidate
regions in a text. Only those regions are aligned with the template, word by word, in a band around
the fingerprints' diagonal. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
"""

from bisect import bisect, insort
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    rebatch_by_bytes,
    byte_view,
    differs_from_previous,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
)
from clientela.llm.corpus import select_id_and_text
from clientela.llm.license_templates import TEMPLATES, LicenseTemplate

# A shared run of NGRAM_BYTES + WINNOW_WINDOW_SIZE - 1 alphanumerics guarantees a fingerprint match.
NGRAM_BYTES = 8
WINNOW_WINDOW_SIZE = 6
MAX_TEMPLATE_BYTES = 8 * MEGABYTE

# Minimum fraction of a template's fingerprints a candidate must match on neighbouring diagonals.
_MIN_CANDIDATE_OVERLAP = 0.3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FILTER_SLOTS = 1 << 20
_MATCHES_SCHEMA = "array<struct<license:string, coverage:double, identity:double, start:long, stop:long>>"


class NormalizedTexts:
    """A batch of texts normalized to lowercase letters and digits, with words and fingerprints."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = data, offsets = byte_view(pc.ascii_lower(texts))
        is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
        in_word = is_letter | (data >= ord("0")) & (data <= ord("9"))
        # These UTF-8 lead bytes cover the spaces, quotes and symbols starting at U+0080 and U+2000.
        for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
            in_word[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
            ] = False
        is_boundary = np.append(differs_from_previous(in_word), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word_start = in_word[boundaries[:-1]]
        self.starts = boundaries[:-1][is_word_start]
        self.stops = boundaries[1:][is_word_start]
        self.first_words = np.searchsorted(self.starts, offsets)
        self.letters = data[in_word]

    def words(self, first: int, stop: int) -> list[bytes]:
        """Return the words in the range ``[first, stop)``, indexed across the whole batch."""
        spans = zip(self.starts[first:stop].tolist(), self.stops[first:stop].tolist())
        return [self.data[start:end].tobytes() for start, end in spans]

    def fingerprints(
        self, slot_filter: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each fingerprint's hash, text index and starting word index.

        If ``slot_filter`` is given, only return fingerprints whose hash slot is set in it.
        """
        hashes = hash_ngrams(self.letters, NGRAM_BYTES)
        minima = sliding_min(hashes, WINNOW_WINDOW_SIZE)
        word_offsets = lengths_to_offsets(self.stops - self.starts)
        text_offsets = word_offsets[self.first_words]
        is_new = differs_from_previous(minima)
        is_new[text_offsets[text_offsets < len(minima)]] = True
        windows = np.flatnonzero(is_new)
        if slot_filter is not None:
            windows = windows[slot_filter[minima[windows] % _FILTER_SLOTS]]
        text_ids = np.searchsorted(text_offsets, windows, "right") - 1
        in_bounds = (
            windows + WINNOW_WINDOW_SIZE + NGRAM_BYTES - 1 <= text_offsets[text_ids + 1]
        )
        windows = windows[in_bounds]
        text_ids = text_ids[in_bounds]
        positions = windows + hashes[
            windows[:, None] + np.arange(WINNOW_WINDOW_SIZE)
        ].argmin(axis=1)
        return (
            hashes[positions],
            text_ids,
            np.searchsorted(word_offsets, positions, "right") - 1,
        )


class Alignment(NamedTuple):
    """A local alignment's score, word span in the text, and matched words."""

    score: int
    first: int
    stop: int
    matched: list[bytes]


def align(
    template: Sequence[bytes], words: Sequence[bytes], low: int, high: int
) -> Alignment:
    """Return the best Smith-Waterman alignment within the band of diagonals ``low`` to ``high``.

    A diagonal is a word's position in the text minus its aligned position in the template.
    """
    band_width = high - low + 1
    scores = [[0] * (band_width + 1)]
    best = (0, -1, 0)
    for row, expected in enumerate(template):
        previous = scores[-1]
        current = [0] * (band_width + 1)
        for col in range(max(0, -row - low), min(band_width, len(words) - row - low)):
            match_score = _MATCH if words[row + low + col] == expected else _MISMATCH
            score = max(
                0,
                previous[col] + match_score,
                previous[col + 1] + _GAP,
                current[col - 1] + _GAP,
            )
            current[col] = score
            if score > best[0]:
                best = score, row, col
        scores.append(current)

    score, row, col = best
    positions = []
    while cell_score := scores[row + 1][col]:
        is_match = words[row + low + col] == template[row]
        if cell_score == scores[row][col] + (_MATCH if is_match else _MISMATCH):
            positions += [row + low + col] * is_match
            row -= 1
        elif cell_score == scores[row][col + 1] + _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    first = min(positions, default=0)
    last = max(positions, default=-1)
    return Alignment(
        score, first, last + 1, [words[position] for position in positions]
    )


class LicenseScanner:
    """Matches texts against tokenized templates using an inverted index of their fingerprints."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        normalized = NormalizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        required = NormalizedTexts(
            pa.array([template.required for template in templates], pa.string())
        )
        self.min_coverage = min_coverage
        self.licenses = [template.license for template in templates]
        self.words = [
            normalized.words(*span) for span in pairwise(normalized.first_words)
        ]
        self.required = [
            set(required.words(*span)) for span in pairwise(required.first_words)
        ]
        self.lengths = np.diff(normalized.first_words)
        self.slack = np.clip(self.lengths // 4, 1, 32)

        hashes, template_ids, word_indices = normalized.fingerprints()
        self.sizes = np.bincount(template_ids, minlength=len(templates))
        if not self.sizes.all() or len(normalized.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                "A template is too short for a fingerprint, or all are too long."
            )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.templates = template_ids[order]
        self.places = (word_indices - normalized.first_words[template_ids])[order]
        self.wanted = (
            np.bincount((hashes % _FILTER_SLOTS).astype(int), minlength=_FILTER_SLOTS)
            > 0
        )

    def _candidates(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, template index, min diagonal, max diagonal) per dense hit cluster."""
        hashes, text_ids, word_indices = texts.fingerprints(self.wanted)
        first, stop = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        hit_indices = lengths_to_parent_indices(stop - first)
        postings = concat_ranges(first, stop - first)
        hits = np.stack(
            [
                word_indices[hit_indices] - self.places[postings],
                self.templates[postings],
                text_ids[hit_indices],
            ]
        )
        diagonals, template_ids, text_ids = hits[:, np.lexsort(hits)]
        is_group_start = differs_from_previous(text_ids, template_ids)
        is_group_start[1:] |= np.diff(diagonals) > self.slack[template_ids[1:]]
        # Consecutive notices are one template length apart, so split groups at that interval.
        diagonal_offsets = (
            diagonals - diagonals[is_group_start][np.cumsum(is_group_start) - 1]
        )
        starts = np.flatnonzero(
            is_group_start
            | differs_from_previous(diagonal_offsets // self.lengths[template_ids])
        )
        hit_counts = np.diff(starts, append=len(text_ids))
        is_dense = (
            hit_counts >= _MIN_CANDIDATE_OVERLAP * self.sizes[template_ids[starts]]
        )
        starts, last_indices = starts[is_dense], (starts + hit_counts - 1)[is_dense]
        columns = (
            text_ids[starts],
            template_ids[starts],
            diagonals[starts],
            diagonals[last_indices],
        )
        return zip(*(column.tolist() for column in columns))

    def _alignments(self, texts: NormalizedTexts) -> Iterator[tuple[int, Alignment]]:
        """Yield (template index, alignment) per qualifying match, with batch-wide word indices."""
        for text_id, template_id, low, high in self._candidates(texts):
            template_words = self.words[template_id]
            required = self.required[template_id]
            low = low - int(self.slack[template_id])
            high = high + int(self.slack[template_id])
            first = max(low, int(texts.first_words[text_id]))
            words = texts.words(
                first, min(high + len(template_words), texts.first_words[text_id + 1])
            )
            if not required.issubset(words):
                continue
            alignment = align(template_words, words, low - first, high - first)
            meets_coverage = (
                len(alignment.matched) / len(template_words) >= self.min_coverage
            )
            if meets_coverage and required.issubset(alignment.matched):
                yield template_id, alignment._replace(
                    first=first + alignment.first, stop=first + alignment.stop
                )

    def scan(self, raw_texts: pa.Array) -> list[list[dict]]:
        """Return each text's matches in position order, resolving overlaps by highest score."""

        def sort_key(match: tuple[int, Alignment]) -> tuple[int, ...]:
            return -match[1].score, self.lengths[match[0]], match[0], match[1].first

        texts, selected = NormalizedTexts(raw_texts), []
        for template_id, alignment in sorted(self._alignments(texts), key=sort_key):
            index = bisect(selected, (alignment.stop,))
            if not index or selected[index - 1][1] <= alignment.first:
                insort(
                    selected,
                    (
                        alignment.first,
                        alignment.stop,
                        template_id,
                        len(alignment.matched),
                    ),
                )

        matches = [[] for _ in range(len(raw_texts))]
        continuation_offsets = np.flatnonzero(texts.data >> 6 == 0b10)
        for first, stop, template_id, num_matched in selected:
            text_id = np.searchsorted(texts.first_words, first, "right") - 1
            byte_offsets = np.array(
                [texts.offsets[text_id], texts.starts[first], texts.stops[stop - 1]]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            matches[text_id].append(
                {
                    "license": self.licenses[template_id],
                    "coverage": num_matched / self.lengths[template_id],
                    "identity": num_matched / (stop - first),
                    "start": start - text_start,
                    "stop": end - text_start,
                }
            )
        return matches


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and the ``matches`` for each row.

    Each match has a ``license``, a ``coverage`` (fraction of template words matched), an
    ``identity`` (fraction of spanned words matched), and zero-based ``start`` and ``stop``
    character offsets. Matching ignores punctuation, line breaks and ASCII case. When matches
    overlap, the highest-scoring one is kept; ties go to the shorter template, then the earlier
    one. Templates are serialized with every task, so their total size is limited to
    ``MAX_TEMPLATE_BYTES``.

    Null or empty texts have no matches, and long texts are not truncated. Each input row produces
    one output row, even if its ID is null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must be above 0 and at most 1.")
    scanner = LicenseScanner(templates, min_coverage)
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", MEGABYTE // 4):
            matches = pa.array(scanner.scan(batch["text"]), matches_type)
            yield batch.drop_columns("text").append_column("matches", matches)

    licenses = F.array_sort(F.array_distinct("matches.license")).alias("licenses")
    scanned_df = select_id_and_text(documents_df).mapInArrow(
        scan_partition, f"doc_id long, matches {_MATCHES_SCHEMA}"
    )
    return scanned_df.select("doc_id", licenses, "matches")
