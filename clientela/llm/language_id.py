"""Word-level language identification with a linear-chain CRF, aggregated per document.

Labels are only available per document, so the model is trained on synthetic code-switched chains.
These are spliced from runs of words in the labelled documents, so each word's language is known.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Words,
    rebatch_by_bytes,
    differs_from_previous,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from clientela.llm.corpus import sanitized_text
from clientela.llm.crf import WordTagger
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

UNDETERMINED = "und"

_MEAN_RUN_WORDS = 24
_RUNS_PER_CHAIN = 3
_CHAINS_PER_UPDATE = 32
_EPOCHS = 2
_MIN_TRAINING_WORDS = 100_000
# Minimum occurrences in a language's sample for a word to be included in its lexicon.
_MIN_LEXICON_COUNT = 4
# Divided by the number of languages to get the bytes of text tagged per batch.
_TAG_BATCH_BYTES = 16 * MEGABYTE
_PREDICTION_SCHEMA = (
    "struct<lang_pred:string, score:double, n_words:long, "
    "runs:array<struct<lang:string, first_word:long, n_words:long>>>"
)


class LanguageModel(NamedTuple):
    """The learned languages in alphabetical order, and a tagger whose labels index into them."""

    languages: Sequence[str]
    tagger: WordTagger


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.where(pc.match_substring_regex(words.distinct, r"\pL"))


def _sample_excerpts(
    labelled_df: DataFrame, per_language: int, max_documents: int, excerpt_chars: int
) -> pa.Table:
    """Sample one excerpt per distinct text, interleaving languages to fully include rare ones.

    The sampling rank (``turn``) is the text's hash scaled by its language's text count, which
    avoids a per-language sort. Duplicates share a rank, so they are also counted only once.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts_df = materialize(
        texts_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("count"))
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", (text_hash % (max_offset + 1)).cast("int") + 1, F.lit(excerpt_chars)
    )
    return (
        lookup_join(texts_df, counts_df, "lang", "inner")
        .select(
            "lang",
            excerpt.alias("text"),
            (text_hash / 2.0**63 * F.col("count")).alias("turn"),
        )
        .where(F.col("turn") <= per_language)
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(max_documents)
        .toArrow()
    )


def _build_training_chains(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Split texts into runs and shuffle them into chains. Return word indices and chain offsets."""
    is_boundary = rng.random(offsets[-1] + 1) < 1 / _MEAN_RUN_WORDS
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    epochs = max(_EPOCHS, min(_MIN_TRAINING_WORDS // offsets[-1], 1_000))
    run_order = np.concatenate(
        [rng.permutation(len(boundaries) - 1) for _ in range(epochs)]
    )
    lengths = np.diff(boundaries)[run_order]
    run_offsets = lengths_to_offsets(lengths)
    return concat_ranges(boundaries[run_order], lengths), np.append(
        run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1]
    )


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 500,
    max_documents: int = 20_000,
    excerpt_chars: int = 1_000,
) -> LanguageModel:
    """Train a model on the ``text`` of a bounded sample of rows with a non-null ``lang``.

    The sample has one excerpt of ``excerpt_chars`` characters from each of about ``per_language``
    texts per language, capped at ``max_documents`` in total. Sampling is by text hash, so
    duplicates have no effect. If there are no labelled words, the model only predicts ``und``.
    """
    sample = _sample_excerpts(labelled_df, per_language, max_documents, excerpt_chars)
    words = _extract_words_with_letters(sample["text"].combine_chunks())
    if not len(words.codes):
        return LanguageModel(
            [UNDETERMINED], WordTagger(words.distinct[:0], np.zeros((0, 1), bool))
        )
    counts = np.diff(words.offsets)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[counts > 0], return_inverse=True
    )
    labels = labels.repeat(counts[counts > 0])

    pairs, pair_counts = np.unique(
        words.codes * np.int64(len(languages)) + labels, return_counts=True
    )
    pair_codes, pair_labels = np.divmod(
        pairs[pair_counts >= _MIN_LEXICON_COUNT], len(languages)
    )
    lexicon_codes, lexicon_indices = np.unique(pair_codes, return_inverse=True)
    in_lexicon = np.zeros((len(lexicon_codes), len(languages)), bool)
    in_lexicon[lexicon_indices, pair_labels] = True

    tagger = WordTagger(pc.utf8_lower(words.distinct.take(lexicon_codes)), in_lexicon)
    word_indices, chain_offsets = _build_training_chains(
        words.offsets, np.random.default_rng(0)
    )
    tagger.fit(
        words.distinct.take(words.codes[word_indices]),
        labels[word_indices],
        chain_offsets,
        _CHAINS_PER_UPDATE,
    )
    return LanguageModel(languages.tolist(), tagger)


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _extract_words_with_letters(texts)
    marginals = model.tagger.marginals(*words)
    languages = pa.array([*model.languages, UNDETERMINED])
    counts = np.diff(words.offsets)
    text_starts = words.offsets[:-1][counts > 0]
    scores = np.zeros((len(texts), len(model.languages)))
    scores[counts > 0] = (
        np.add.reduceat(marginals, text_starts, dtype=float) / counts[counts > 0, None]
    )
    text_labels = np.where(counts > 0, scores.argmax(axis=1), len(model.languages))

    word_labels = marginals.argmax(axis=1)
    is_run_start = differs_from_previous(word_labels)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, words.offsets)
    first_word = run_starts - words.offsets[:-1].repeat(np.diff(run_offsets))
    run_fields = [
        languages.take(word_labels[run_starts]),
        first_word,
        np.diff(run_starts, append=len(word_labels)),
    ]
    runs = pa.StructArray.from_arrays(run_fields, ["lang", "first_word", "n_words"])
    fields = [
        languages.take(text_labels),
        scores.max(axis=1).clip(0, 1),
        counts,
        list_array(runs, run_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "n_words", "runs"])


def _prediction_column(model: LanguageModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        max_bytes = _TAG_BATCH_BYTES // max(len(model.languages), 4)
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", max_bytes
        )
        return pa.concat_arrays(
            [_predict_batch(batch["text"], model) for batch in batches]
        )

    return predict_language(sanitized_text())


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_words`` and monolingual ``runs`` per row.

    Only words containing a letter are counted. Each text is tagged as a single chain, regardless
    of length. ``lang_pred`` is the language with the highest expected fraction of the words, and
    ``score`` is that fraction; ties go to the first language. A text that is null or has no
    letters is labelled ``und`` with a score of 0.

    Each input row produces one output row, even if its ID is null or duplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    predictions_df = documents_df.select(
        F.col("doc_id").cast("bigint"), _prediction_column(model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose top language's fraction of words exceeds ``min_score``."""
    return documents_df.where(_prediction_column(model)["score"] > min_score)
