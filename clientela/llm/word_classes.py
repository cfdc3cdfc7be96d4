"""Brown word clustering with the exchange algorithm.

Each word is reassigned to the class that maximises the likelihood of the class bigram model. The
most frequent words, the *core* vocabulary, are reassigned until convergence. All other words are
then assigned once, in parallel, with the core classes fixed. All counts cover the whole corpus. See
Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering", 1998.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    Words,
    binary_array,
    rebatch_by_bytes,
    byte_view,
    differs_from_previous,
    find_group_starts,
    lengths_to_parent_indices,
    split_words,
)
from clientela.llm.corpus import materialize_phase, sanitized_text

# End-of-text token, which also precedes the first word of the next text. Always in class 0.
END_TOKEN = ""
NUM_CLASSES = 64
CORE_VOCAB_SIZE = 1_024

_COUNT_BATCH_BYTES = 4 * MEGABYTE
_MIN_GAIN = 1e-12
_WORDS_PER_BATCH = 2_048
# A context id and its per-batch count are packed into 32 bits; the id takes this many low bits.
_CONTEXT_BITS = 9


def tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append ``END_TOKEN``."""
    vocab, codes, offsets = split_words(texts)
    if (end_code := vocab.index(END_TOKEN).as_py()) < 0:
        end_code = len(vocab)
        vocab = pa.concat_arrays([vocab, pa.array([END_TOKEN], vocab.type)])
    return Words(
        vocab,
        np.insert(codes, offsets[1:], end_code),
        offsets + np.arange(len(offsets)),
    )


def _iter_token_batches(batches: Batches) -> Iterator[Words]:
    return (
        tokenize(batch["text"])
        for batch in rebatch_by_bytes(batches, "text", _COUNT_BATCH_BYTES)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def count_class_bigrams(bigrams: np.ndarray, assigned: np.ndarray) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(assigned.max() + 1)[assigned]
    return membership.T @ bigrams @ membership


def run_exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster the words of a square bigram count matrix until no single move improves likelihood.

    Class 0 is reserved for the first word and class ``num_classes + 1`` for the last.
    """
    assigned = np.concatenate(
        [[0], np.arange(len(bigrams) - 2) % num_classes + 1, [num_classes + 1]]
    )
    counts = count_class_bigrams(bigrams, assigned)
    changed = True
    min_gain = _MIN_GAIN * _x_log_x(bigrams.sum())

    def update_counts(class_id: int, sign: int) -> None:
        counts[class_id] += sign * next_counts
        counts[:, class_id] += sign * prev_counts
        counts[class_id, class_id] += sign * self_count

    while changed:
        changed = False
        for word in range(1, len(bigrams) - 1):
            old_class, self_count = assigned[word], bigrams[word, word]
            next_counts, prev_counts = (
                np.bincount(assigned, n) for n in (bigrams[word], bigrams[:, word])
            )
            next_counts[old_class] -= self_count
            prev_counts[old_class] -= self_count
            update_counts(old_class, -1)
            diagonal = counts.diagonal()
            gains = (
                _x_log_x_delta(counts, next_counts).sum(axis=1)
                + _x_log_x_delta(counts.T, prev_counts).sum(axis=1)
                + (
                    _x_log_x_delta(diagonal, next_counts + prev_counts + self_count)
                    - _x_log_x_delta(diagonal, next_counts)
                )
                - _x_log_x_delta(diagonal, prev_counts)
                - 2
                * _x_log_x_delta(
                    counts.sum(axis=1) + prev_counts, next_counts.sum() + self_count
                )
            )
            best_class = 1 + gains[1:-1].argmax()
            if gains[best_class] > gains[old_class] + min_gain:
                assigned[word], changed = best_class, True
            update_counts(assigned[word], 1)
    return assigned


def _get_top_words(texts: DataFrame, words: int) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for tokens in _iter_token_batches(batches):
            counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            yield pa.record_batch({"word": tokens.distinct, "count": counts})

    counts = texts.mapInArrow(count_words, "word string, count long").where(
        F.col("word") != END_TOKEN
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return totals.orderBy(F.desc("count"), "word").limit(words)


def _get_core_indices(tokens: Words, core: pa.Array) -> np.ndarray:
    """Return each token's index in ``core``, or ``len(core)`` for out-of-vocabulary words."""
    return (
        pc.index_in(tokens.distinct, core).fill_null(len(core)).to_numpy()[tokens.codes]
    )


def count_bigrams(
    df: DataFrame,
    sequence_fn: Callable[[Batches], Iterator[np.ndarray]],
    vocab_size: int,
) -> np.ndarray:
    """Count bigrams of ids below ``vocab_size`` in ``sequence_fn(batches)``, with wraparound."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size * vocab_size, np.int64)
        for ids in sequence_fn(batches):
            flat_indices = np.roll(ids, 1).astype(np.int64) * vocab_size + ids
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        df.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
    )
    flat_indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return (
        np.bincount(flat_indices, counts, vocab_size * vocab_size)
        .reshape(vocab_size, vocab_size)
        .astype(float)
    )


def _count_contexts(
    texts: DataFrame, core: pa.Array, assigned: np.ndarray
) -> DataFrame:
    """Return bit-packed counts of the classes preceding and following each word, per batch."""
    num_classes = int(assigned.max()) + 1
    max_count = (1 << 32 - _CONTEXT_BITS) - 1

    def count_partition(batches: Batches) -> Batches:
        for tokens in _iter_token_batches(batches):
            classes = assigned.astype(np.int16)[_get_core_indices(tokens, core)]
            keys = np.tile(tokens.codes.astype(np.int64) << _CONTEXT_BITS, 2)
            keys += np.concatenate(
                [np.roll(classes, 1), np.roll(classes, -1) + num_classes]
            )
            keys.sort()
            is_run_start = differs_from_previous(keys)
            is_run_start[::max_count] = True
            run_starts = np.flatnonzero(is_run_start)
            counts = np.diff(run_starts, append=len(keys))
            keys = keys[run_starts]
            packed = (counts << _CONTEXT_BITS | keys % 2**_CONTEXT_BITS).astype(
                np.uint32
            )
            offsets = np.searchsorted(
                keys >> _CONTEXT_BITS, np.arange(len(tokens.distinct) + 1)
            )
            yield pa.record_batch(
                {"word": tokens.distinct, "seen": binary_array(packed, offsets)}
            )

    return texts.mapInArrow(count_partition, "word string, seen binary")


def _sum_context_counts(
    batches: Batches, num_contexts: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield distinct words and their summed context counts. Input must be sorted by word."""
    last_word, last_sums = None, None
    for batch in batches:
        for chunk_start in range(0, len(batch), _WORDS_PER_BATCH):
            chunk = batch[chunk_start : chunk_start + _WORDS_PER_BATCH]
            starts, (data, offsets) = find_group_starts(chunk, ["word"]), byte_view(
                chunk["seen"]
            )
            count, context = np.divmod(data.view(np.uint32), 2**_CONTEXT_BITS)
            flat_indices = (
                lengths_to_parent_indices(
                    np.diff(offsets[starts], append=len(data)) // 4
                )
                * num_contexts
                + context
            )
            sums = np.bincount(flat_indices, count, len(starts) * num_contexts).reshape(
                -1, num_contexts
            )
            words = chunk["word"].take(starts)
            if words[:1] == last_word:
                sums[:1] += last_sums
            elif last_word is not None:
                yield last_word, last_sums
            yield words[:-1], sums[:-1]
            last_word, last_sums = words[-1:], sums[-1:]
    if last_word is not None:
        yield last_word, last_sums


def _assign_word_classes(
    texts: DataFrame, core: pa.Array, assigned: np.ndarray, counts: np.ndarray
) -> DataFrame:
    """Return every word with its count and class.

    A non-core word's count is small relative to a class total, so its gain from joining a class
    is, to first order, the log-likelihood of its contexts under that class's context distribution.
    """
    class_totals = counts.sum(axis=1)
    prior = (class_totals + 1) / (class_totals + 1).sum()
    smoothed_counts = np.concatenate([counts, counts.T]) + np.tile(prior, 2)[:, None]
    log_probs = np.log(smoothed_counts / (class_totals + 1))[:, 1:-1]

    def assign_classes(batches: Batches) -> Batches:
        for words, sums in _sum_context_counts(batches, len(log_probs)):
            core_class = pc.take(assigned, pc.index_in(words, core))
            word_class = pc.coalesce(
                core_class, 1 + (sums @ log_probs).argmax(axis=1)
            ).cast(pa.int32())
            count = sums.sum(axis=1).astype(np.int64) // 2
            yield pa.record_batch(
                {"word": words, "count": count, "word_class": word_class}
            )

    contexts_df = (
        _count_contexts(texts, core, assigned)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    return contexts_df.mapInArrow(
        assign_classes, "word string, count long, word_class int"
    )


def cluster_words(
    documents: DataFrame,
    num_classes: int = NUM_CLASSES,
    core_vocab_size: int = CORE_VOCAB_SIZE,
) -> DataFrame:
    """Return a materialized table of ``word``, ``count`` and ``word_class`` for tokens in ``text``.

    Text is split on ASCII whitespace and A-Z are lowercased. Word classes range from 1 to
    ``num_classes``. Only core bigram counts (``core_vocab_size`` squared) are sent to the driver.
    """
    if not 1 <= num_classes <= 254:
        raise ValueError("There must be 1 to 254 classes.")
    texts = documents.select(sanitized_text().alias("text"))
    top_words = materialize_phase(_get_top_words, texts, core_vocab_size).toArrow()
    sorted_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    core = pa.array([END_TOKEN, *sorted_words["word"].to_pylist()])

    def iter_core_sequences(batches: Batches) -> Iterator[np.ndarray]:
        return (
            _get_core_indices(tokens, core) for tokens in _iter_token_batches(batches)
        )

    bigrams = count_bigrams(texts, iter_core_sequences, len(core) + 1)
    assigned = run_exchange_clustering(bigrams, num_classes)
    return materialize_phase(
        _assign_word_classes,
        texts,
        core,
        assigned,
        count_class_bigrams(bigrams, assigned),
    )
