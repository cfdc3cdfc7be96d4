"""Score texts with a Brown class-based bigram model.

P(word | previous word) = P(class | previous class) * P(word | class). Emissions use add-one
smoothing, including a single unknown word. Transitions use Witten-Bell interpolation with the class
frequencies. Every text therefore has nonzero probability, and next-token probabilities sum to one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_array,
    rebatch_by_bytes,
    byte_view,
    list_array,
    list_view,
)
from clientela.llm.corpus import select_id_and_text, materialize_phase
from clientela.llm.word_classes import (
    NUM_CLASSES,
    CORE_VOCAB_SIZE,
    END_TOKEN,
    cluster_words,
    count_bigrams,
    tokenize,
)
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize

# Frequent words within these limits are looked up in each task; the rest are resolved by a join.
MAX_BROADCAST_WORDS = 1 << 18
_MAX_BROADCAST_WORD_BYTES = 32
_PENDING_CLASS = 255
_PARTLY_CLASSIFIED_SCHEMA = (
    "doc_id long, in_training boolean, n_known long, log_counts double, classes binary, "
    "rare array<string>"
)


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, without splitting ties."""
    short_words = vocabulary.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    bucket_expr = F.floor(F.log2("count") * 16)
    histogram = (
        short_words.groupBy(bucket_expr.alias("level")).agg(F.count("*")).collect()
    )
    total_words, cutoff = 0, -1
    for bucket, num_words in sorted(histogram, reverse=True):
        if (total_words := total_words + num_words) > limit:
            cutoff = bucket
            break
    return (
        short_words.where((bucket_expr > cutoff) | (F.col("word") == END_TOKEN))
        .toArrow()
        .combine_chunks()
    )


def _classify_frequent(texts: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Encode each text as ``classes``, one byte per token, marking ``rare`` words as pending."""

    def classify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", 2 * MEGABYTE):
            distinct, codes, offsets = tokenize(batch["text"])
            vocab_idx = pc.index_in(distinct, frequent_words["word"])
            counts = frequent_words["count"].take(vocab_idx).fill_null(0).to_numpy()
            classes = (
                frequent_words["word_class"]
                .take(vocab_idx)
                .fill_null(_PENDING_CLASS)
                .to_numpy()
            )
            classes = np.where(pc.equal(distinct, END_TOKEN), 0, classes).astype(
                np.uint8
            )[codes]
            pending = np.flatnonzero(classes == _PENDING_CLASS)
            rare_words = list_array(
                distinct.take(codes[pending]), np.searchsorted(pending, offsets)
            )
            starts = offsets[:-1]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_known", np.add.reduceat((counts > 0)[codes], starts, dtype=int)
                )
                .append_column(
                    "log_counts", np.add.reduceat(np.log10(counts + 1)[codes], starts)
                )
                .append_column("classes", binary_array(classes, offsets))
                .append_column("rare", rare_words)
            )

    return texts.mapInArrow(classify_batches, _PARTLY_CLASSIFIED_SCHEMA)


def _classify(
    texts: DataFrame, vocabulary: DataFrame, unknown_class: int, broadcast_words: int
) -> DataFrame:
    """Return each text's token ``classes``, known-token count and sum of log10(count + 1)."""
    partly_classified = _classify_frequent(
        texts, _collect_frequent_words(vocabulary, broadcast_words)
    )
    partly_classified = materialize(
        partly_classified.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = partly_classified.select(
        "row", F.posexplode("rare").alias("place", "word")
    )
    word_class = F.coalesce("word_class", F.lit(unknown_class))
    packed_position_class = F.col("place").cast("bigint") * 256 + word_class
    rare_lookups = (
        lookup_join(rare_words, vocabulary, "word")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(packed_position_class)).alias("answers"),
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    joined = partly_classified.join(rare_lookups, "row", "left").select(
        "doc_id",
        "in_training",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("rare_log_counts")).alias("log_counts"),
        "classes",
        F.coalesce("answers", F.array()).alias("answers"),
    )

    def fill_pending_classes(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "classes", MEGABYTE):
            classes, offsets = byte_view(batch["classes"])
            classes = classes.copy()
            classes[classes == _PENDING_CLASS] = list_view(batch["answers"])[0] % 256
            filled = binary_array(classes, offsets)
            yield batch.drop_columns(["classes", "answers"]).append_column(
                "classes", filled
            )

    return joined.mapInArrow(fill_pending_classes, joined.drop("answers").schema)


def _iter_class_sequences(batches: Batches) -> Iterator[np.ndarray]:
    return (
        byte_view(batch["classes"])[0]
        for batch in rebatch_by_bytes(batches, "classes", MEGABYTE)
    )


def compute_smoothed_transitions(
    bigram_counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Compute P(class | previous class) from bigram counts and per-class emission count totals."""
    num_successors = np.maximum((bigram_counts > 0).sum(axis=1, keepdims=True), 1)
    return (bigram_counts + num_successors * class_totals / class_totals.sum()) / (
        bigram_counts.sum(axis=1, keepdims=True) + num_successors
    )


def _with_transition_scores(
    classified: DataFrame, transition_scores: np.ndarray
) -> DataFrame:
    """Replace ``classes`` with each text's sum of ``transition_scores[previous class, class]``."""

    def sum_transition_scores(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "classes", MEGABYTE):
            classes, offsets = byte_view(batch["classes"])
            sums = np.add.reduceat(
                transition_scores[np.roll(classes, 1), classes], offsets[:-1]
            )
            yield batch.drop_columns("classes").append_column("steps", sums)

    schema = (
        classified.drop("classes")
        .withColumn("steps", F.lit(None).cast("double"))
        .schema
    )
    return classified.mapInArrow(sum_transition_scores, schema)


def score_documents(
    documents: DataFrame,
    training: Column,
    classes: int = NUM_CLASSES,
    core_words: int = CORE_VOCAB_SIZE,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Fit the model on rows where ``training`` is true, then score all rows.

    Each text is tokenized into words plus an end token. The output has ``doc_id``, ``in_training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10
    probability), ``perplexity`` and ``base_score`` (the score under an add-one unigram model).
    ``broadcast_words`` limits the words sent to every task and does not affect the result.

    Null or empty text has only the end token, and long texts are not truncated. Every row is counted
    and scored, even if its id is null or duplicated. Ties in word count are broken lexicographically.
    Without training rows, every token is unknown. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_id_and_text(
        documents, F.coalesce(training, F.lit(False)).alias("in_training")
    )
    vocabulary = cluster_words(texts.where("in_training"), classes, core_words)
    agg_exprs = F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)
    token_counts, vocab_sizes, singleton_counts = class_stats = np.zeros(
        (3, classes + 1), np.int64
    )
    for word_class, *values in (
        vocabulary.groupBy("word_class").agg(*agg_exprs).collect()
    ):
        class_stats[:, word_class] = values
    unknown_class = 1 + int(singleton_counts[1:].argmax())
    class_totals = token_counts + vocab_sizes
    class_totals[unknown_class] += 1
    class_totals[0] = max(class_totals[0], 1)

    classified = materialize_phase(
        _classify, texts, vocabulary, unknown_class, broadcast_words
    )
    train_sequences = classified.where("in_training").select("classes")
    bigram_counts = count_bigrams(
        train_sequences, _iter_class_sequences, len(class_totals)
    )
    transitions = compute_smoothed_transitions(bigram_counts, class_totals)
    transition_scores = np.log10(
        np.divide(
            transitions, class_totals, np.ones_like(transitions), where=class_totals > 0
        )
    )

    scored = classified.withColumn("n_tokens", F.length("classes").cast("bigint"))
    base_norm = F.col("n_tokens") * float(
        np.log10(token_counts.sum() + vocab_sizes.sum() + 1)
    )
    score = F.col("log_counts") + F.col("steps")
    return _with_transition_scores(scored, transition_scores).select(
        "doc_id",
        "in_training",
        "n_tokens",
        "n_known",
        F.lit(int(token_counts.sum())).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - base_norm).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
