"""Test exchange clustering and class-based scoring against count-based reference calculations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.llm.class_model import score_documents
from clientela.llm.queries import document_perplexities, read_table
from clientela.llm.word_classes import (
    count_class_bigrams,
    cluster_words,
    run_exchange_clustering,
)
from tests.compare import assert_rows, assert_same_table, collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents_df

PARTS_OF_SPEECH = [
    [f"{pos_tag}{n}" for n in range(8)] for pos_tag in ("article", "noun", "verb")
]


def generate_sentences(num_sentences):
    """Generate synthetic sentences that cycle through the parts of speech in a fixed order."""
    rng = random.Random(0)
    return [
        (n, " ".join(map(rng.choice, PARTS_OF_SPEECH * 4)))
        for n in range(num_sentences)
    ]


def assert_unigram_metrics(scored_df, rows, is_training):
    tokenized_docs = [[*(text or "").encode().lower().split(), b""] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for t in tokens
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
            round(base_score, 4),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        for base_score in [
            math.fsum(math.log10((counts[t] + 1) / denominator) for t in tokens)
        ]
    ]
    metric_columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("base_score", 4),
    )
    assert_rows(scored_df.select(*metric_columns), expected)


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3_000) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def compute_log_likelihood(assignments):
        class_bigrams = count_class_bigrams(bigrams, assignments)
        class_counts = class_bigrams.sum(axis=1)
        return (class_bigrams * np.log(class_bigrams.clip(1))).sum() - 2 * (
            class_counts * np.log(class_counts.clip(1))
        ).sum()

    word_classes = run_exchange_clustering(bigrams, 3)
    candidates = [
        np.where(word_mask, class_id, word_classes)
        for word_mask in np.eye(12, dtype=bool)[1:-1]
        for class_id in (1, 2, 3)
    ]
    assert max(map(compute_log_likelihood, candidates)) == pytest.approx(
        compute_log_likelihood(word_classes), abs=1e-6
    )


@pytest.mark.parametrize("core_words", [100, 15])
def test_clusters_words_by_part_of_speech(spark, core_words):
    words_df = cluster_words(
        make_documents_df(spark, generate_sentences(200)), 3, core_words
    )
    classes_df = words_df.groupBy("word_class").agg(
        F.sort_array(F.collect_list("word"))
    )
    assert sorted(members for _, members in collect_rows(classes_df)) == [
        [""],
        *PARTS_OF_SPEECH,
    ]


def test_broadcast_and_join_scores_match_on_edge_cases(spark, as_if_large):
    rows = [*EDGE_CASE_DOCUMENTS, *generate_sentences(30)]
    scored_dfs = [
        score_documents(
            make_documents_df(spark, rows),
            F.col("doc_id") % 2 == 0,
            4,
            40,
            broadcast_words,
        )
        for broadcast_words in (5, 10**6)
    ]
    assert_same_table(*scored_dfs)
    assert_unigram_metrics(
        scored_dfs[0], rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )


def test_text_probabilities_sum_to_one(spark):
    training_rows = [(-1, "a"), (-1, ""), (-1, "")] * 9
    texts = [
        f"{n:b}"[1:].replace("0", "a ").replace("1", "unknown ") for n in range(1, 2**8)
    ]
    scored_df = score_documents(
        make_documents_df(spark, [*training_rows, *enumerate(texts)]),
        F.col("doc_id") < 0,
    )
    total_probability = (
        scored_df.where("NOT in_training").agg(F.sum(F.pow(10.0, "score"))).first()[0]
    )
    assert 0.999 < total_probability <= 1


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_documents(make_documents_df(spark, [(1, "a b")]), F.lit(False))
    assert_rows(
        scored_df.select("n_tokens", "n_known", F.round("perplexity", 9)), [(3, 0, 2.0)]
    )
    assert_rows(score_documents(make_documents_df(spark, []), F.lit(True)), [])


def test_class_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scored_df = document_perplexities(spark, sample_dir)
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_unigram_metrics(
        scored_df, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
