"""Test the CRF against brute-force enumeration, and language identification on held-out texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.llm.crf import forward_backward
from clientela.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from clientela.llm.queries import document_languages, read_table
from tests.compare import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(1, None, "dd"), (2, "123", "ee"), (3, generate_text(80, 0), None)]
    return train_language_model(
        make_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        word_indices = range(start, stop)
        path_scores = scores[word_indices, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, offsets, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_same_language_transitions_score_highest(model):
    assert model.languages == list(SYLLABLES)
    assert (model.tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_duplicates_do_not_count_towards_per_language_sample_limit(spark):
    rows = [
        (n, generate_text(80, n, language), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    duplicates = [(n, generate_text(80, 0, "bb"), "bb") for n in range(10, 3_000)]
    baseline_model, model_with_duplicates = (
        train_language_model(
            make_documents_df(spark, training_rows, LABELLED_SCHEMA), per_language=20
        )
        for training_rows in (rows, rows + duplicates)
    )
    assert model_with_duplicates.languages == list(SYLLABLES)
    np.testing.assert_array_equal(
        model_with_duplicates.tagger.weights, baseline_model.tagger.weights
    )


def test_labels_words_in_code_switched_text(spark, model):
    text = f"{generate_text(30, 91, 'aa')} 42 {generate_text(60, 92, 'bb')} {generate_text(10, 93, 'cc')}"
    prediction = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.6, abs=0.02),
    )
    assert prediction.runs == [("aa", 0, 30), ("bb", 30, 60), ("cc", 90, 10)]


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(5_000, 1, 'aa')} {generate_text(15_000, 2, 'cc')}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_scores_edge_case_documents(spark, model):
    predictions_df = identify_languages(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    )
    scored_df = predictions_df.where(F.col("score").between(0, 1))
    assert_rows(
        scored_df.select("doc_id"), [(doc_id,) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    undetermined_df = predictions_df.where("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert_rows(undetermined_df, [(doc_id, 0.0) for doc_id in (-1, -2, -3, -4, None)])


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(30, 7, language) for language in SYLLABLES)
    documents_df = make_documents_df(
        spark, [(1, generate_text(9, 8, "bb")), (2, mixed_text), (3, None), (4, "12")]
    )
    assert_rows(
        filter_by_language_score(documents_df, model, 0.5).select("doc_id", "score"),
        [(1, "clash")],
    )


def test_all_texts_are_undetermined_without_labels(spark):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert_rows(identify_languages(empty_df, model), [])
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "word"), (2, None)]), model
    )
    assert_rows(predictions_df.select("lang_pred"), [("und",), ("und",)])


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.95
    )
