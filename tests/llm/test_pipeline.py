"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clientela.sources.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_each_stage(spark, rows):
    docs_df = make_documents_df(spark, rows, DOCUMENT_SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, ""))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(60, "passage")
    texts = {n: generate_text(200, n, ("aa", "bb")[n % 2]) for n in range(10)} | {
        10: "1234",
        11: generate_text(200, 0),
        12: replace_random_words(generate_text(200, 2), 2, 0),
        14: f"kalo.{passage}!{generate_text(50, 14)}",
        16: f"turo,{passage}?{generate_text(50, 16)}",
    }
    labels = dict(enumerate(["aa", "bb"] * 5))
    rows = [(n, text, labels.get(n), None, 0) for n, text in texts.items()]
    identified_df, deduplicated_df, cleaned_df, packed_df = run_each_stage(spark, rows)
    assert_rows(identified_df.select("doc_id"), [(n,) for n in texts if n != 10])
    assert_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in texts if n not in (10, 11, 12)]
    )
    expected_texts = {n: texts[n].replace(passage, "") for n in (*range(10), 14, 16)}
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_chars"),
        [(n, t, len(t)) for n, t in expected_texts.items()],
    )
    assert_rows(
        packed_df.where("start = 0").select("doc_id"), [(n,) for n in expected_texts]
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_DOCUMENTS, [-5, -6, -8, -8, None]), ([], [])]
)
def test_handles_unlabelled_edge_cases_and_empty_input(spark, rows, kept):
    packed_df = run_each_stage(spark, [(*row, None, None, None) for row in rows])[-1]
    assert_rows(
        packed_df.where("start = 0").select("doc_id"), [(doc_id,) for doc_id in kept]
    )


def test_packs_most_sample_documents_into_sequences(spark, sample_dir):
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    totals = collect_rows(
        pieces_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length"))
    )
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)
    assert (
        0.8
        < len(totals) / spark.read.parquet(f"{sample_dir}/documents.parquet").count()
        < 1
    )
