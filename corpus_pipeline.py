"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return their input columns. Extra columns pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.corpus import materialize_phase
from clientela.llm.language_id import filter_by_language_score, train_language_model
from clientela.llm.near_duplicates import drop_near_duplicates
from clientela.llm.queries import build_packed_pieces, read_table
from clientela.llm.repeats import remove_repeats
from clientela.sources.scratch import materialize

MIN_LANGUAGE_SHARE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose words are mostly in one language, using a model trained on ``lang``.

    Null texts and texts with no letters are dropped. If there are no labels, all others are kept.
    """
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SHARE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Texts with no words never match other texts, but identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null texts stay null, with null ``n_chars``.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Every input row is packed. A null text is encoded as just the end token.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def _run_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return STAGES[-1][1](docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder. Only the final one is kept.
    """
    return materialize_phase(
        _run_all_stages, read_table(spark, sf_dir, "documents"), sf_dir
    )
