"""Jobs that take ``(spark, data_dir)`` and run an operator on a full table in a flat directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.ball_tree import exact_neighbours
from clientela.llm.bpe import encode_documents
from clientela.llm.chat import expand_conversations
from clientela.llm.class_model import score_documents
from clientela.llm.language_id import identify_languages, train_language_model
from clientela.llm.licenses import scan_licenses
from clientela.llm.multi_index import approximate_neighbours
from clientela.llm.near_duplicates import group_near_duplicates
from clientela.llm.packing import pack_documents
from clientela.llm.repeats import find_repeats
from clientela.llm.tokens import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` assigned by hashing ``doc_id``."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, adding a token id checksum per piece."""
    pieces_df = pack_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    span_cols = "doc_id", "start", "length"
    return pieces_df.select(
        *span_cols,
        F.crc32("ids").alias("ids_crc32"),
        *pieces_df.drop(*span_cols).columns,
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents, train_language_model(documents.where(~held_out(4)))
    )
    num_runs = F.size("runs").alias("n_runs")
    return predictions_df.select(
        "doc_id", held_out(4), "lang_pred", "score", "n_words", num_runs
    )


def exact_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by quantised inner product for every 100th vector."""
    return exact_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a class-based language model, holding out a seventh from training."""
    scored_df = score_documents(read_table(spark, data_dir, "documents"), ~held_out(7))
    return scored_df.select(
        "doc_id", held_out(7), *scored_df.drop("doc_id", "in_training").columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 and flag the canonical documents."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license match with its coverage and span, or nulls for unmatched documents."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", F.inline_outer("matches"))


def approximate_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner-product neighbours of every 20th vector using hashing."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(embeddings, F.col("vec_id") % 20 == 0)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with its target span."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's duplicated bytes and spans, and hash the remaining bytes."""
    zero = F.lit(0).cast("bigint")
    num_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.stop - span.start
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        num_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
