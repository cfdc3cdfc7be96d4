"""Document schema helpers and materialization of intermediate tables.

A document is a row with an integer ``doc_id`` and a ``text``. Ids may be null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.sources.scratch import new_scratch_path, scratch_scope

# Rows with the same composite key have the same id and text, so they share all results.
ROW_KEY = ["id_key", "text_key"]


def sanitized_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text"), *extra_cols
    )


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions, which are non-null and deterministic."""
    doc_id = F.col("doc_id").cast("bigint")
    key_exprs = F.coalesce(doc_id, F.lit(0)), F.xxhash64(
        doc_id, F.col("text").cast("string")
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY)]


def join_on_row_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized ``results`` on ``ROW_KEY``, nesting each input row in a ``document`` struct.

    Both sides are plain scans, so adaptive query execution can split skew caused by duplicate rows.
    """
    keyed = documents.select(F.struct("*").alias("document"), *row_key_columns())
    return keyed.join(results, ROW_KEY, how)


def materialize_phase(
    phase: Callable[..., DataFrame], df: DataFrame, *args
) -> DataFrame:
    """Materialize ``phase(df, *args)`` to Parquet and clean up its intermediate tables.

    Spark deletes shuffle files only after the JVM garbage-collects their handle. Triggering GC
    before and after the write stops shuffle files from accumulating on disk across phases.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    collect_garbage = spark._jvm.System.gc
    with scratch_scope():
        result = phase(df, *args)
        collect_garbage()
        result.write.parquet(path, compression="zstd")
    materialized = spark.read.schema(result.schema).parquet(path)
    collect_garbage()
    return materialized
