"""Canonicalization of categorical values that differ only in case, accents or whitespace."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import FeedDataFrames
from clientela.functions.text import WHITESPACE_PATTERN
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.sources.scratch import materialize


def normalize_spelling(text: Column) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def normalize_nfd(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = F.regexp_replace(normalize_nfd(F.lower(text)), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(unaccented, f"{WHITESPACE_PATTERN}+", " "))


def build_canonical_spellings(bronze_tables: FeedDataFrames) -> DataFrame:
    """Map each categorical value to the most common spelling with the same normalized form.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF, on distinct values only.
    """
    values_df = union_by_name(
        df.unpivot([], feed.categories, "column_name", "raw_value")
        for feed, df in bronze_tables.items()
    )
    counts_df = (
        values_df.dropna()
        .groupBy(values_df.columns)
        .agg(F.count("*").alias("row_count"))
    )
    spellings_df = materialize(
        counts_df.withColumn("folded", normalize_spelling(F.col("raw_value")))
    )
    most_common = F.min_by("raw_value", F.struct(-F.col("row_count"), "raw_value"))
    canonical_df = spellings_df.groupBy("column_name", "folded").agg(
        most_common.alias("canonical")
    )
    mapped_df = lookup_join(spellings_df, canonical_df, ["column_name", "folded"])
    return mapped_df.select(*spellings_df.columns, "canonical")
