"""Survivorship rules that build a golden record for each customer with multiple codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMERS, CUSTOMER_KEY, NO_DATA, DEFAULT_BIRTH_DATE
from clientela.functions.text import is_placeholder
from clientela.operators.joins import lookup_join
from clientela.quality.values import with_rut_validation
from clientela.sources.scratch import materialize

_CLUSTER_COLUMNS = ["cluster_id", "cluster_size"]


def _clean_attributes(members_df: DataFrame) -> DataFrame:
    """Clean attributes and normalize RUTs. Invalid RUTs and placeholder birth dates become null."""
    validated_df = with_rut_validation(members_df).withColumn(
        "rut", F.col("rut_normal")
    )
    birth_date = F.nullif("fecha_nacimiento", F.lit(DEFAULT_BIRTH_DATE))
    return CUSTOMERS.cleaned(validated_df, keep=_CLUSTER_COLUMNS).withColumn(
        "fecha_nacimiento", birth_date
    )


def build_golden_records(customers_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Select each attribute's most frequent non-placeholder value for every multi-key cluster.

    Ties go to the lowest value. Counts are aggregated per value, so no cluster is ever collected.
    """
    multi_key_clusters_df = materialize(clusters_df.where(F.col("cluster_size") > 1))
    attributes_df = _clean_attributes(
        lookup_join(
            CUSTOMERS.keyed(customers_df), multi_key_clusters_df, CUSTOMER_KEY, "inner"
        )
    )
    string_columns = [
        F.col(name).cast("string").alias(name) for name in CUSTOMERS.silver_columns
    ]
    values_df = attributes_df.unpivot(
        _CLUSTER_COLUMNS, string_columns, "detail", "value"
    )

    value = F.col("value")
    is_valid = ~is_placeholder(value) & (F.lower(value) != NO_DATA)
    sort_key = F.struct(-F.col("count"), value)
    mode_exprs = [
        F.min(F.when(is_valid & (F.col("detail") == name), sort_key))["value"]
        .cast(attributes_df.schema[name].dataType)
        .alias(name)
        for name in CUSTOMERS.silver_columns
    ]
    return (
        values_df.groupBy(values_df.columns)
        .count()
        .groupBy(_CLUSTER_COLUMNS)
        .agg(*mode_exprs)
    )
