"""Rule-based matching of customer codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMERS, CUSTOMER_KEY, DEFAULT_BIRTH_DATE, drop_null_keys
from clientela.functions.parsing import as_date
from clientela.functions.text import empty_as_null, lower_cased
from clientela.operators.components import connected_components
from clientela.operators.joins import lookup_join
from clientela.operators.projection import evaluate_once
from clientela.operators.similarity import BUCKET_ROWS, near_pairs
from clientela.quality.values import with_rut_validation
from clientela.sources.scratch import materialize

MATCH_ATTRIBUTES = ("nombre", "apellido", "rut", "fecha_nacimiento", "comuna")


def _normalize_for_matching(text: Column) -> Column:
    return F.nullif(empty_as_null(lower_cased(text)), F.lit("null"))


def extract_match_attributes(customers_df: DataFrame) -> DataFrame:
    """Extract match attributes from records with a key. Invalid and placeholder values become null."""
    birth_date = F.nullif(as_date(F.col("fecha_nacimiento")), F.lit(DEFAULT_BIRTH_DATE))
    return with_rut_validation(drop_null_keys(CUSTOMERS.keyed(customers_df))).select(
        CUSTOMER_KEY,
        _normalize_for_matching(F.col("nombre")).alias("nombre"),
        _normalize_for_matching(F.col("apellido")).alias("apellido"),
        F.col("rut_normal").alias("rut"),
        birth_date.alias("fecha_nacimiento"),
        _normalize_for_matching(F.col("comuna")).alias("comuna"),
    )


def build_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Return each customer key's cluster ID (the lowest key in the cluster) and cluster size.

    Customers are linked transitively by a shared match key: a valid RUT, or full name and birth
    date. Each is linked only to the lowest customer key with the same match key, so the edge count
    stays linear no matter how many customers share one.
    """
    # The fixed-width date and length prefix prevent collisions between concatenated names.
    name_length = F.length("nombre").cast("string")
    name_birth_key = F.concat(
        "fecha_nacimiento", name_length, F.lit(":"), "nombre", "apellido"
    )
    match_keys_df = materialize(
        extract_match_attributes(customers_df).select(
            CUSTOMER_KEY, F.explode(F.array("rut", name_birth_key)).alias("mark")
        )
    )
    shared_keys_df = (
        match_keys_df.dropna()
        .groupBy("mark")
        .agg(F.min(CUSTOMER_KEY).alias("a"), F.max(CUSTOMER_KEY).alias("highest"))
        .where(F.col("a") < F.col("highest"))
    )
    matched_df = lookup_join(
        match_keys_df.dropna(), materialize(shared_keys_df), "mark", "inner"
    )
    edges_df = matched_df.select("a", F.col(CUSTOMER_KEY).alias("b"))
    clusters_df = connected_components(edges_df).withColumnRenamed("node", CUSTOMER_KEY)
    customer_keys_df = match_keys_df.select(CUSTOMER_KEY).distinct()
    return customer_keys_df.join(clusters_df, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        F.coalesce("component", CUSTOMER_KEY).alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_pairs(
    customers_df: DataFrame, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find customer key pairs by fuzzy name matching, blocking on municipality and birth date."""
    entry = F.struct(
        F.struct("comuna", "fecha_nacimiento").alias("block"),
        F.concat("nombre", F.lit(" "), "apellido").alias("text"),
    )
    entries_df = evaluate_once(
        extract_match_attributes(customers_df), "entry", entry
    ).select(F.col(CUSTOMER_KEY).alias("id"), "entry.*")
    complete_df = entries_df.dropna(
        subset=["block.comuna", "block.fecha_nacimiento", "text"]
    )
    return near_pairs(complete_df, bucket_rows)
