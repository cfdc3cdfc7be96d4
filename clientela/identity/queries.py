"""Identity resolution jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import CUSTOMERS
from clientela.identity import linkage, matching, spellings, survivors
from clientela.inputs import read_bronze_table, read_bronze_tables


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer codes that share a national ID, or a name and birth date."""
    return matching.build_identity_clusters(
        read_bronze_table(spark, data_dir, CUSTOMERS)
    )


def merged_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record by majority vote for each customer with multiple codes."""
    customers_df = read_bronze_table(spark, data_dir, CUSTOMERS)
    return survivors.build_golden_records(
        customers_df, matching.build_identity_clusters(customers_df)
    )


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same birth date and municipality and similar names."""
    return matching.find_similar_pairs(read_bronze_table(spark, data_dir, CUSTOMERS))


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probabilistic record linkage model and propose customer merges."""
    return linkage.propose_merges(read_bronze_table(spark, data_dir, CUSTOMERS))


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each categorical value to their most common form."""
    return spellings.build_canonical_spellings(read_bronze_tables(spark, data_dir))
