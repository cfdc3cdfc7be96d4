"""Entry points that fit and apply the models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clientela.feeds import PROFILES
from clientela.inputs import read_bronze_table
from clientela.models.customer_type import compute_holdout_accuracy, predict_types
from clientela.models.purchases import compute_holdout_error, predict_purchases
from clientela.models.segments import segment_customers


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by average purchases and time in the shop."""
    return segment_customers(read_bronze_table(spark, data_dir, PROFILES))


def impute_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's customer type, and print the accuracy on held-out rows."""
    predictions = predict_types(read_bronze_table(spark, data_dir, PROFILES))
    print(f"Accuracy on the test rows: {compute_holdout_accuracy(predictions)}")
    return predictions


def impute_average_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's average purchases, and print the error on held-out rows."""
    predictions = predict_purchases(read_bronze_table(spark, data_dir, PROFILES))
    print(
        f"Mean absolute log error on the test rows: {compute_holdout_error(predictions)}"
    )
    return predictions
