"""Feature preparation and train/test split shared by both imputation models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY, PROFILES, drop_null_keys
from clientela.functions.parsing import as_positive_amount
from clientela.functions.text import empty_as_null, lower_cased

# Hold out one in this many keys. Splitting by key keeps a customer's duplicates in the same split.
_HOLDOUT_MODULUS = 5
# A gain on the training rows is significant if it exceeds this many standard errors.
_Z_SCORE_THRESHOLD = 1.7


def build_profile_features(profiles: DataFrame, target_col: str) -> DataFrame:
    """Return parsed features and a ``row_role`` for each profile with a non-null key.

    The role is 'impute' where ``target_col`` is null, and otherwise 'test' or 'train'.
    """
    features = drop_null_keys(PROFILES.keyed(profiles)).select(
        CUSTOMER_KEY,
        empty_as_null(lower_cased(F.col("tipo_cliente"))).alias("known_type"),
        as_positive_amount(F.col("promedio_compras")).alias("known_amount"),
        F.log(as_positive_amount(F.col("tiempo_permanencia_min"))).alias("log_minutes"),
        F.coalesce(lower_cased(F.col("tipo_alimentacion")), F.lit("")).alias("diet"),
    )
    role = (
        F.when(F.col(target_col).isNull(), "impute")
        .when(F.col(CUSTOMER_KEY) % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return features.withColumns({"log_amount": F.log("known_amount"), "row_role": role})


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows with the given ``row_role``."""
    return df.where(F.col("row_role") == role)


def exact_sum(value: Column) -> Column:
    """Sum in fixed point so that the fitted model does not depend on row order."""
    scaled = F.floor(value * 1e12 + 0.5).cast("decimal(18,0)")
    return F.coalesce(F.sum(scaled).cast("double"), F.lit(0.0)) / 1e12


def is_significant(total_gain: Column, sum_squared_gains: Column) -> Column:
    """Test whether the total gain is significant, given the sum of squared per-row gains."""
    return total_gain > _Z_SCORE_THRESHOLD * F.sqrt(sum_squared_gains)
