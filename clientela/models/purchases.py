"""Imputation of missing average purchases from the other profile features.

The baseline is the median for the customer's type, which is robust to outliers. It is then
corrected in log space per type and diet, using a slope on time in the shop plus the median of the
remaining residuals. A correction is kept only if it significantly reduces the absolute error on
the deduplicated training records.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY
from clientela.models.features import (
    exact_sum,
    is_significant,
    build_profile_features,
    filter_by_role,
)
from clientela.operators.joins import lookup_join
from clientela.operators.quantiles import exact_quantiles
from clientela.sources.scratch import materialize

# Ridge penalty, expressed as a number of pseudo-observations with zero slope.
_PRIOR_ROWS = 50
# Log residuals are clipped to this magnitude to limit any one row's influence on a slope.
_MAX_RESIDUAL = 1.5
_GLOBAL_GROUP = "*"


def _compute_medians(train_df: DataFrame) -> DataFrame:
    """Compute the median amount per customer type and overall."""
    exploded_df = train_df.withColumn(
        "group", F.explode(F.array("group", F.lit(_GLOBAL_GROUP)))
    )
    return exact_quantiles(
        exploded_df, "group", "known_amount", {"median": Fraction(1, 2)}
    )


def _residual() -> Column:
    return F.col("log_amount") - F.log("median")


def _minutes_adjustment() -> Column:
    return F.zeroifnull(F.col("slope") * (F.col("log_minutes") - F.col("centre")))


def _fit_slopes(train_df: DataFrame) -> DataFrame:
    """Fit a per-cell ridge regression of the clipped baseline residual on log minutes."""
    residual = F.greatest(
        F.lit(-_MAX_RESIDUAL), F.least(F.lit(_MAX_RESIDUAL), _residual())
    )
    log_minutes = F.col("log_minutes")
    num_observed = F.count("log_minutes")
    mean = exact_sum(log_minutes) / F.greatest(num_observed, F.lit(1))
    sum_squares = exact_sum(log_minutes * log_minutes) - num_observed * mean * mean
    sum_residuals = exact_sum(F.when(log_minutes.isNotNull(), residual))
    sum_cross_products = exact_sum(log_minutes * residual) - mean * sum_residuals
    return train_df.groupBy("cell").agg(
        (sum_cross_products / (sum_squares + _PRIOR_ROWS)).alias("slope"),
        mean.alias("centre"),
    )


def _fit_corrections(train_df: DataFrame) -> DataFrame:
    """Fit ``slope``, ``centre`` and ``shift`` per cell, keeping cells with a significant gain."""
    with_slopes = materialize(
        lookup_join(train_df, materialize(_fit_slopes(train_df)), "cell")
    )
    residuals = with_slopes.withColumn("left_over", _residual() - _minutes_adjustment())
    shifts = materialize(
        exact_quantiles(residuals, "cell", "left_over", {"shift": Fraction(1, 2)})
    )
    gain = F.abs(_residual()) - F.abs(F.col("left_over") - F.col("shift"))
    return (
        lookup_join(residuals, shifts, "cell")
        .groupBy("cell", "slope", "centre", "shift")
        .agg(is_significant(exact_sum(gain), exact_sum(gain * gain)).alias("helps"))
        .where("helps")
    )


def predict_purchases(profiles: DataFrame) -> DataFrame:
    """Fit on training rows and return each keyed profile's known amount, role and prediction.

    The model is two materialized lookup tables, so it supports any number of customer types.
    """
    features = (
        build_profile_features(profiles, "known_amount")
        .withColumn("group", F.concat_ws(":", F.lit("type"), "known_type"))
        .withColumn("cell", F.struct("group", "diet"))
    )
    medians = materialize(_compute_medians(filter_by_role(features, "train")))
    global_row = medians.where(F.col("group") == _GLOBAL_GROUP).first()
    baseline_df = lookup_join(features, medians, "group")
    corrections = materialize(
        _fit_corrections(filter_by_role(baseline_df, "train").distinct())
    )

    median = F.coalesce("median", F.lit(global_row and global_row.median)).cast(
        "double"
    )
    factor = F.exp(F.zeroifnull("shift") + _minutes_adjustment())
    return lookup_join(baseline_df, corrections, "cell").select(
        CUSTOMER_KEY,
        "known_amount",
        "row_role",
        (median * factor).alias("predicted_amount"),
    )


def compute_holdout_error(predictions: DataFrame) -> float | None:
    """Return the mean absolute log error on the test rows, or None if there are none."""
    error = F.abs(F.log(F.col("predicted_amount") / F.col("known_amount")))
    return filter_by_role(predictions, "test").agg(F.avg(error)).first()[0]
