"""Multiclass imputation of missing customer types.

The baseline is a nearest-centroid classifier on log purchases. Rows with the same baseline type are
then binned into progressively finer grid cells by minutes, purchases and diet, with bin widths
scaled to that type's standard deviation. A cell overrides the prediction with its most frequent
type only if the gain on its training rows is statistically significant; otherwise the prediction
is unchanged. The model consists of a few materialized lookup tables joined to the input.

Training records are deduplicated so that a redelivered file cannot bias the model.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY
from clientela.models.features import (
    exact_sum,
    is_significant,
    build_profile_features,
    filter_by_role,
)
from clientela.operators.frames import union_by_name
from clientela.operators.joins import lookup_join
from clientela.operators.ordered import BlockedWindow
from clientela.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_amount", "log_minutes")
# Per level: cells per standard deviation for each feature, and whether to split by diet.
_GRID_LEVELS = (
    (0, 0, False),
    (0.5, 0.5, False),
    (1, 1, False),
    (4, 2, False),
    (1, 1, True),
)
_BLOCKS_PER_LOG_UNIT = 1_024


def _compute_type_statistics(train_df: DataFrame) -> DataFrame:
    """Return a ``guess`` struct per type with its name and each feature's mean and stddev."""

    def compute_moments(name: str) -> Column:
        value = F.col(name)
        mean, mean_square = (
            F.try_divide(exact_sum(v), F.count(name)) for v in (value, value * value)
        )
        stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(1e-10)))
        return F.struct(mean.alias("mean"), stddev.alias("spread")).alias(name)

    stats = F.struct(*map(compute_moments, _FEATURE_COLUMNS), "known_type").alias(
        "guess"
    )
    return train_df.groupBy("known_type").agg(stats, F.count("*").alias("records"))


def _build_ordering(column: str, *tiebreakers: str) -> BlockedWindow:
    return BlockedWindow(
        (), [column, *tiebreakers], F.floor(F.col(column) * _BLOCKS_PER_LOG_UNIT)
    )


def _find_nearest_types(amounts: DataFrame, type_stats: DataFrame) -> DataFrame:
    """Return the ``guess`` whose mean is nearest to each ``log_amount``.

    A type's lower bound is the midpoint between its mean and the previous one. Amounts are sorted
    together with these bounds and matched to the last preceding bound, like an as-of join.
    """
    means = type_stats.groupBy(F.col("guess.log_amount.mean").alias("mean")).agg(
        F.max_by("guess", F.struct("records", "known_type")).alias("guess")
    )
    lagged_df = _build_ordering("mean").with_previous(
        means.dropna(), F.col("mean"), "before"
    )
    lower_bound = F.coalesce((F.col("before") + F.col("mean")) / 2, F.lit(-math.inf))
    bounds_df = lagged_df.select(
        lower_bound.alias("log_amount"), "guess", F.lit(False).alias("asks")
    )
    combined_df = materialize(
        union_by_name([bounds_df, amounts.withColumn("asks", F.lit(True))])
    )
    filled_df = _build_ordering("log_amount", "asks").with_highest_so_far(
        combined_df, F.col("guess"), "nearest"
    )
    return filled_df.where("asks").select("log_amount", F.col("nearest").alias("guess"))


def _grid_cell_columns() -> list[Column]:
    """Return a cell id column for each grid level. Null features get a separate bin."""

    def bin_feature(name: str, bins_per_stddev: float) -> Column:
        deviation = F.col(name) - F.zeroifnull(f"guess.{name}.mean")
        return F.floor(deviation / F.col(f"guess.{name}.spread") * bins_per_stddev)

    cell_cols = []
    for level, (*resolutions, by_diet) in enumerate(_GRID_LEVELS):
        bins = list(map(bin_feature, _FEATURE_COLUMNS, resolutions))
        key_cols = [
            "guess.known_type",
            *bins,
            *map(F.isnull, bins),
            *["diet"] * by_diet,
        ]
        cell_cols.append(F.xxhash64(*key_cols).alias(f"cell_{level}"))
    return cell_cols


def _fit_overrides(counts: DataFrame, cell_col: str) -> DataFrame:
    """Return cells whose most frequent type significantly outperforms the current prediction."""
    is_correct = F.col("known_type") == F.col("predicted_type")
    votes = counts.groupBy(cell_col, "known_type").agg(
        F.sum("count").alias("votes"),
        F.sum(F.col("count") * is_correct.cast("int")).alias("right"),
    )
    cell_stats = votes.groupBy(cell_col).agg(
        F.max(F.struct("votes", "right", "known_type")).alias("best"),
        F.sum("right").alias("right"),
    )
    wins = F.col("best.votes") - F.col("best.right")
    losses = F.col("right") - F.col("best.right")
    significant_df = cell_stats.where(is_significant(wins - losses, wins + losses))
    return significant_df.select(
        cell_col, F.col("best.known_type").alias("changed_type")
    )


def _apply_overrides(df: DataFrame, overrides: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, overrides, overrides.columns[0])
    updated_df = joined_df.withColumn(
        "predicted_type", F.coalesce("changed_type", "predicted_type")
    )
    return updated_df.drop("changed_type")


def predict_types(profiles: DataFrame) -> DataFrame:
    """Fit on training rows and return each keyed profile's known type, role and predicted type."""
    df = materialize(build_profile_features(profiles, "known_type"))
    type_stats = materialize(
        _compute_type_statistics(filter_by_role(df, "train").distinct())
    )
    majority_type = type_stats.agg(
        F.max_by("known_type", F.struct("records", "known_type"))
    ).first()[0]
    nearest_types = materialize(
        _find_nearest_types(df.select("log_amount").dropna().distinct(), type_stats)
    )
    baseline = F.coalesce("guess.known_type", F.lit(majority_type)).alias(
        "predicted_type"
    )
    df = lookup_join(df, nearest_types, "log_amount").select(
        *df.columns, baseline, *_grid_cell_columns()
    )

    cell_cols = df.columns[-len(_GRID_LEVELS) :]
    train_df = filter_by_role(df, "train").distinct()
    counts = materialize(
        train_df.groupBy("known_type", "predicted_type", *cell_cols).count()
    )
    for cell_col in cell_cols:
        overrides = materialize(_fit_overrides(counts, cell_col))
        counts = _apply_overrides(counts, overrides)
        df = _apply_overrides(df, overrides)
    return df.select(CUSTOMER_KEY, "known_type", "row_role", "predicted_type")


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test rows, or None if there are none."""
    is_correct = (F.col("predicted_type") == F.col("known_type")).cast("int")
    return filter_by_role(predictions, "test").agg(F.avg(is_correct)).first()[0]
