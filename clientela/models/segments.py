"""Customer segmentation using k-means on standardised log purchases and log minutes.

With only two features, all customers can be aggregated into a bounded grid in a single pass. Most
k-means iterations run cheaply on that grid, and only the last few run on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.feeds import CUSTOMER_KEY, PROFILES
from clientela.functions.parsing import as_positive_amount
from clientela.operators.projection import evaluate_once
from clientela.sources.scratch import materialize

_FEATURES = {
    "mean_purchases": "promedio_compras",
    "mean_minutes": "tiempo_permanencia_min",
}
# 16 grid cells per standard deviation; values beyond 8 deviations are clamped to the edge cells.
_CELLS_PER_STDDEV = 16
_MAX_CELL_INDEX = 8 * _CELLS_PER_STDDEV
_NUM_STARTS = 8
# Refinement stops when the relative decrease in the sum of squared distances falls below this.
_TOLERANCE = 1e-4


def _compute_customer_means(profiles: DataFrame) -> DataFrame:
    amounts = [
        as_positive_amount(F.col(column)).alias(name)
        for name, column in _FEATURES.items()
    ]
    parsed_df = evaluate_once(
        profiles, "row", F.struct(PROFILES.key(profiles), *amounts)
    )
    means = [
        (F.sum(name).cast("double") / F.count("*")).alias(name) for name in _FEATURES
    ]
    return parsed_df.select("row.*").dropna().groupBy(CUSTOMER_KEY).agg(*means)


def _standardise_features(means: DataFrame) -> DataFrame:
    log_cols = [F.log(name) for name in _FEATURES]
    moments = means.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    scaled = [
        (col - (mean or 0.0)) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    return means.withColumns(dict(zip("xy", scaled)))


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return (mean x, mean y, customer count) for each non-empty grid cell, ordered by x bin."""
    low = F.lit(-_MAX_CELL_INDEX)
    high = F.lit(_MAX_CELL_INDEX)
    cell_key = [
        F.greatest(low, F.least(high, F.floor(F.col(axis) * _CELLS_PER_STDDEV)))
        for axis in "xy"
    ]
    cells = points.groupBy(cell_key).agg(F.avg("x"), F.avg("y"), F.count("*")).toArrow()
    grid = np.column_stack([column.to_numpy() for column in cells.columns])
    return grid[np.lexsort((grid[:, 1], grid[:, 0]))][:, 2:]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((points[:, [axis]] - centres[:, axis]) ** 2 for axis in (0, 1))


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from initial ``labels`` to convergence. Return the cost and centres."""
    cost = np.inf
    while True:
        cluster_weights = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        centres = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        distances = _squared_distances(points, centres)
        labels, prev_cost, cost = (
            distances.argmin(axis=1),
            cost,
            weights @ distances.min(axis=1),
        )
        if cost >= prev_cost:
            return round(cost, 6), centres


def _fit_grid_centres(grid: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the lowest-cost centres across initialisations by x quantiles and by k-means++."""
    points, weights = grid[:, :2], grid[:, 2]
    initial_labels = [
        ((weights.cumsum() - weights / 2) / weights.sum() * num_segments).astype(int)
    ]
    rng = np.random.default_rng(0)
    for _ in range(_NUM_STARTS):
        seeds, sampling_weights = [], weights
        while len(seeds) < num_segments and sampling_weights.any():
            seeds.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ]
            )
            distances = _squared_distances(points, np.array(seeds))
            sampling_weights = weights * distances.min(axis=1)
        initial_labels.append(distances.argmin(axis=1))
    return min(
        (_run_weighted_kmeans(points, weights, labels) for labels in initial_labels),
        key=lambda fit: fit[0],
    )[1]


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Return a struct of the squared distance to the nearest centre and that centre's index."""
    candidates = []
    for segment, (x, y) in enumerate(centres):
        dx, dy = F.col("x") - x, F.col("y") - y
        cost = dx * dx + dy * dy
        candidates.append(F.struct(cost.alias("cost"), F.lit(segment).alias("segment")))
    return F.array_min(F.array(candidates))


def _refine_centres(
    points: DataFrame, centres: list, num_segments: int
) -> list[tuple[float, float]]:
    """Run k-means on all customers, seeding each missing segment with the farthest point.

    Every iteration lowers the cost, so the loop terminates, and it only exits on convergence.
    """
    while True:
        cost = F.col("nearest.cost")
        segments = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.segment")
            .agg(
                F.struct(F.avg("x"), F.avg("y")).alias("mean"),
                F.count("*").alias("size"),
                F.sum(cost).alias("cost"),
                F.max(cost).alias("reach"),
                F.struct(F.max_by("x", cost), F.max_by("y", cost)).alias("farthest"),
            )
            .take(num_segments)
        )
        gain = sum(
            s.size * (np.subtract(s.mean, centres[s.segment]) ** 2).sum()
            for s in segments
        )
        widest_segment = max(segments, key=lambda segment: segment.reach)
        if len(segments) < num_segments and widest_segment.reach > 1e-24:
            centres = [tuple(segment.mean) for segment in segments] + [
                tuple(widest_segment.farthest)
            ]
        elif gain > _TOLERANCE * sum(segment.cost for segment in segments) + 1e-24:
            centres = sorted(tuple(segment.mean) for segment in segments)
        else:
            return [
                centres[s.segment]
                for s in sorted(segments, key=lambda s: tuple(s.mean))
            ]


def segment_customers(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each valid customer's feature means and segment, numbered by ascending purchases."""
    means = materialize(_compute_customer_means(profiles))
    points = _standardise_features(means)
    grid = _aggregate_to_grid(points)
    if not len(grid):
        return means.withColumn("segment", F.lit(0))
    centres = _refine_centres(
        points, _fit_grid_centres(grid, num_segments).tolist(), num_segments
    )
    return points.select(
        *means.columns, _nearest_centre(centres)["segment"].alias("segment")
    )
