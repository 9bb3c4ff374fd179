"""Reproducible k-means for large datasets in two or three dimensions.

A single k-means run can converge to a poor local optimum, and dozens of distributed restarts take
hundreds of passes over the data. Instead, Spark aggregates the points into a grid whose cells grow
exponentially away from the current centroids (Har-Peled and Mazumdar, 2004), and the restarts run
on those weighted cells. The cell count along each axis grows only logarithmically with the number
of points. One or two passes usually give sufficient grid resolution.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_STEP = 0.05
NUM_RESTARTS = 40

# Stop refining the grid when the within-cell sum of squared errors (SSE) is at most this fraction
# of the cost, or is within rounding error.
GRID_ERROR_TOLERANCE = 0.005
NOISE_PER_POINT = 1e-24

# Costs within this relative tolerance are treated as tied, and the earlier solution is kept.
TIE_TOLERANCE = 1e-9


def standardize(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale columns to zero mean and unit variance over `df`. Constant columns become 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        ]
    ).first()
    return [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
    ]


def cluster_label(
    df: DataFrame, features: Sequence[Column], k: int, seed: int = 0
) -> Column:
    """Fit up to `k` clusters to standardized `features` and return the cluster label column.

    Labels are assigned in ascending order of the centroids' last feature.
    """
    centroids = np.zeros((1, len(features)))
    radius = 1.0
    while True:
        cells = _aggregate_grid_cells(df, features, centroids, radius)
        if not len(cells):
            break
        weights = cells[:, 0]
        within_cell_sse = cells[:, 1].sum()
        means = cells[:, 2:]
        cost, centroids = _fit_kmeans_with_restarts(
            means, weights, k, np.random.default_rng(seed)
        )
        if within_cell_sse <= max(
            GRID_ERROR_TOLERANCE * cost, NOISE_PER_POINT * weights.sum()
        ):
            break
        radius = math.sqrt((cost + within_cell_sse) / weights.sum())
    return _nearest_centroid(features, centroids[np.lexsort(centroids.T)])


def _nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    candidates = [
        F.struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            ).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))["number"]


def _aggregate_grid_cells(
    df: DataFrame, features: Sequence[Column], centroids: np.ndarray, radius: float
) -> np.ndarray:
    """Return the point count, SSE and mean of each non-empty cell, in deterministic order."""
    feature_names = [f"axis_{i}" for i in range(len(features))]
    points = df.select(*features, _nearest_centroid(features, centroids)).toDF(
        *feature_names, "centre"
    )
    cell_indices = [
        F.rint(
            F.asinh((F.col(name) - F.lit(coords)[F.col("centre")]) / radius) / GRID_STEP
        )
        for name, coords in zip(feature_names, centroids.T.tolist(), strict=True)
    ]
    cells = points.groupBy("centre", *cell_indices).agg(
        F.count("*"),
        F.count("*") * sum(F.var_pop(name) for name in feature_names),
        *[F.avg(name) for name in feature_names],
    )
    return np.array([cell[1 + len(cell_indices) :] for cell in sorted(cells.collect())])


def _fit_kmeans_with_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    best_cost, best_centroids = math.inf, points[:1]
    for _ in range(NUM_RESTARTS):
        cost, centroids = _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        if cost < best_cost * (1 - TIE_TOLERANCE):
            best_cost, best_centroids = cost, centroids
    return best_cost, best_centroids


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` distinct centroids, favouring points far from earlier ones (k-means++)."""
    centroid_indices, sampling_weights = [], weights
    while len(centroid_indices) < k and sampling_weights.any():
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centroid_indices]
        ).min(axis=1)
    return points[centroid_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Update each centroid to the weighted mean of its points until the cost converges."""
    previous_cost = math.inf
    while True:
        distances = _squared_distances(points, centroids)
        cost = float(weights @ distances.min(axis=1))
        if cost >= previous_cost * (1 - TIE_TOLERANCE):
            return cost, centroids
        member_weights = np.eye(len(centroids))[distances.argmin(axis=1)].T * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points,
            cluster_weights,
            out=centroids.copy(),
            where=cluster_weights > 0,
        )
        previous_cost = cost


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(p, c) ** 2 for p, c in zip(points.T, centroids.T, strict=True)
    )
