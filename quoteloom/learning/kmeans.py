"""Deterministic k-means whose result is independent of partitioning.

Initialisation follows k-means++ but samples by key hash rather than row order, and sums use
fixed-point arithmetic. All initialisations are updated together in one aggregation per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    from_json,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

NUM_INITS = 4

_FIXED_POINT_SCALE = 1 << 24
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


def fit_centroids(
    df: DataFrame, key_col: str, features: list[Column], num_clusters: int
) -> np.ndarray:
    """Return the centroids of the run with the lowest inertia, in ascending order.

    ``df`` is scanned once per iteration and must not be empty. ``features`` should be standardised.
    """
    centroids = _init_centroids(df, key_col, features, num_clusters)
    sum_exprs = [
        F.sum((feature * _FIXED_POINT_SCALE).cast("long")) for feature in features
    ]
    for _ in range(_MAX_ITERATIONS):
        assignments = array(
            *[nearest_centroid(features, run_centroids) for run_centroids in centroids]
        )
        assigned_df = df.select("*", posexplode(assignments).alias("_start", "_centre"))
        new_centroids = centroids.copy()
        sizes = np.zeros(centroids.shape[:2])
        totals_df = assigned_df.groupBy("_start", "_centre").agg(count("*"), *sum_exprs)
        for run, cluster, size, *feature_sums in totals_df.collect():
            new_centroids[run, cluster], sizes[run, cluster] = (
                np.divide(feature_sums, size * _FIXED_POINT_SCALE),
                size,
            )
        converged, centroids = (
            np.abs(new_centroids - centroids).max() < _TOLERANCE,
            new_centroids,
        )
        if converged:
            break
    # Maximising the between-cluster sum of squares minimises the within-cluster sum of squares.
    between_cluster_ss = (sizes * (centroids**2).sum(axis=2)).sum(axis=1)
    return np.array(sorted(centroids[between_cluster_ss.argmax()].tolist()))


def nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(
    df: DataFrame, key_col: str, features: list[Column], num_clusters: int
) -> np.ndarray:
    """Sample each run's centroids, weighting rows by squared distance to the nearest one so far."""
    centroids = np.zeros((NUM_INITS, 0, len(features)))
    for cluster in range(num_clusters):
        sample_exprs = []
        for run, run_centroids in enumerate(centroids):
            uniform = (
                pmod(xxhash64(key_col, lit(run), lit(cluster)), lit(2**50)) + 0.5
            ) / 2**50
            weight = (
                array_min(_squared_distances(features, run_centroids))
                if cluster
                else lit(1.0)
            )
            sample_exprs.append(
                max_by(array(*features), struct(weight / -log(uniform), key_col))
            )
        centroids = np.concatenate(
            [centroids, np.array(df.agg(*sample_exprs).first())[:, None]], axis=1
        )
    return centroids


def _squared_distances(features: list[Column], centroids: np.ndarray) -> Column:
    # Pass the centroids as one literal so the generated code is identical across iterations.
    centroids_col = from_json(lit(str(centroids.tolist())), "array<array<double>>")
    return transform(
        centroids_col,
        lambda centroid: sum((x - centroid[i]) ** 2 for i, x in enumerate(features)),
    )
