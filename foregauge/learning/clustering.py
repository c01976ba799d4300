"""Deterministic k-means clustering that is independent of partitioning.

MLlib's k-means initializes from a sample, which varies with partitioning, and may leave a cluster
empty. This implementation initializes from the mean and standard deviation of the points. Each
iteration is one aggregation that returns a row per cluster.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.session import checkpoint_dataframe

Centroid = Sequence[float]


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the points, adding ``cluster`` and ``centre_distance`` columns.

    There are ``k`` clusters unless there are fewer distinct points. Clusters are numbered from 0
    by the coordinate sum of their centroid, which is the mean of their points. No point is closer
    to another centroid than to its own by more than ``tolerance``.
    """
    points = checkpoint_dataframe(points)
    seeds = _initial_centroids(points, features, k)
    while True:
        centroids = _cluster_means(points, features, seeds)
        has_empty_cluster = 0 < len(centroids) < k
        farthest = (
            _farthest_point(points, features, list(centroids.values()))
            if has_empty_cluster
            else None
        )
        max_shift = max(
            (math.dist(seeds[i], centroid) for i, centroid in centroids.items()),
            default=0,
        )
        if farthest is None and max_shift <= tolerance / 2:
            break
        seeds = [*centroids.values(), *([farthest] if farthest else [])]

    sorted_ids = sorted(centroids, key=lambda i: (sum(centroids[i]), centroids[i]))
    cluster_structs = [
        F.struct(
            F.lit(sorted_ids.index(i) if i in centroids else -1).alias("cluster"),
            F.sqrt(_squared_distance(features, centroids.get(i, seed))).alias(
                "centre_distance"
            ),
        )
        for i, seed in enumerate(seeds)
    ]
    assigned = points.withColumn(
        "outcome", F.array(cluster_structs)[_nearest(features, seeds)]
    )
    return assigned.select(*points.columns, "outcome.*")


def _initial_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Centroid]:
    """Return centroids evenly spaced from one standard deviation below the mean to one above."""
    means, stddevs = points.agg(
        F.array([F.coalesce(F.avg(name), F.lit(0.0)) for name in features]),
        F.array([F.coalesce(F.stddev_pop(name), F.lit(0.0)) for name in features]),
    ).first()
    z_scores = [(2 * i - (k - 1)) / max(1, k - 1) for i in range(k)]
    return [
        [mean + z * stddev for mean, stddev in zip(means, stddevs)] for z in z_scores
    ]


def _cluster_means(
    points: DataFrame, features: Sequence[str], seeds: Sequence[Centroid]
) -> dict[int, Centroid]:
    """Return the mean of the points nearest each seed, clamped to be exact for identical points."""
    means = [
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name)) for name in features
    ]
    return dict(
        sorted(points.groupBy(_nearest(features, seeds)).agg(F.array(means)).collect())
    )


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the farthest point to reseed an empty cluster, or None if all points are centroids."""
    min_squared_distance = F.array_min(_squared_distances(features, centroids))
    squared_distance, *point = points.agg(
        F.max(F.struct(min_squared_distance, *features))
    ).first()[0]
    return point if squared_distance > 0 else None


def _nearest(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    return F.array([_squared_distance(features, centroid) for centroid in centroids])


def _squared_distance(features: Sequence[str], centroid: Centroid) -> Column:
    diffs = [F.col(name) - value for name, value in zip(features, centroid)]
    return reduce(operator.add, [diff * diff for diff in diffs])
