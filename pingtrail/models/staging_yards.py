"""Choose staging yard locations by k-means clustering of the fleet's stops, using planar distance in degrees.

MLlib's k-means does not accept initial centroids and can produce empty clusters. This implementation is never
worse than a baseline split into equal-count strips, and every yard serves at least one stop.
"""

import json
import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    log,
    max_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pingtrail import schemas, settings
from pingtrail.analytics.places import get_stop_points
from pingtrail.functions.geo import alias_point, point
from pingtrail.operators.keyed import top_per_key
from pingtrail.operators.ranks import values_at_ranks
from pingtrail.sources.scratch import materialize_with_metric

# A run has converged when every centroid is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE_DEGREES = 0.01
# All initializations run for up to this many iterations; only the best one continues afterwards.
MULTI_START_STEPS = 6

# Longitude and latitude of each yard, in ascending order.
Centroids = list[tuple[float, float]]


class KMeansStep(NamedTuple):
    """Result of one k-means iteration: sum of squared errors, convergence flag, and input and updated centroids."""

    error: float
    settled: bool
    placement: Centroids
    improved: Centroids


def plan_staging_yards(pings: DataFrame, k: int = 8) -> DataFrame:
    """Return ``k`` yards for the fleet's stops, each with its stop count and sum of squared distances."""
    return place_yards(get_stop_points(pings), k)


def place_yards(points: DataFrame, k: int, random_starts: int = 11) -> DataFrame:
    """Cluster the points into ``k`` yards, or one yard per distinct point if there are fewer than ``k``.

    k-means only finds a local optimum, so several initializations run together, sharing each pass over
    the data. One is a baseline split into equal-count west-to-east strips; since no iteration increases
    the error, the result is at least as good as that. Only ``k`` aggregate rows per initialization are collected.
    """
    weight = col("weight")
    weighted_points = points.groupBy(*schemas.POINT.names).agg(
        count("*").alias("weight")
    )
    # Repartition explicitly: comparing each point with every run's centroids is CPU-heavy for the input size.
    repartitioned = weighted_points.repartition(
        settings.get_shuffle_partitions(points.sparkSession), *schemas.POINT.names
    )
    weighted_points, n_points = materialize_with_metric(repartitioned, F.sum(weight))
    best_centroids: Centroids = []
    if n_points:
        initializations = [
            _init_quantile_centroids(weighted_points, n_points, k),
            *_init_random_centroids(weighted_points, k, random_starts),
        ]
        best_centroids = _run_kmeans(weighted_points, initializations, k)
    return (
        _assign_to_nearest_yard(weighted_points, [best_centroids])
        .groupBy(
            (col("nearest.yard") + 1).alias("yard_no"),
            "nearest.latitude",
            "nearest.longitude",
        )
        .agg(
            F.sum(weight).alias("n_points"),
            F.sum(weight * col("nearest.error")).alias("squared_error"),
        )
    )


def _run_kmeans(
    weighted_points: DataFrame, centroid_sets: Sequence[Centroids], k: int
) -> Centroids:
    for _ in range(MULTI_START_STEPS):
        steps = _run_kmeans_step(weighted_points, centroid_sets, k)
        if all(step.settled for step in steps):
            break
        centroid_sets = [step.improved for step in steps]
    best_step = min(steps)
    while not best_step.settled:
        (best_step,) = _run_kmeans_step(weighted_points, [best_step.improved], k)
    return best_step.placement


def _run_kmeans_step(
    weighted_points: DataFrame, centroid_sets: Sequence[Centroids], k: int
) -> list[KMeansStep]:
    """Run one k-means iteration for every centroid set in a single pass over the data."""
    weight, error, (latitude, longitude) = col("weight"), col("nearest.error"), point()
    clusters = (
        _assign_to_nearest_yard(weighted_points, centroid_sets)
        .groupBy("start", "nearest.yard")
        .agg(
            array(
                F.sum(weight * longitude) / F.sum(weight),
                F.sum(weight * latitude) / F.sum(weight),
            ).alias("mean"),
            F.sum(weight * error).alias("error"),
            count("*").alias("n_spots"),
            F.max(error).alias("worst_error"),
            array(max_by(longitude, error), max_by(latitude, error)).alias("worst"),
        )
        .collect()
    )
    return [
        _update_centroids(
            centroids,
            [cluster for cluster in clusters if cluster.start == run_index],
            k,
        )
        for run_index, centroids in enumerate(centroid_sets)
    ]


def _update_centroids(centroids: Centroids, clusters: list[Row], k: int) -> KMeansStep:
    """Move each centroid to its cluster's mean, and reseed missing or empty clusters at the farthest points."""
    by_max_error = sorted(clusters, key=lambda cluster: -cluster.worst_error)
    reseeded = [
        tuple(cluster.worst)
        for cluster in by_max_error
        if cluster.n_spots > 1 and cluster.worst_error > 0
    ][: k - len(clusters)]
    within_tolerance = all(
        math.dist(cluster.mean, centroids[cluster.yard])
        <= CONVERGENCE_TOLERANCE_DEGREES
        for cluster in clusters
    )
    return KMeansStep(
        error=sum(cluster.error for cluster in clusters),
        settled=within_tolerance and not reseeded and len(clusters) == len(centroids),
        placement=centroids,
        improved=sorted({*(tuple(cluster.mean) for cluster in clusters), *reseeded}),
    )


def _assign_to_nearest_yard(
    weighted_points: DataFrame, centroid_sets: Sequence[Centroids]
) -> DataFrame:
    """Return one row per point and centroid set (indexed by ``start``), with the ``nearest`` yard in that set."""
    # Pass the centroids as a single literal so every iteration reuses the same expression and generated code.
    centroids_literal = from_json(
        lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    nearest = _nearest_yard(max(2, *map(len, centroid_sets)))
    return weighted_points.select(
        "*", posexplode(centroids_literal).alias("start", "yards")
    ).withColumn("nearest", nearest)


@cache
def _nearest_yard(n_yards: int) -> Column:
    latitude, longitude = point()

    def build_candidate(yard_index: int) -> Column:
        centroid = get("yards", yard_index)
        error = coalesce(
            F.pow(longitude - centroid[0], 2) + F.pow(latitude - centroid[1], 2),
            lit(math.inf),
        )
        return struct(
            error.alias("error"),
            lit(yard_index).alias("yard"),
            *alias_point((centroid[1], centroid[0])),
        )

    return least(*map(build_candidate, range(n_yards)))


def _init_random_centroids(
    weighted_points: DataFrame, k: int, n_runs: int
) -> list[Centroids]:
    """Initialize ``n_runs`` centroid sets by deterministic weighted sampling without replacement."""
    uniform = (
        shiftrightunsigned(xxhash64("start", *schemas.POINT.names), 12) + 1
    ) / 2**52
    candidates = weighted_points.withColumn(
        "start", explode(lit(list(range(n_runs))).cast("array<int>"))
    )
    samples = top_per_key(
        candidates, ["start"], [-log(uniform) / col("weight")], k, "draw"
    ).collect()
    return [
        sorted(
            (row.longitude, row.latitude) for row in samples if row.start == run_index
        )
        for run_index in range(n_runs)
    ]


def _init_quantile_centroids(
    weighted_points: DataFrame, n_points: int, k: int
) -> Centroids:
    """Return the means of ``k`` equal-count groups of points, ordered by longitude and then latitude."""
    weight, sort_key, (latitude, longitude) = col("weight"), col("order"), point()
    # Pack both coordinates into a single long at centimetre precision.
    packed = shiftleft(floor((longitude + 180) * 1e7), 31) + floor(
        (latitude + 90) * 1e7
    )
    keyed_points = weighted_points.withColumn("order", packed)
    end_ranks = sorted(
        {
            strip * (n_points // k) + min(strip, n_points % k)
            for strip in range(1, k + 1)
        }
    )
    ranks = {
        f"cut_{end_rank}": lambda _, end_rank=end_rank: lit(end_rank)
        for end_rank in end_ranks
    }
    boundaries = values_at_ranks(keyed_points, [], "order", ranks, weight).first()

    def prefix_sums(end_rank: int, boundary: int) -> Column:
        """Return the count and coordinate sums up to ``end_rank``. Boundary ties are split between adjacent strips."""
        weight_below = when(sort_key < boundary, weight).otherwise(0)
        weight_tied = when(sort_key == boundary, weight).otherwise(0)
        tie_fraction = (end_rank - F.sum(weight_below)) / F.sum(weight_tied)
        sums = (
            F.sum(weight_below * axis) + tie_fraction * F.sum(weight_tied * axis)
            for axis in (longitude, latitude)
        )
        return array(lit(end_rank), *sums)

    strip_sums = np.diff(
        [
            [0, 0, 0],
            *keyed_points.select(*map(prefix_sums, end_ranks, boundaries)).first(),
        ],
        axis=0,
    )
    return sorted(
        {
            (float(longitude_sum / size), float(latitude_sum / size))
            for size, longitude_sum, latitude_sum in strip_sums
        }
    )
