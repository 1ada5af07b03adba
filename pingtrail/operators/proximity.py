"""Exact global distance joins, including across the poles and the antimeridian."""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from pingtrail import schemas
from pingtrail.functions import boxes
from pingtrail.functions.columns import with_prefix
from pingtrail.functions.geo import great_circle_km, point
from pingtrail.operators.joins import join_lookup, join_pairs
from pingtrail.operators.keyed import top_per_key
from pingtrail.sources.scratch import materialize, materialize_with_metric

# Cube side per grid level, shrinking by a factor of 8 from one cube enclosing the earth down to 2 mm.
_SEARCH_SIDES_KM = [2 * boxes.ORIGIN_KM / 8**depth for depth in range(12)]


def find_pairs_within_radius(
    points: DataFrame, keys: Sequence[str], point_id: str, radius_km: float
) -> DataFrame:
    """Return ``keys``, ``id_a`` and ``id_b`` for all pairs of points with equal keys at most ``radius_km`` apart.

    Each pair appears once, with the smaller id first. Points are compared only within the same or adjacent grid
    cubes, so the candidate count stays within a constant factor of the result size. Skewed cubes are salted.
    """
    side_km = 4 * radius_km
    position = col("place")
    cube = col("cube")
    home_cube = col("home")
    materialized = materialize(
        points.select(*keys, col(point_id).alias("id"), *schemas.POINT.names)
    )
    indexed = materialized.withColumn("place", boxes.to_ecef(point())).withColumn(
        "home", boxes.grid_cube(position, side_km)
    )
    build_side = with_prefix(
        indexed.select(*materialized.columns, "home.*"), "host_", *keys, *boxes.AXES
    )
    probe_side = (
        boxes.explode_nearby_cubes(
            indexed, boxes.point_box(position), radius_km, side_km, "cube"
        )
        # Probe only from the lower cube to the higher one, so each pair of cubes is compared once.
        .filter(cube >= home_cube).select(
            *materialized.columns, "cube.*", (cube != home_cube).alias("away")
        )
    )
    return (
        join_pairs(probe_side, build_side, [*keys, *boxes.AXES], spread_by=["id"])
        .filter(col("away") | (col("id") < col("host_id")))
        .filter(great_circle_km(point(), point("host_")) <= radius_km)
        .select(
            *keys,
            least("id", "host_id").alias("id_a"),
            greatest("id", "host_id").alias("id_b")
        )
    )


def find_k_nearest(
    sites: DataFrame,
    site_id: str,
    targets: DataFrame,
    target_id: str,
    k: int,
    few: int = 64,
    margin_km: float = 0.0,
) -> DataFrame:
    """Return each site's ``k`` nearest targets at any distance, with ``rank_no`` and ``distance_km``.

    All sites search a hierarchical grid of targets together, one level at a time. Each site prunes cubes beyond
    the upper bound on its k-th nearest distance, and computes exact distances once a cube has at most ``few``
    targets. This avoids scanning a whole dense cluster, even the nearest one. Ties are broken by target id.

    With ``margin_km``, also return all targets at most that much farther away than the k-th nearest.
    """
    location_cols = schemas.POINT.names
    eligible_targets = targets.select(target_id, *location_cols)
    if not margin_km:
        # Among targets with identical coordinates, only the first k by id can be selected.
        eligible_targets = top_per_key(
            eligible_targets, location_cols, [target_id], k, "tie"
        ).drop("tie")
    target_points = materialize(
        with_prefix(
            eligible_targets.withColumn("place", boxes.to_ecef(point())),
            "target_",
            target_id,
        )
    )
    frontier = (
        sites.select(site_id, *location_cols, boxes.to_ecef(point()).alias("place"))
        .withColumn("cube", boxes.grid_cube(col("place"), _SEARCH_SIDES_KM[0]))
        .withColumn("sure_km", lit(float("inf")))
    )

    candidate_dfs = []
    for parent_side_km, side_km in pairwise(_SEARCH_SIDES_KM):
        is_dense = (col("n_targets") > few) & lit(side_km != _SEARCH_SIDES_KM[-1])
        pruned = _prune_search_cubes(
            frontier,
            site_id,
            _summarize_subcubes(target_points, parent_side_km, side_km),
            k,
            margin_km,
        )
        pruned, n_dense = materialize_with_metric(pruned, count_if(is_dense))
        indexed_targets = target_points.withColumn(
            "cube", boxes.grid_cube(col("target_place"), side_km)
        )
        candidate_dfs.append(
            join_lookup(
                pruned.filter(~is_dense), indexed_targets, ["cube"], [site_id], "inner"
            )
        )
        if not n_dense:
            break
        frontier = pruned.filter(is_dense).drop("n_targets")

    distances = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter(
            boxes.euclidean_distance_km(col("place"), col("target_place"))
            <= _search_radius_km(margin_km)
        )
        .select(
            site_id,
            target_id,
            great_circle_km(point(), point("target_")).alias("distance_km"),
        )
    )
    if not margin_km:
        return top_per_key(
            distances, [site_id], ["distance_km", target_id], k, "rank_no"
        )
    site_window = Window.partitionBy(site_id)
    return (
        distances.withColumn(
            "rank_no", row_number().over(site_window.orderBy("distance_km", target_id))
        )
        .withColumn(
            "last_km",
            F.max(when(col("rank_no") <= k, col("distance_km"))).over(site_window),
        )
        .filter(col("distance_km") <= col("last_km") + margin_km)
        .drop("last_km")
    )


def _search_radius_km(margin_km: float) -> Column:
    return col("sure_km") + (margin_km + boxes.TOLERANCE_KM)


def _summarize_subcubes(
    target_points: DataFrame, parent_side_km: float, side_km: float
) -> DataFrame:
    """Return the target count and bounding box of each non-empty subcube (``part``) of each parent ``cube``."""
    position = col("target_place")
    grouped = target_points.groupBy(
        boxes.grid_cube(position, parent_side_km).alias("cube"),
        boxes.grid_cube(position, side_km).alias("part"),
    )
    return materialize(
        grouped.agg(
            count("*").alias("n_targets"), boxes.bounding_box(position).alias("box")
        )
    )


def _prune_search_cubes(
    frontier: DataFrame, site_id: str, subcubes: DataFrame, k: int, margin_km: float
) -> DataFrame:
    """Replace each site's cubes with the subcubes that may still contain one of its ``k`` nearest targets."""
    site_window = Window.partitionBy(site_id)
    covers_k_targets = F.sum("n_targets").over(site_window.orderBy("farthest_km")) >= k
    within_radius = col("closest_km") <= _search_radius_km(margin_km)
    return (
        join_lookup(frontier, subcubes, ["cube"], [site_id], "inner")
        .withColumns(_distances_to_box())
        .filter(within_radius)
        .withColumn("enough_km", when(covers_k_targets, col("farthest_km")))
        .withColumn("sure_km", least("sure_km", F.min("enough_km").over(site_window)))
        .filter(within_radius)
        .withColumn("cube", col("part"))
        .select(*frontier.columns, "n_targets")
    )


@cache
def _distances_to_box() -> dict[str, Column]:
    site = boxes.point_box(col("place"))
    box = col("box")
    return {
        "closest_km": boxes.min_distance_km(site, box),
        "farthest_km": boxes.max_distance_km(site, box),
    }
