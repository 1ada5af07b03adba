"""Exact geospatial DBSCAN clustering that avoids enumerating all point pairs in dense regions.

Space is partitioned into cubes small enough that any two points in a cube are neighbours (Gan and Tao, 2015).
In a cube with enough points, all are core points with no distance checks needed, and clusters are connected
components of cubes. Distances are computed only between small sets of points and their nearby candidates.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftleft,
    struct,
)

from pingtrail import schemas
from pingtrail.functions import boxes
from pingtrail.functions.geo import chord_km, point
from pingtrail.operators.graphs import connected_components
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize, materialize_with_metric

# Below this radius, a cube's three grid indices cannot be packed into a single long.
MIN_RADIUS_KM = 0.015
_AXIS_BITS = 21
_TILE_BITS = 10
# Dividing a cube's side by four this many times gives subcubes a few micrometres wide.
_MAX_SPLITS = 12
_LOCATION_COLUMNS = schemas.POINT.names


def cluster_by_density(
    points: DataFrame,
    id_col: str,
    radius_km: float,
    min_points: int,
    leaf_size: int = 32,
) -> DataFrame:
    """Add ``is_core`` and ``cluster`` to points with a latitude, a longitude and an orderable ``id_col``.

    A core point has at least ``min_points`` points, including itself, within ``radius_km``. Core points
    connected through core neighbours form a cluster, labelled with their minimum ID. A non-core point gets
    the minimum cluster label among its core neighbours, or null if it has none.
    """
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {MIN_RADIUS_KM} km")
    eps_km = chord_km(radius_km)
    side_km = (eps_km - boxes.TOLERANCE_KM) / math.sqrt(3)

    locations = _aggregate_locations(points, id_col, side_km)
    adjacent = _find_adjacent_cubes(locations, eps_km)
    locations = _with_is_core(locations, adjacent, eps_km, min_points)
    cores = locations.filter("is_core")
    non_cores = locations.filter(~col("is_core"))

    links = _find_linked_cubes(cores, adjacent, side_km, eps_km, leaf_size)
    clustered = join_lookup(
        cores, _label_clusters(cores, links), ["cube"], _LOCATION_COLUMNS
    )
    border = (
        _find_neighbours(non_cores.join(adjacent, "cube"), clustered, eps_km)
        .groupBy("seeker.latitude", "seeker.longitude")
        .agg(F.min("cluster").alias("cluster"))
    )
    members = clustered.select(*_LOCATION_COLUMNS, "cluster", "is_core").unionByName(
        border, allowMissingColumns=True
    )
    return join_lookup(
        points, materialize(members), _LOCATION_COLUMNS, [id_col]
    ).fillna(False, ["is_core"])


def _aggregate_locations(points: DataFrame, id_col: str, side_km: float) -> DataFrame:
    """Return each distinct location with its point count (``weight``), minimum ID (``name``) and cube."""
    return materialize(
        points.groupBy(*_LOCATION_COLUMNS)
        .agg(count("*").alias("weight"), F.min(id_col).alias("name"))
        .withColumn("place", boxes.to_ecef(point()))
        .withColumn("cube", boxes.grid_cube(col("place"), side_km))
    )


def _find_adjacent_cubes(locations: DataFrame, eps_km: float) -> DataFrame:
    """Pair each non-empty ``cube`` and its weight with every ``other`` in range, including itself (at most 125)."""
    box, block_km = col("box"), 4 * eps_km
    cubes = locations.groupBy("cube").agg(
        F.sum("weight").alias("cube_weight"),
        boxes.bounding_box(col("place")).alias("box"),
    )
    other_cubes = cubes.select(
        col("cube").alias("other"),
        box.alias("other_box"),
        boxes.grid_cube(box["low"], block_km).alias("block"),
    )
    # The other cube is indexed by its lower corner, so pad the search radius by one side length.
    return materialize(
        boxes.explode_nearby_cubes(
            cubes, box, eps_km * (1 + 1 / math.sqrt(3)), block_km, "block"
        )
        .join(other_cubes, "block")
        .filter(
            boxes.min_distance_km(box, col("other_box")) <= eps_km + boxes.TOLERANCE_KM
        )
        .select("cube", "cube_weight", "other")
    )


def _with_is_core(
    locations: DataFrame, adjacent: DataFrame, eps_km: float, min_points: int
) -> DataFrame:
    """Add ``is_core``. Only locations in cubes with fewer than ``min_points`` points need a neighbour count."""
    sparse = locations.join(adjacent.filter(col("cube_weight") < min_points), "cube")
    core_flags = (
        _find_neighbours(sparse, locations, eps_km)
        .groupBy("seeker.latitude", "seeker.longitude")
        .agg((F.sum("weight") >= min_points).alias("is_core"))
    )
    return materialize(
        locations.join(core_flags, _LOCATION_COLUMNS, "left").fillna(True, ["is_core"])
    )


def _find_neighbours(
    query_points: DataFrame, locations: DataFrame, eps_km: float
) -> DataFrame:
    """Return locations within ``eps_km`` of each query point in its ``other`` cube, with its row as ``seeker``."""
    queries = materialize(
        query_points.select(col("other").alias("cube"), struct("*").alias("seeker"))
    )
    candidates = join_lookup(locations, queries, ["cube"], ["place"], "inner")
    return candidates.filter(
        boxes.euclidean_distance_km(col("place"), col("seeker.place")) <= eps_km
    )


def _find_linked_cubes(
    cores: DataFrame, adjacent: DataFrame, side_km: float, eps_km: float, leaf_size: int
) -> DataFrame:
    """Return the IDs ``a`` and ``b`` of adjacent cubes linked by a pair of core points within ``eps_km``.

    Comparing one sample point per cube resolves most pairs. The rest are compared by brute force if either
    cube has at most ``leaf_size`` points. Otherwise both are subdivided and nearby subcubes are checked in turn.
    """
    cube = col("cube")
    other = col("other")
    position = col("place")
    pending = adjacent.filter(cube < other).select(
        _cube_id(cube).alias("a"), _cube_id(other).alias("b"), cube, other
    )
    links, parent_km = [], side_km
    for depth in range(_MAX_SPLITS + 1):
        subcube_km = side_km / 4**depth
        needs_split = ~col("linked") & (col("n") > leaf_size) & lit(depth < _MAX_SPLITS)
        pairs = _find_close_subcubes(
            pending, _summarize_subcubes(cores, parent_km, subcube_km), eps_km
        )
        pairs, n_pending = materialize_with_metric(pairs, count_if(needs_split))

        subcube_points = cores.select(
            boxes.grid_cube(position, subcube_km).alias("cube"), position
        )
        query_points = pairs.filter(~col("linked") & ~needs_split).join(
            subcube_points, "cube"
        )
        links.append(pairs.filter("linked").select("a", "b"))
        links.append(
            _find_neighbours(query_points, subcube_points, eps_km).select(
                "seeker.a", "seeker.b"
            )
        )
        if not n_pending:
            break
        pending = pairs.filter(needs_split).select("a", "b", cube, other)
        parent_km = subcube_km
    return reduce(DataFrame.unionByName, links).distinct()


def _summarize_subcubes(
    cores: DataFrame, parent_km: float, subcube_km: float
) -> DataFrame:
    """Summarize each non-empty subcube of an ``outer`` cube as ``part``: count, index, bounding box and sample."""
    position = col("place")
    return materialize(
        cores.groupBy(
            boxes.grid_cube(position, parent_km).alias("outer"),
            boxes.grid_cube(position, subcube_km).alias("cube"),
        )
        .agg(
            count("*").alias("n"),
            boxes.bounding_box(position).alias("box"),
            F.min(position).alias("sample"),
        )
        .select("outer", struct("n", "cube", "box", "sample").alias("part"))
    )


def _find_close_subcubes(
    cube_pairs: DataFrame, subcubes: DataFrame, eps_km: float
) -> DataFrame:
    """Return, for each cube pair, the subcube pairs whose bounding boxes are within ``eps_km``.

    ``cube`` is the subcube with fewer points and ``n`` is its point count. ``linked`` is true if the
    sample points of any subcube pair already connect ``a`` and ``b``.
    """
    smaller = least("one", "two")
    larger = greatest("one", "two")
    samples_in_range = (
        boxes.euclidean_distance_km(col("one.sample"), col("two.sample")) <= eps_km
    )
    return (
        cube_pairs.join(subcubes.toDF("cube", "one"), "cube")
        .join(subcubes.toDF("other", "two"), "other")
        .filter(
            boxes.min_distance_km(col("one.box"), col("two.box"))
            <= eps_km + boxes.TOLERANCE_KM
        )
        .select(
            "a",
            "b",
            F.max(samples_in_range).over(Window.partitionBy("a", "b")).alias("linked"),
            smaller["cube"].alias("cube"),
            larger["cube"].alias("other"),
            smaller["n"].alias("n"),
        )
    )


def _label_clusters(cores: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``cube`` with core points a ``cluster``: the minimum ``name`` in its connected component."""
    tile_mask = sum(
        ((1 << _AXIS_BITS) - (1 << _TILE_BITS)) << (axis * _AXIS_BITS)
        for axis in range(3)
    )
    components = connected_components(links, col("a").bitwiseAND(tile_mask))
    cubes = materialize(
        cores.groupBy("cube")
        .agg(F.min("name").alias("name"))
        .withColumn("node", _cube_id(col("cube")))
        .join(components, "node", "left")
        .select("cube", "name", coalesce("component", "node").alias("component"))
    )
    labels = cubes.groupBy("component").agg(F.min("name").alias("cluster"))
    return materialize(
        join_lookup(cubes, labels, ["component"], ["cube"]).select("cube", "cluster")
    )


def _cube_id(cube: Column) -> Column:
    return (
        shiftleft(cube["x"], 2 * _AXIS_BITS)
        + shiftleft(cube["y"], _AXIS_BITS)
        + cube["z"]
    )
