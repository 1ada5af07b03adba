"""Geospatial reports: coverage, dead zones, proximity, hotspots and drive times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from pingtrail import schemas
from pingtrail.analytics.tracks import (
    CELLS_PER_DEGREE,
    detect_dropouts,
    is_jump,
    get_moving_legs,
    detect_stops,
)
from pingtrail.functions.geo import (
    cell_id,
    decode_cell_id,
    cell_id_offset,
    map_cell,
    alias_point,
    is_valid_point,
    point,
    cell_to_tile_id,
)
from pingtrail.functions.instants import MINUTE, period_start
from pingtrail.operators.density import cluster_by_density
from pingtrail.operators.graphs import connected_components, shortest_paths
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import latest_position_per_key
from pingtrail.operators.proximity import find_k_nearest, find_pairs_within_radius
from pingtrail.sources.scratch import materialize

ZOOM_LEVELS = (1, 10, 100)
DEAD_ZONE_CELLS_PER_DEGREE = 10
SLOT_SECONDS = 5 * MINUTE
NEARBY_KM = 0.1
MIN_HOTSPOT_STOPS = 5
# Tile side length in cells. The graph operators process each tile in a single task.
TILE_CELLS = 96


def compute_coverage(
    pings: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute ping count, truck count and latest event time per grid cell at each zoom level (cells per degree).

    Pings are pre-aggregated per truck at the finest level, so only the aggregates are exploded across levels.
    """
    cells = {
        f"zoom_{k}": struct(lit(k).alias("cells_per_degree"), *map_cell(point(), k))
        for k in zoom_levels
    }
    return (
        pings.withColumns(cells)
        .groupBy("truck_id", *cells)
        .agg(count("*").alias("n"), F.max("event_ts").alias("last"))
        .select("truck_id", "n", "last", inline(array(*cells)))
        .groupBy("cells_per_degree", "cell_row", "cell_col")
        .agg(
            F.sum("n").alias("n_pings"),
            count_distinct("truck_id").alias("n_trucks"),
            F.max("last").alias("last_ts"),
        )
    )


def find_dead_zones(
    pings: DataFrame, cells_per_degree: int = DEAD_ZONE_CELLS_PER_DEGREE
) -> DataFrame:
    """Count signal dropouts of moving trucks per starting grid cell, with the untracked time and distance.

    Dropouts from many trucks suggest a mobile coverage gap; from a single truck, a faulty tracker. A dropout that
    spans more than a day's driving distance is a jump, and its distance is reported separately from distance driven.
    """
    return (
        detect_dropouts(pings)
        .groupBy(*map_cell(point("start_"), cells_per_degree))
        .agg(
            count("*").alias("n_dropouts"),
            count_distinct("truck_id").alias("n_trucks"),
            F.sum("duration_seconds").alias("unseen_seconds"),
            F.sum(when(is_jump(), 0.0).otherwise(col("distance_km"))).alias(
                "unseen_km"
            ),
            count_if(is_jump()).alias("n_jumps"),
            F.sum(when(is_jump(), col("distance_km")).otherwise(0.0)).alias("jump_km"),
        )
    )


def find_dispatch_candidates(
    pings: DataFrame, fences: DataFrame, roster: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` trucks nearest to each customer site by latest position, with their drivers."""
    nearest = find_k_nearest(
        _select_sites(fences, "customer"),
        "fence_id",
        latest_position_per_key(pings),
        "truck_id",
        k,
    )
    nearest_with_driver = join_lookup(
        nearest, roster.select("truck_id", "driver"), ["truck_id"], ["fence_id"]
    )
    return nearest_with_driver.select(
        "fence_id", "rank_no", "truck_id", "distance_km", "driver"
    )


def get_slot_positions(pings: DataFrame) -> DataFrame:
    """Return each truck's position per five-minute ``slot``, taken from its last ping in that slot."""
    return latest_position_per_key(
        pings, ["truck_id", period_start("event_ts", SLOT_SECONDS).alias("slot")]
    )


def find_encounters(pings: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Find truck pairs whose last pings in a five-minute slot are within ``radius_km`` of each other.

    Returns the number of matching slots and the first and last such slot for each pair.
    """
    return (
        find_pairs_within_radius(
            get_slot_positions(pings), ["slot"], "truck_id", radius_km
        )
        .groupBy(col("id_a").alias("truck_a"), col("id_b").alias("truck_b"))
        .agg(
            count("*").alias("n_slots"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )


def get_stop_points(pings: DataFrame) -> DataFrame:
    """Return the truck id, timestamp and coordinates of each stop's first ping."""
    return detect_stops(pings).select(
        "truck_id", "start_ts", *alias_point(point("start_"))
    )


def find_hotspots(
    pings: DataFrame, radius_km: float = NEARBY_KM, min_stops: int = MIN_HOTSPOT_STOPS
) -> DataFrame:
    """Label each stop with its density-based cluster, if any. A cluster is identified by its earliest core stop."""
    points = materialize(get_stop_points(pings)).withColumn(
        "stop", struct("start_ts", "truck_id")
    )
    return cluster_by_density(points, "stop", radius_km, min_stops).select(
        "truck_id",
        "start_ts",
        "is_core",
        col("cluster.start_ts").alias("hotspot_ts"),
        col("cluster.truck_id").alias("hotspot_truck_id"),
    )


def find_connected_areas(pings: DataFrame, min_trucks: int = 3) -> DataFrame:
    """Find connected components of cells visited by at least ``min_trucks`` trucks, keyed by their minimum cell."""
    visits = materialize(
        pings.groupBy(_point_cell_id("").alias("node"), "truck_id").count()
    )
    nodes = materialize(
        visits.groupBy("node").count().filter(col("count") >= min_trucks).select("node")
    )
    # Link each cell to itself and its four forward neighbours; the other four are covered by symmetry.
    neighbours = array(
        *(
            col("a") + cell_id_offset(*delta)
            for delta in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
        )
    )
    edges = (
        nodes.toDF("a")
        .withColumn("b", explode(neighbours))
        .join(nodes.toDF("b"), "b", "left_semi")
    )
    components = connected_components(edges, cell_to_tile_id(col("a"), TILE_CELLS))
    sizes = components.groupBy("component").agg(count("*").alias("n_cells"))
    traffic = (
        join_lookup(visits, components, ["node"], ["truck_id"], "inner")
        .groupBy("component")
        .agg(
            F.sum("count").alias("n_pings"),
            count_distinct("truck_id").alias("n_trucks"),
        )
    )
    min_cell = decode_cell_id(col("component"), "area_")
    return sizes.join(traffic, "component").select(
        *min_cell, "n_cells", "n_pings", "n_trucks"
    )


def compute_drive_times(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Find the depot with the shortest drive time to each cell, using observed legs as graph edges."""
    edges = (
        get_moving_legs(pings)
        .groupBy(
            _point_cell_id("start_").alias("node"),
            _point_cell_id("end_").alias("target"),
        )
        .agg(ceil(F.min("duration_seconds")).alias("cost"))
        .filter(col("node") != col("target"))
    )
    depots = _select_sites(fences, "depot").select(
        _point_cell_id("").alias("node"), col("fence_id").alias("source")
    )
    # Shift the tiling by a third of a tile each iteration, so no road keeps crossing the same tile boundary.
    tilings = [
        cell_to_tile_id(col("node"), TILE_CELLS, offset=i * TILE_CELLS // 3)
        for i in range(3)
    ]
    return shortest_paths(edges, depots, tilings).select(
        *decode_cell_id(col("node")),
        col("cost").alias("drive_seconds"),
        col("source").alias("fence_id"),
    )


def _select_sites(fences: DataFrame, kind: str) -> DataFrame:
    return fences.filter((col("kind") == kind) & is_valid_point(point())).select(
        "fence_id", *schemas.POINT.names
    )


def _point_cell_id(prefix: str) -> Column:
    return cell_id(*map_cell(point(prefix), CELLS_PER_DEGREE))
