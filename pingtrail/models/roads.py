"""Infer roads and junctions from the fleet's GPS tracks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType

from pingtrail import schemas
from pingtrail.analytics.tracks import get_moving_legs
from pingtrail.functions.geo import (
    Point,
    cell_id,
    cell_id_offset,
    closest_on_segment,
    great_circle_km,
    map_cell,
    alias_point,
    point,
    cell_to_tile_id,
)
from pingtrail.operators.graphs import connected_components, find_component_roots
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import top_per_key
from pingtrail.operators.sequences import TimeSlicing, with_neighbours
from pingtrail.operators.sizes import (
    find_skewed_keys,
    fits_broadcast,
    estimate_partitions,
)
from pingtrail.operators.skeleton import (
    BLOCK_SIDE,
    TILE_KEY,
    TILE_CELLS,
    TileReducer,
    partition_by_tile,
    build_skeleton_links,
)
from pingtrail.operators.snapping import link_midpoint, with_nearby_links
from pingtrail.schemas import DOUBLE, LONG, columns
from pingtrail.sources.scratch import materialize

# Cells are about 50 m wide; roads up to three cells apart are merged.
CELLS_PER_DEGREE = 2000
# A leg is assumed to follow a road if it is at most this long, or collinear with the previous or next leg.
SHORT_LEG_KM = 0.25
COLLINEAR_TOLERANCE_KM = 0.03
MIN_PASSES = 2
ON_ROAD_TOLERANCE_KM = 0.05
# Each ping fans out to several cells and links, so tasks process fewer pings than elsewhere.
PINGS_PER_TASK = 250_000
_LOCATION_COLUMNS = schemas.POINT.names
_ROAD_ID_COLUMNS = ["road_id", "from_junction_id", "to_junction_id"]
# A cell's weight in the centroids of nearby nodes, and that weight times the mean coordinates of its passes.
_CENTROID_COLUMNS = ["pull", "pull_latitude", "pull_longitude"]
_NODE_FIELDS = dict(
    node=LONG,
    is_junction=BooleanType(),
    passes=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    component=LONG,
)
_TILE_LINK_SCHEMA = columns(
    **{f"{end}_{name}": dtype for end in "ab" for name, dtype in _NODE_FIELDS.items()},
    leaves=BooleanType(),
)
# Few links cross tile boundaries, so one task can merge the components of many tiles.
_REGION_CELLS = 16 * TILE_CELLS


@dataclass(frozen=True)
class RoadNetwork:
    """A road graph built by rasterizing the fleet's straight legs and skeletonizing the result to centre lines.

    ``nodes`` are the skeleton cells, positioned at the weighted centroid of nearby tracks. Cells with
    three or more links form junctions, and each chain of cells between junctions or dead ends is a road.
    ``links`` are the segments between adjacent nodes, each with its road ID. A link inside a junction
    is assigned to the incident road with the lowest ID, or to a separate road if there is none.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def infer(cls, pings: DataFrame, min_passes: int = MIN_PASSES) -> RoadNetwork:
        """Infer the network from paths traversed at least ``min_passes`` times."""
        rasterize = partial(
            _rasterize,
            _build_raster_segments(pings),
            estimate_partitions(pings, PINGS_PER_TASK),
        )
        skeleton_links = _with_global_components(
            build_skeleton_links(
                rasterize,
                min_passes,
                _CENTROID_COLUMNS,
                TileReducer(_TILE_LINK_SCHEMA, _build_tile_graph),
            )
        )
        endpoints = (
            struct(*(col(f"{end}_{name}").alias(name) for name in _NODE_FIELDS))
            for end in "ab"
        )
        nodes = skeleton_links.select(inline(array(*endpoints))).distinct()

        def endpoint_component(is_junction: bool) -> Column:
            components = (
                when(col(f"{end}_is_junction") == is_junction, col(f"{end}_component"))
                for end in "ab"
            )
            return coalesce(*components)

        links = skeleton_links.select(
            "a_node",
            "b_node",
            endpoint_component(is_junction=False).alias("road_id"),
            endpoint_component(is_junction=True).alias("junction_id"),
            least("a_passes", "b_passes").alias("passes"),
            *point("a_"),
            *point("b_"),
        )
        return cls(nodes, _assign_junction_links_to_roads(links))

    def roads(self) -> DataFrame:
        """Return each road's end junctions (null for a dead end), length, mean pass count and centroid."""
        return self.links.groupBy("road_id").agg(
            F.min("junction_id").alias("from_junction_id"),
            when(count("junction_id") > 1, F.max("junction_id")).alias(
                "to_junction_id"
            ),
            F.sum(great_circle_km(point("a_"), point("b_"))).alias("length_km"),
            avg("passes").alias("mean_passes"),
            *alias_point(map(avg, link_midpoint())),
        )

    def junctions(self) -> DataFrame:
        """Return each junction's centroid and the number of road ends that meet there."""
        nodes_by_junction = self.nodes.filter("is_junction").groupBy(
            col("component").alias("junction_id")
        )
        arm_counts = self.links.groupBy("junction_id").agg(count("*").alias("n_arms"))
        return nodes_by_junction.agg(*alias_point(map(avg, point()))).join(
            arm_counts, "junction_id"
        )

    def snap(self, pings: DataFrame) -> DataFrame:
        """Snap each ping to its nearest road, returning the road, its junctions, the snapped point and the distance.

        ``on_road`` is true if the distance is within GPS error. If there are no roads, the snap results are null.
        """
        cell = cell_id(*map_cell(point(), CELLS_PER_DEGREE))
        ping_cells = pings.select(*schemas.GPS_FIX.names, cell.alias("cell"))
        road_junctions = materialize(self.roads().select(*_ROAD_ID_COLUMNS))
        snapped_point = closest_on_segment(point(), point("a_"), point("b_"))
        candidates = (
            with_nearby_links(
                ping_cells,
                self.links,
                road_junctions,
                CELLS_PER_DEGREE,
                schemas.PING_KEY,
                PINGS_PER_TASK,
            )
            .select(
                "bucket",
                "cell",
                *schemas.GPS_FIX.names,
                *_ROAD_ID_COLUMNS,
                *alias_point(snapped_point, "snapped_"),
            )
            .withColumn(
                "distance_m", great_circle_km(point(), point("snapped_")) * 1000
            )
        )
        # Include the bucket in the keys so the ranking reuses the join's partitioning and avoids another shuffle.
        nearest = top_per_key(
            candidates,
            ["event_ts", "truck_id", "cell", "bucket"],
            ["distance_m", "road_id"],
            1,
            "rank_no",
        )
        on_road = coalesce(col("distance_m") <= ON_ROAD_TOLERANCE_KM * 1000, lit(False))
        return nearest.drop("bucket", "cell", "rank_no").withColumn("on_road", on_road)


def infer_roads(pings: DataFrame) -> DataFrame:
    """Infer a road network from the pings and return its roads."""
    return RoadNetwork.infer(pings).roads()


def infer_junctions(pings: DataFrame) -> DataFrame:
    """Infer a road network from the pings and return its junctions."""
    return RoadNetwork.infer(pings).junctions()


def snap_pings(pings: DataFrame) -> DataFrame:
    """Infer a road network from the pings and snap each ping to it."""
    return RoadNetwork.infer(pings).snap(pings)


def _classify_road_legs(pings: DataFrame) -> DataFrame:
    """Return moving legs with a ``follows_road`` flag. Unflagged legs are assumed to cut a corner."""
    endpoint_columns = [
        f"{end}_{name}" for end in ("start", "end") for name in _LOCATION_COLUMNS
    ]
    slicing = TimeSlicing.fitting(pings, ["truck_id"], "event_ts")
    legs = get_moving_legs(pings, slicing=slicing).filter(
        F.abs(col("end_longitude") - col("start_longitude")) < 180
    )
    legs = with_neighbours(
        legs.select(
            "truck_id",
            "start_ts",
            "end_ts",
            *endpoint_columns,
            (col("distance_km") > SHORT_LEG_KM).alias("is_long"),
        ),
        ["truck_id"],
        "end_ts",
        ["start_ts", "is_long", *endpoint_columns],
        slicing,
    )

    def is_collinear(before: Point, middle: Point, after: Point) -> Column:
        return (
            great_circle_km(middle, closest_on_segment(middle, before, after))
            <= COLLINEAR_TOLERANCE_KM
        )

    # Only compare with long neighbours, since short ones pass the collinearity check trivially.
    has_long_previous = (col("previous_end_ts") == col("start_ts")) & col(
        "previous_is_long"
    )
    has_long_next = (col("next_start_ts") == col("end_ts")) & col("next_is_long")
    return legs.withColumn(
        "follows_road",
        ~col("is_long")
        | (
            has_long_previous
            & is_collinear(point("previous_start_"), point("start_"), point("end_"))
        )
        | (
            has_long_next
            & is_collinear(point("start_"), point("end_"), point("next_end_"))
        ),
    )


def _build_raster_segments(pings: DataFrame) -> DataFrame:
    """Build the segments to rasterize, each with ``n_steps`` sample points that count as ``weight`` passes apiece.

    A leg that cuts a corner contributes only its end point, to avoid creating a spurious road. Legs in skewed
    tiles, which are too large for one task, are interpolated before the shuffle and aggregated to one point per cell.
    """
    n_cells = greatest(
        *(ceil(F.abs(delta) * CELLS_PER_DEGREE) for delta in _coordinate_deltas()),
        lit(1),
    )
    n_steps = when(col("follows_road"), n_cells).otherwise(1).alias("n_steps")
    segments = _classify_road_legs(pings).select(
        *point("start_"), *point("end_"), n_steps, lit(1).alias("weight")
    )

    def with_tile(df: DataFrame, location: Point) -> DataFrame:
        return df.withColumn(
            "tile",
            cell_to_tile_id(cell_id(*map_cell(location, CELLS_PER_DEGREE)), TILE_CELLS),
        )

    skewed_tiles = find_skewed_keys(with_tile(pings, point()), ["tile"], PINGS_PER_TASK)
    if not skewed_tiles:
        return segments
    with_skew_info = skewed_tiles.added_to(with_tile(segments, point("end_")), ["tile"])
    # Clamp the mean so floating-point error cannot move it outside its cell.
    clamped_mean = [
        least(greatest(avg(name), F.min(name)), F.max(name))
        for name in _LOCATION_COLUMNS
    ]
    points = (
        _interpolate_points(
            with_skew_info.filter("n_shares > 1"), lit(1), col("n_steps")
        )
        .groupBy(*map_cell(point(), CELLS_PER_DEGREE))
        .agg(
            *alias_point(clamped_mean, "start_"),
            *alias_point(clamped_mean, "end_"),
            lit(1).alias("n_steps"),
            count("*").alias("weight"),
        )
    )
    return (
        with_skew_info.filter("n_shares = 1")
        .select(*segments.columns)
        .union(points.select(*segments.columns))
    )


def _rasterize(segments: DataFrame, n_tasks: int, margin: int) -> DataFrame:
    """Compute the pass count (``weight``) and centroid weight (``pull``) per tile and cell, including margin cells.

    The centroid weight is the squared pass count, which keeps a node on a busy road or corner instead
    of shifting it halfway towards adjacent traffic.

    Segments are shuffled before being exploded into cells to reduce shuffle size, then clipped to each tile.
    """
    # Pad by one extra cell to allow for floating-point error.
    padding, n_steps = margin + 1, col("n_steps")
    starts, ends = (
        [degrees * CELLS_PER_DEGREE for degrees in point(prefix)]
        for prefix in ("start_", "end_")
    )
    bbox_min = [floor(least(*coords)) - padding for coords in zip(starts, ends)]
    bbox_max = [floor(greatest(*coords)) + padding for coords in zip(starts, ends)]
    t_enter, t_exit, is_inside = lit(0.0), lit(1.0), lit(True)
    for tile, start, end, cell in zip(TILE_KEY, starts, ends, ("cell_row", "cell_col")):
        tile_origin = col(tile) * TILE_CELLS
        crossings = [
            try_divide(tile_origin + offset - start, end - start)
            for offset in (-padding, TILE_CELLS + padding)
        ]
        t_enter, t_exit = greatest(t_enter, least(*crossings)), least(
            t_exit, greatest(*crossings)
        )
        is_inside &= (col(cell) - tile_origin).between(-margin, TILE_CELLS - 1 + margin)
    first_step, last_step = (
        greatest(step, lit(1))
        for step in (floor(t_enter * n_steps), ceil(t_exit * n_steps))
    )
    weight = F.sum("weight").cast("double")
    weighted_coords = alias_point(
        (weight * F.sum(degrees * col("weight")) for degrees in point()), "pull_"
    )
    return (
        _interpolate_points(
            partition_by_tile(segments, bbox_min, bbox_max, n_tasks).filter(
                t_enter <= t_exit
            ),
            first_step,
            last_step,
        )
        .select("*", *map_cell(point(), CELLS_PER_DEGREE))
        .filter(is_inside)
        .groupBy(*TILE_KEY, "cell_row", "cell_col")
        .agg(weight.alias("weight"), (weight * weight).alias("pull"), *weighted_coords)
    )


def _interpolate_points(
    segments: DataFrame, first_step: Column, last_step: Column
) -> DataFrame:
    """Explode each segment into one interpolated point per step from ``first_step`` to ``last_step``."""
    coords = [
        start + delta * col("step") / col("n_steps")
        for start, delta in zip(point("start_"), _coordinate_deltas())
    ]
    return segments.withColumn("step", explode(sequence(first_step, last_step))).select(
        "*", *alias_point(coords)
    )


def _coordinate_deltas() -> list[Column]:
    return [end - start for start, end in zip(point("start_"), point("end_"))]


def _build_tile_graph(links: pa.Table, starts_in_tile: np.ndarray) -> pa.Table:
    """Return a tile's links with the attributes of both endpoint nodes.

    Links that cross the tile boundary are flagged with ``leaves`` and also appear, reversed, in the adjacent tile.
    A node is positioned at the weighted centroid of the tracks in its 3x3 neighbourhood, or at its cell centre if
    there are none. Its ``component`` is the lowest node ID of its road or junction visible to this tile.
    """
    arrays = {name: links[name].to_numpy() for name in links.column_names}
    source_ids, target_ids = (
        cell_id_offset(arrays[f"{end}_row"], arrays[f"{end}_col"]) + 2**31
        for end in ("cell", "to")
    )
    node_ids, first_index, degree = np.unique(
        source_ids, return_index=True, return_counts=True
    )
    nodes = {
        "node": node_ids,
        "is_junction": degree >= 3,
        "passes": arrays["weight"][first_index] / BLOCK_SIDE,
    }
    for name, axis in zip(_LOCATION_COLUMNS, ("cell_row", "cell_col")):
        centroid_weight = arrays["pull"][first_index]
        centre = (arrays[axis][first_index] + 0.5) / CELLS_PER_DEGREE
        nodes[name] = np.divide(
            arrays[f"pull_{name}"][first_index],
            centroid_weight,
            out=centre,
            where=centroid_weight > 0,
        )

    a, b = np.searchsorted(node_ids, source_ids[starts_in_tile]), np.searchsorted(
        node_ids, target_ids[starts_in_tile]
    )
    is_outside_tile = ~starts_in_tile[first_index]
    keep_mask = (a < b) | is_outside_tile[b]
    sort_order = np.lexsort((b[keep_mask], a[keep_mask]))
    a, b = a[keep_mask][sort_order], b[keep_mask][sort_order]
    is_same_type = nodes["is_junction"][a] == nodes["is_junction"][b]
    roots = find_component_roots(pa.table({"a": a[is_same_type], "b": b[is_same_type]}))
    nodes["component"] = node_ids.copy()
    nodes["component"][roots["node"].to_numpy()] = node_ids[roots["root"].to_numpy()]
    endpoint_columns = {
        f"{end}_{name}": nodes[name][indices]
        for end, indices in (("a", a), ("b", b))
        for name in _NODE_FIELDS
    }
    return pa.table({**endpoint_columns, "leaves": is_outside_tile[b]})


def _with_global_components(tile_links: DataFrame) -> DataFrame:
    """Deduplicate links and merge tile-local components into global ones. The merge only needs cross-tile links."""
    edges = (
        struct(col(f"{end}_component").alias("a"), col(f"{end}_node").alias("b"))
        for end in "ab"
    )
    boundary_edges = materialize(
        tile_links.filter("leaves").select(inline(array(*edges)))
    )
    components = connected_components(
        boundary_edges, cell_to_tile_id(col("a"), _REGION_CELLS)
    ).filter("node != component")
    component_mapping = materialize(
        components.join(
            boundary_edges.select(col("a").alias("node")), "node", "left_semi"
        )
    )
    links = tile_links.filter(col("a_node") < col("b_node"))
    for name in ("a_component", "b_component"):
        links = join_lookup(
            links, component_mapping.toDF(name, "whole"), [name], ["a_node"]
        )
        links = links.withColumn(name, coalesce("whole", name)).drop("whole")
    return links if fits_broadcast(component_mapping) else materialize(links)


def _assign_junction_links_to_roads(links: DataFrame) -> DataFrame:
    """Assign a road to links inside a junction, and null their ``junction_id`` so they do not count as arms."""
    road_links = links.filter(isnotnull("road_id"))
    min_road_ids = road_links.groupBy("junction_id").agg(
        F.min("road_id").alias("road_id")
    )
    junction_links = (
        links.filter(isnull("road_id"))
        .drop("road_id")
        .join(min_road_ids, "junction_id", "left")
    )
    updates = {
        "road_id": coalesce("road_id", "junction_id"),
        "junction_id": lit(None).cast("long"),
    }
    return road_links.unionByName(materialize(junction_links.withColumns(updates)))
