"""Point-in-polygon tests and segment clipping, implemented as equi-joins on grid cells.

Polygons use planar coordinates in degrees and follow the even-odd rule. The boundary counts as inside.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from pingtrail import settings
from pingtrail.functions.columns import with_columns_evaluated_once
from pingtrail.functions.geo import Point, map_cell, alias_point, point
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize_with_metric

# Grid resolutions (cells per degree) are powers of this factor. A power of two keeps cell boundaries exact.
_GRID_FACTOR = 16
_COARSEST = -1
_FINEST_FOR_SEGMENTS = 1
_FINEST = 3
_CELL_KEY = ["per_degree", "cell_row", "cell_col"]
_BOUNDS = ["south", "north", "west", "east"]
# Sentinel coordinate north and east of every valid point.
_OUT_OF_BOUNDS_DEGREES = 1000.0


@dataclass(frozen=True)
class FenceIndex:
    """A spatial grid index of geofences, where each cell stores only the edges that pass through it.

    Grid resolution is chosen per fence by size, so a yard and a county both cover a bounded number of
    cells, and a point is tested only against nearby edges regardless of the outline's vertex count.
    """

    cells: DataFrame
    grids: list[float]

    @classmethod
    def build(cls, fences: DataFrame, for_segments: bool = False) -> FenceIndex:
        """Index the ``outline`` of each ``fence_id``, skipping fences with an :func:`outline_error`.

        With ``for_segments``, cells are at least a few kilometres wide, to limit how many a segment crosses.
        """
        valid_fences = fences.filter(outline_error().isNull()).select(
            "fence_id", "outline"
        )
        # Repartition explicitly: indexing an outline is far more expensive than its size in bytes suggests.
        repartitioned = valid_fences.repartition(
            settings.get_shuffle_partitions(fences.sparkSession), "fence_id"
        )
        polygons = _prepare_polygons(
            repartitioned, _FINEST_FOR_SEGMENTS if for_segments else _FINEST
        )
        cells, grids = materialize_with_metric(
            _build_cell_index(polygons), collect_set("per_degree")
        )
        return cls(cells, sorted(grids))

    def containing(self, points: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Return one row per point and containing fence, with ``fence_id``. ``spread_by`` salts skewed cells."""
        probes = points.withColumn(
            "per_degree", explode(lit(self.grids).cast("array<double>"))
        )
        with_cells = probes.select("*", *map_cell(point(), col("per_degree")))
        candidates = join_lookup(with_cells, self.cells, _CELL_KEY, spread_by, "inner")
        latitude, longitude = point()
        in_bounds = latitude.between(col("south"), col("north")) & longitude.between(
            col("west"), col("east")
        )
        # Keep the loop over edges out of the join condition, where it would disable codegen for the join.
        flagged = with_columns_evaluated_once(
            candidates.filter(in_bounds), _inside=_cell_fence_contains(point())
        )
        return flagged.filter("_inside").select(*points.columns, "fence_id")

    def clipping(self, segments: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Clip line segments with distinct ``start_`` and ``end_`` points to the fences.

        Returns one row per segment, ``fence_id`` and cell, where ``share`` is the fraction of the segment's length
        inside the fence in that cell. Summing over cells gives the total fraction inside the fence.
        """
        probes = segments.withColumn(
            "per_degree", explode(lit(self.grids).cast("array<double>"))
        )
        joined = join_lookup(
            _split_by_grid(probes), self.cells, _CELL_KEY, spread_by, "inner"
        )
        intersected = with_columns_evaluated_once(
            joined, contacts=array_compact(transform("edges", _edge_intersection))
        )
        enter, leave = col("enter"), col("leave")
        interior = F.filter(
            concat("contacts.first", "contacts.last"),
            lambda t: (t > enter) & (t < leave),
        )
        split = with_columns_evaluated_once(
            intersected, cuts=concat(array(enter), sort_array(interior), array(leave))
        )
        return (
            with_columns_evaluated_once(split, share=_fraction_inside())
            .filter("share > 0")
            .select(*segments.columns, "fence_id", "share")
        )


def outline_error() -> Column:
    """Validate ``outline``, returning ``no_outline``, ``bad_corner``, ``too_few_corners``, or null if valid."""
    outline = col("outline")

    def is_finite(vertex: Column) -> Column:
        return (F.abs(vertex["latitude"]) < math.inf) & (
            F.abs(vertex["longitude"]) < math.inf
        )

    is_closed = get(outline, 0).eqNullSafe(get(outline, size(outline) - 1))
    return (
        when(outline.isNull(), "no_outline")
        .when(~coalesce(forall(outline, is_finite), lit(False)), "bad_corner")
        .when(size(outline) - is_closed.cast("int") < 3, "too_few_corners")
    )


def outline_contains_point() -> Column:
    """Check whether a row's ``outline`` contains that row's point. For many points, use a :class:`FenceIndex`."""
    return _is_inside(point(), transform(_outline_vertices(), _upward_edge), lit(0))


def _outline_vertices() -> Column:
    """Return each vertex of ``outline`` (``at``) with its previous (``before``) and next (``after``) vertex."""
    outline = col("outline")

    def with_neighbours(vertex: Column, index: Column) -> Column:
        before, after = (
            get(outline, pmod(index + offset, size(outline))) for offset in (-1, 1)
        )
        return struct(before.alias("before"), vertex.alias("at"), after.alias("after"))

    return transform(outline, with_neighbours)


def _upward_edge(vertex: Column) -> Column:
    """Return a vertex's outgoing edge, oriented south to north regardless of the outline's winding order."""
    low, high = (func(vertex["at"], vertex["after"]) for func in (least, greatest))
    return _edge(
        (low["latitude"], low["longitude"]), (high["latitude"], high["longitude"])
    )


def _edge(low: Point, high: Point) -> Column:
    return struct(*alias_point(low, "low_"), *alias_point(high, "high_"))


def _prepare_polygons(fences: DataFrame, max_level: int) -> DataFrame:
    """Return each fence with its vertices (``corners``), bounding box and grid resolution."""
    outline = col("outline")
    with_bounds = fences.select(
        "fence_id",
        _outline_vertices().alias("corners"),
        greatest(array_min(outline["latitude"]), lit(-90.0)).alias("south"),
        least(array_max(outline["latitude"]), lit(90.0)).alias("north"),
        greatest(array_min(outline["longitude"]), lit(-180.0)).alias("west"),
        least(array_max(outline["longitude"]), lit(180.0)).alias("east"),
    ).filter((col("south") <= col("north")) & (col("west") <= col("east")))
    extent = greatest(col("north") - col("south"), col("east") - col("west"), lit(1e-9))
    max_cells_per_axis = _clamp(size("corners") / 4, 4, 64)
    level = _clamp(
        floor(log(float(_GRID_FACTOR), max_cells_per_axis / extent)),
        _COARSEST,
        max_level,
    )
    return with_bounds.withColumn("per_degree", F.pow(lit(_GRID_FACTOR), level))


def _clamp(value: Column, low: int, high: int) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _build_cell_index(polygons: DataFrame) -> DataFrame:
    """Return the cells each fence overlaps, with the data needed to cast an eastward ray from any point in them.

    A ray can cross the ``edges`` through its cell and the edge chains entirely east of the cell's column.
    It crosses such a chain an odd number of times if and only if it passes between the chain's endpoints,
    so each chain is replaced by a northward line from each endpoint. Lines spanning the cell's full height
    are only counted, in ``n_crossed``. A returned cell with no edges lies entirely inside the fence.
    """

    def explode_cell_range(low: str, high: str) -> Column:
        return explode(
            sequence(
                *(
                    floor(col(name) * col("per_degree")).cast("int")
                    for name in (low, high)
                )
            )
        )

    def get_cell_bounds(index_col: str) -> tuple[Column, Column]:
        return col(index_col) / col("per_degree"), (col(index_col) + 1) / col(
            "per_degree"
        )

    (west, east), (south, north) = get_cell_bounds("cell_col"), get_cell_bounds(
        "cell_row"
    )

    def edge_overlaps_column(vertex: Column) -> Column:
        longitudes = vertex["at"]["longitude"], vertex["after"]["longitude"]
        return (least(*longitudes) <= east) & (greatest(*longitudes) >= west)

    def is_chain_endpoint(vertex: Column) -> Column:
        prev_is_east, is_east, next_is_east = (
            vertex[name]["longitude"] > east for name in ("before", "at", "after")
        )
        return is_east & (prev_is_east != next_is_east)

    by_column = polygons.withColumn(
        "cell_col", explode_cell_range("west", "east")
    ).withColumns(
        {
            "edges": transform(F.filter("corners", edge_overlaps_column), _upward_edge),
            "line_starts": F.filter("corners", is_chain_endpoint)["at"]["latitude"],
        }
    )
    sentinel = lit(_OUT_OF_BOUNDS_DEGREES)
    cell_edges = F.filter(
        "edges",
        lambda edge: (edge["low_latitude"] <= north) & (edge["high_latitude"] >= south),
    )
    starts_in_row = F.filter("line_starts", lambda lat: (lat > south) & (lat <= north))
    edges = concat(
        cell_edges,
        transform(
            starts_in_row, lambda lat: _edge((lat, sentinel), (sentinel, sentinel))
        ),
    )
    n_crossed = size(F.filter("line_starts", lambda lat: lat <= south))
    return (
        by_column.withColumn("cell_row", explode_cell_range("south", "north"))
        .select(
            *_CELL_KEY,
            "fence_id",
            *_BOUNDS,
            edges.alias("edges"),
            n_crossed.alias("n_crossed"),
        )
        .filter((size("edges") > 0) | (col("n_crossed") % 2 == 1))
    )


def _split_by_grid(segments: DataFrame) -> DataFrame:
    """Split each segment into one row per cell crossed, with ``enter`` and ``leave`` as fractions of its length.

    Splitting by grid column and then by row keeps a long diagonal from expanding to its whole bounding box.
    """
    pieces = segments.withColumns({"enter": lit(0.0), "leave": lit(1.0)})
    per_degree = col("per_degree")
    for index_col, axis in (("cell_col", 1), ("cell_row", 0)):
        start, end = point("start_")[axis], point("end_")[axis]
        cell_range = [
            floor(_interpolate_point(col(name))[axis] * per_degree).cast("int")
            for name in ("enter", "leave")
        ]
        bounds = [
            try_divide((col(index_col) + side) / per_degree - start, end - start)
            for side in (0, 1)
        ]
        clipped = {
            "enter": greatest("enter", least(*bounds)),
            "leave": least("leave", greatest(*bounds)),
        }
        pieces = pieces.withColumn(
            index_col, explode(sequence(*cell_range))
        ).withColumns(clipped)
    return pieces.filter("enter < leave")


def _interpolate_point(fraction: Column) -> Point:
    """Return the point at the given fraction along a row's segment."""
    return tuple(
        start + fraction * (end - start)
        for start, end in zip(point("start_"), point("end_"))
    )


def _edge_intersection(edge: Column) -> Column:
    """Return the ``first`` and ``last`` fractions where the line through a row's segment meets an edge, or null."""

    def vector(tail: Point, head: Point) -> Point:
        return head[0] - tail[0], head[1] - tail[1]

    def cross(a: Point, b: Point) -> Column:
        return a[0] * b[1] - a[1] * b[0]

    def dot(a: Point, b: Point) -> Column:
        return a[0] * b[0] + a[1] * b[1]

    start = point("start_")
    ends = [
        (edge[f"{end}_latitude"], edge[f"{end}_longitude"]) for end in ("low", "high")
    ]
    direction = vector(start, point("end_"))
    offsets = [vector(start, end) for end in ends]
    low_side, high_side = (signum(cross(direction, offset)) for offset in offsets)
    crossing = try_divide(
        cross(offsets[0], vector(*ends)), cross(direction, vector(*ends))
    )
    projections = [
        try_divide(dot(offset, direction), dot(direction, direction))
        for offset in offsets
    ]
    point_intersection = struct(crossing.alias("first"), crossing.alias("last"))
    collinear_overlap = struct(
        least(*projections).alias("first"), greatest(*projections).alias("last")
    )
    return when(low_side != high_side, point_intersection).when(
        low_side == 0, collinear_overlap
    )


def _fraction_inside() -> Column:
    """Between two of its ``cuts`` a segment is wholly inside or outside, so the middle speaks for the stretch."""

    def measure_interval(start: Column, end: Column) -> Column:
        midpoint = (start + end) / 2
        # Rounding could place the midpoint of an interval along a diagonal edge just outside the fence.
        on_boundary = exists(
            "contacts",
            lambda contact: midpoint.between(contact["first"], contact["last"]),
        )
        return when(
            on_boundary | _cell_fence_contains(_interpolate_point(midpoint)),
            end - start,
        ).otherwise(0.0)

    n_intervals = size("cuts") - 1
    fractions = zip_with(
        F.slice("cuts", 1, n_intervals),
        F.slice("cuts", 2, n_intervals),
        measure_interval,
    )
    return aggregate(fractions, lit(0.0), lambda acc, x: acc + x)


def _cell_fence_contains(location: Point) -> Column:
    """Check whether a row's fence contains a point, which must lie in that row's cell."""
    return _is_inside(location, col("edges"), col("n_crossed"))


def _is_inside(location: Point, edges: Column, initial_crossings: Column) -> Column:
    """Test containment by ray casting: true if the point is on an edge or its eastward crossing count is odd."""
    latitude, longitude = location

    def count_crossing(n_crossed: Column, edge: Column) -> Column:
        """Update the crossing count. A point on the edge yields null, which propagates to the final result."""
        south = edge["low_latitude"]
        north = edge["high_latitude"]
        longitudes = edge["low_longitude"], edge["high_longitude"]
        # Cross product: positive if the point is west of the edge's line, zero if collinear.
        side = (longitudes[1] - longitudes[0]) * (latitude - south) - (
            north - south
        ) * (longitude - longitudes[0])
        return (
            when(~latitude.between(south, north) | (side < 0), n_crossed)
            .when(side > 0, n_crossed + (latitude < north).cast("int"))
            .when(
                ~longitude.between(least(*longitudes), greatest(*longitudes)), n_crossed
            )
        )

    return coalesce(
        aggregate(edges, initial_crossings, count_crossing) % 2 == 1, lit(True)
    )
