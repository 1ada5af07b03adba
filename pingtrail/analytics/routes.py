"""Daily route reports: track simplification and route similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, size, sort_array, struct, unix_micros

from pingtrail import schemas
from pingtrail.functions.geo import cell_id, map_cell, point
from pingtrail.functions.instants import DAY, period_index, utc_date
from pingtrail.operators.similarity import find_similar_sets
from pingtrail.operators.simplify import simplify_lines

ROUTE_CELLS_PER_DEGREE = 20
MIN_ROUTE_CELLS = 10
MIN_ROUTE_OVERLAP = Fraction(4, 5)
SHAPE_TOLERANCE_DEGREES = 0.0005


def find_similar_routes(
    pings: DataFrame, min_similarity: Fraction = MIN_ROUTE_OVERLAP
) -> DataFrame:
    """Find all pairs of daily routes from different trucks with Jaccard similarity of at least ``min_similarity``.

    A route is a set of five-kilometre grid cells, so its size depends on the area covered, not the ping count.
    """
    route_key = struct("truck_id", "date").alias("owner")
    cell = cell_id(*map_cell(point(), ROUTE_CELLS_PER_DEGREE)).alias("cell")
    routes = (
        pings.select("truck_id", utc_date("event_ts").alias("date"), cell)
        .distinct()
        .groupBy(route_key)
        .agg(sort_array(collect_list("cell")).alias("members"))
        .filter(size("members") >= MIN_ROUTE_CELLS)
    )
    return (
        find_similar_sets(routes, min_similarity, party="owner.truck_id")
        .select("owner_a.*", "owner_b.*", "n_shared", "n_union")
        .toDF("truck_a", "date_a", "truck_b", "date_b", "n_shared", "n_union")
    )


def simplified(
    pings: DataFrame, tolerance: float = SHAPE_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each truck's track per UTC date with Douglas-Peucker, always keeping the first and last pings."""
    day = period_index("event_ts", DAY).alias("day")
    micros = unix_micros("event_ts").alias("micros")
    points = simplify_lines(
        pings.select(*schemas.GPS_FIX.names, day, micros),
        ["truck_id", "day"],
        "micros",
        tolerance,
    )
    return points.select(*schemas.GPS_FIX.names)
