"""Grid cubes and bounding boxes in earth-centred (ECEF) coordinates, used by the distance joins.

A position is a struct of x, y and z in km. A box is a struct of its corner positions, ``low`` and ``high``.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
)

from pingtrail.functions.geo import Point, ecef_coordinates

AXES = ("x", "y", "z")
# Floating-point tolerance, so that pruning may keep extra candidates but never drops a match.
TOLERANCE_KM = 1e-6
# Offset added to every coordinate to keep cube indices non-negative.
ORIGIN_KM = 8192.0


def to_ecef(point: Point) -> Column:
    """Convert a latitude and longitude to an ECEF position."""
    return _vector(ecef_coordinates(point).values())


def grid_cube(position: Column, side_km: float) -> Column:
    """Return the grid cube containing a position. Grids whose side lengths differ by a power of two nest exactly."""
    return _vector(cube_index(position[axis], side_km) for axis in AXES)


def cube_index(coordinate: Column, side_km: float) -> Column:
    """Return the index, along one axis, of the cube containing a coordinate."""
    return floor((coordinate + ORIGIN_KM) / side_km)


def explode_nearby_cubes(
    df: DataFrame, box: Column, radius_km: float, side_km: float, output_col: str
) -> DataFrame:
    """Explode each row into one row per cube that may lie within ``radius_km`` of its box, stored in ``output_col``.

    Each row yields at most eight cubes if its box, padded by the radius on both sides, is no larger than one cube.
    """
    margin_km, exploded = radius_km + TOLERANCE_KM, df
    for axis in AXES:
        index_bounds = cube_index(box["low"][axis] - margin_km, side_km), cube_index(
            box["high"][axis] + margin_km, side_km
        )
        exploded = exploded.withColumn(f"_{axis}", explode(sequence(*index_bounds)))
    return exploded.select(
        *df.columns, _vector(col(f"_{axis}") for axis in AXES).alias(output_col)
    )


def point_box(position: Column) -> Column:
    """Return the zero-size bounding box of a single position."""
    return struct(position.alias("low"), position.alias("high"))


def bounding_box(position: Column) -> Column:
    """Aggregate a group's positions into their minimum bounding box."""
    low = _vector(F.min(position[axis]) for axis in AXES)
    high = _vector(F.max(position[axis]) for axis in AXES)
    return struct(low.alias("low"), high.alias("high"))


def euclidean_distance_km(a: Column, b: Column) -> Column:
    """Return the straight-line (chord) distance between two positions."""
    return _norm(a[axis] - b[axis] for axis in AXES)


def min_distance_km(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between any position in box ``a`` and any in box ``b``."""
    gaps = (
        greatest(a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis])
        for axis in AXES
    )
    return _norm(greatest(gap, lit(0.0)) for gap in gaps)


def max_distance_km(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between any position in box ``a`` and any in box ``b``."""
    return _norm(
        greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in AXES
    )


def _vector(values: Iterable[Column]) -> Column:
    return struct(*(value.alias(axis) for axis, value in zip(AXES, values)))


def _norm(values: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (F.pow(value, 2) for value in values)))
