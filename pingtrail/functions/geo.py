"""Geospatial helpers for distances, grid cells and coordinate validation."""

import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    avg,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    try_divide,
)

from pingtrail.functions.instants import HOUR, floor_div

EARTH_RADIUS_KM = 6371.0

# Latitude and longitude, in degrees.
Point = tuple[Column, Column]


@cache
def point(prefix: str = "") -> Point:
    """Return the columns ``<prefix>latitude`` and ``<prefix>longitude`` as a point."""
    return F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude")


def alias_point(coords: Iterable[Column], prefix: str = "") -> list[Column]:
    """Alias a coordinate pair as ``<prefix>latitude`` and ``<prefix>longitude``."""
    latitude, longitude = coords
    return [latitude.alias(f"{prefix}latitude"), longitude.alias(f"{prefix}longitude")]


def is_valid_latitude(value: Column) -> Column:
    """Return whether the value is between -90 and 90 inclusive; false for NaN and null for null."""
    return value.between(-90.0, 90.0)


def is_valid_longitude(value: Column) -> Column:
    """Return whether the value is between -180 and 180 inclusive; false for NaN and null for null."""
    return value.between(-180.0, 180.0)


def is_valid_point(coords: Point) -> Column:
    """Return whether both coordinates are in range."""
    return is_valid_latitude(coords[0]) & is_valid_longitude(coords[1])


def great_circle_km(a: Point, b: Point) -> Column:
    """Return the haversine distance; exactly 0 for identical points and null if any coordinate is null."""
    sin_half_dlat = sin(radians(b[0] - a[0]) / 2)
    sin_half_dlon = sin(radians(b[1] - a[1]) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(a[0])) * cos(
        radians(b[0])
    ) * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the value just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def speed_kph(km: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the duration is zero."""
    return try_divide(km, seconds / HOUR)


def closest_on_segment(coords: Point, a: Point, b: Point) -> Point:
    """Return the point closest to ``coords`` on the short segment from ``a`` to ``b``, using a planar approximation."""
    lon_scale = cos(radians(a[0]))
    dy, dx = b[0] - a[0], (b[1] - a[1]) * lon_scale
    dot_product = (coords[0] - a[0]) * dy + (coords[1] - a[1]) * lon_scale * dx
    fraction = least(
        greatest(try_divide(dot_product, dy * dy + dx * dx), lit(0.0)), lit(1.0)
    )
    return a[0] + fraction * dy, a[1] + fraction * (b[1] - a[1])


def map_cell(
    coords: Point, cells_per_degree: Column | int, prefix: str = "cell_"
) -> list[Column]:
    """Return the grid cell containing a point as the columns ``<prefix>row`` and ``<prefix>col``."""
    row, col = (floor(degrees * cells_per_degree).cast("int") for degrees in coords)
    return [row.alias(f"{prefix}row"), col.alias(f"{prefix}col")]


def cell_id(row: Column, col: Column) -> Column:
    """Encode a grid cell as a single long that preserves (row, col) sort order."""
    return shiftleft(row.cast("long"), 32) + col + 2**31


def cell_id_offset(row_offset: int, col_offset: int) -> int:
    """Return the value to add to a :func:`cell_id` to shift it by the given number of rows and columns."""
    return (row_offset << 32) + col_offset


def decode_cell_id(encoded_id: Column, prefix: str = "cell_") -> list[Column]:
    """Decode a :func:`cell_id` into the columns ``<prefix>row`` and ``<prefix>col``."""
    return [
        shiftright(encoded_id, 32).cast("int").alias(f"{prefix}row"),
        (encoded_id.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias(f"{prefix}col"),
    ]


def cell_centre(encoded_id: Column, cells_per_degree: int) -> Point:
    """Return the centre of the cell with the given :func:`cell_id`."""
    row, col = decode_cell_id(encoded_id)
    return (row + 0.5) / cells_per_degree, (col + 0.5) / cells_per_degree


def cell_to_tile_id(encoded_id: Column, cells_per_side: int, offset: int = 0) -> Column:
    """Return the id of the square tile containing a cell, with the grid shifted by ``offset`` cells on both axes."""
    return cell_id(
        *(
            floor_div(index + offset, cells_per_side)
            for index in decode_cell_id(encoded_id)
        )
    )


def ecef_coordinates(coords: Point) -> dict[str, Column]:
    """Convert a point to earth-centred (ECEF) x, y and z coordinates in km.

    A grid in this space has no discontinuity at the antimeridian and no distortion at the poles, and
    Euclidean distances in it have the same ordering as great-circle distances.
    """
    latitude = radians(coords[0])
    longitude = radians(coords[1])
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def spherical_centroid(coords: Point) -> Point:
    """Aggregate a group's points into their centroid, handling groups that span the antimeridian."""
    x, y, z = map(avg, ecef_coordinates(coords).values())
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
