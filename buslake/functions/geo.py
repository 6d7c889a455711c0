"""Geospatial distance functions and a grid index that provides equi-join keys for proximity joins."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# A cell ID packs three signed indexes of 21 bits each.
AXIS_STRIDES = (1 << 42, 1 << 21, 1)
MIN_CELL_SIZE_M = 8.0


class Point(NamedTuple):
    """The names of a latitude column and a longitude column, both in degrees."""

    latitude: str
    longitude: str


def has_valid_coordinates(point: Point) -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates no GPS fix."""
    latitude, longitude = map(F.col, point)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def _haversine(start: Point, end: Point) -> Column:
    sin_half_dlat = F.sin(F.radians(F.col(end.latitude) - F.col(start.latitude)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(end.longitude) - F.col(start.longitude)) / 2)
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    return F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)


def distance_m(start: Point, end: Point) -> Column:
    """Return the haversine distance in metres."""
    # Floating-point error can push antipodal points just outside the domain of asin.
    return (
        2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(_haversine(start, end))), F.pi() / 2)
    )


def chord_distance_m(start: Point, end: Point) -> Column:
    """Return the chord distance in metres; cheaper than `distance_m` and within 1 mm up to 10 km."""
    return 2 * EARTH_RADIUS_M * F.sqrt(_haversine(start, end))


def is_within_radius(start: Point, end: Point, radius_m: float) -> Column:
    """Check whether two points are at most `radius_m` apart; much cheaper than `distance_m`."""
    angle = radius_m / EARTH_RADIUS_M
    in_latitude_band = (
        F.abs(F.col(end.latitude) - F.col(start.latitude))
        <= math.degrees(angle) * 1.001
    )
    return in_latitude_band & (_haversine(start, end) <= math.sin(angle / 2) ** 2)


def between(start: Point, end: Point, fraction: Column) -> list[Column]:
    """Linearly interpolate latitude and longitude at `fraction` of the way from `start` to `end`."""
    return [F.col(a) + (F.col(b) - F.col(a)) * fraction for a, b in zip(start, end)]


def segment_distance_m(point: Point, start: Point, end: Point) -> Column:
    """Return the point-to-segment distance in metres, measured in the tangent plane at `point`."""
    metres_per_degree = math.radians(EARTH_RADIUS_M)
    scales = metres_per_degree, metres_per_degree * F.cos(F.radians(point.latitude))
    y, x = ((F.col(p) - F.col(a)) * scale for p, a, scale in zip(point, start, scales))
    dy, dx = ((F.col(b) - F.col(a)) * scale for a, b, scale in zip(start, end, scales))
    projection = F.try_divide(x * dx + y * dy, dx * dx + dy * dy)
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - fraction * dx, y - fraction * dy)


def grid_cell_id(point: Point, cell_size_m: float, shift: float = 0.0) -> Column:
    """Return the ID of the grid cell containing the point, offset by `shift` cells on every axis.

    Cells are cubes in Earth-centred Cartesian coordinates, so they are the same size everywhere
    and the poles and the antimeridian need no special handling.
    """
    if cell_size_m < MIN_CELL_SIZE_M:
        raise ValueError(f"cells must be at least {MIN_CELL_SIZE_M} m wide")
    latitude, longitude = map(F.radians, point)
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    cell_id = sum(
        F.floor(component * (EARTH_RADIUS_M / cell_size_m) + shift) * stride
        for component, stride in zip(unit_vector, AXIS_STRIDES)
    )
    # Make the join key non-nullable so that joins do not recompute it for their null check.
    return F.coalesce(cell_id, F.lit(0))
