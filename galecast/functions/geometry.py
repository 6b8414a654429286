"""Distances and directions on the sphere and in the lon/lat plane."""

import math

from galecast.domain import EARTH_RADIUS_KM
from galecast.functions.columns import double_literal, named_struct


def is_valid_position(lon: str = "lon", lat: str = "lat") -> str:
    """Check that the coordinates are in range, which also excludes null and NaN."""
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90)"


def wrap_longitude(lon: str) -> str:
    """Wrap a longitude or longitude difference into [-180, 180). Values already in range are preserved exactly."""
    return f"(CASE WHEN {lon} >= 180 THEN {lon} - 360 WHEN {lon} < -180 THEN {lon} + 360 ELSE {lon} END)"


def distance_km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the great-circle distance using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return squared_chord_to_km(f"4 * ({haversine})")


def unit_vector(prefix: str = "", lon: str = "lon", lat: str = "lat") -> dict[str, str]:
    """Return expressions for `<prefix>x`, `<prefix>y` and `<prefix>z`, the position on the unit sphere."""
    return {
        f"{prefix}x": f"cos(radians({lat})) * cos(radians({lon}))",
        f"{prefix}y": f"cos(radians({lat})) * sin(radians({lon}))",
        f"{prefix}z": f"sin(radians({lat}))",
    }


def vector_to_lon_lat(x: str, y: str, z: str) -> dict[str, str]:
    """Return expressions for the `lon` and `lat` of a vector, which need not be normalised."""
    return {
        "lon": f"degrees(atan2({y}, {x}))",
        "lat": f"degrees(atan2({z}, hypot({x}, {y})))",
    }


def squared_chord(left_prefix: str, right_prefix: str) -> str:
    """Compute the squared distance between two unit vectors, given by column prefix, without per-pair trigonometry."""
    deltas = [f"({left_prefix}{axis} - {right_prefix}{axis})" for axis in "xyz"]
    return "(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"


def squared_chord_to_km(chord_squared: str) -> str:
    """Convert a squared chord length, which must not be null, to a great-circle distance."""
    return f"({double_literal(2 * EARTH_RADIUS_KM)} * asin(least(1D, sqrt({chord_squared}) / 2)))"


def within_km(left_prefix: str, right_prefix: str, km: float) -> str:
    """Check that the great-circle distance between two unit vectors is at most `km`."""
    return f"{squared_chord(left_prefix, right_prefix)} <= {double_literal((2 * math.sin(km / EARTH_RADIUS_KM / 2)) ** 2)}"


def box_ring(west: str, south: str, east: str, north: str) -> str:
    """Build the closed ring of a bounding box, anticlockwise from its south-west corner."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return f"array({', '.join(named_struct(lon=lon, lat=lat) for lon, lat in corners)})"


def unwrap_ring(ring: str) -> str:
    """Unwrap a small closed ring's longitudes across the antimeridian. A ring around a pole is closed along the pole."""
    unwrapped_vertex = named_struct(
        lon="vertex.lon - 360 * rint((vertex.lon - element_at(line, -1).lon) / 360)",
        lat="vertex.lat",
    )
    pole_lat = "90 * sign(line[0].lat)"
    polar_cap = f"array({named_struct(lon='element_at(line, -1).lon', lat=pole_lat)}, {named_struct(lon='line[0].lon', lat=pole_lat)}, line[0])"
    initial_value = (
        f"cast(slice({ring}, 1, 1) AS array<struct<lon: double, lat: double>>)"
    )
    return (
        f"aggregate(slice({ring}, 2, size({ring})), {initial_value}, (line, vertex) -> array_append(line, {unwrapped_vertex}),"
        f" line -> if(element_at(line, -1) = line[0], line, concat(line, {polar_cap})))"
    )


def squared_segment_distance(x: str, y: str, dx: str, dy: str) -> str:
    """Compute the squared planar distance from (x, y) to the segment (0, 0)-(dx, dy), which may have zero length."""
    projection = (
        f"coalesce(try_divide({x} * {dx} + {y} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D)"
    )
    clamped_projection = f"greatest(0D, least(1D, {projection}))"
    return f"(pow({x} - {clamped_projection} * {dx}, 2) + pow({y} - {clamped_projection} * {dy}, 2))"
