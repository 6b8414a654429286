"""Brute-force reference implementations used to verify the tiled geometry operations."""

from collections import defaultdict

import numpy as np


def group_rows(rows, *key_columns: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def to_unit_vectors(lon, lat) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def great_circle_km(vectors_a: np.ndarray, vectors_b: np.ndarray) -> np.ndarray:
    return (
        2
        * 6371
        * np.arcsin(np.minimum(1, np.linalg.norm(vectors_a - vectors_b, axis=-1) / 2))
    )


def to_planar_line(rows) -> np.ndarray:
    """Convert positions to complex numbers, unwrapping longitudes along the shorter arc (westward on a tie)."""
    lon = np.array([row["lon"] for row in rows])
    lon_deltas = (np.diff(lon, prepend=lon[0]) + 180) % 360 - 180
    return lon[0] + lon_deltas.cumsum() + 1j * np.array([row["lat"] for row in rows])


def distance_to_segment(points, start: complex, end: complex) -> np.ndarray:
    fraction = (
        np.clip(((points - start) / (end - start)).real, 0, 1) if end != start else 0
    )
    return np.abs(points - start - fraction * (end - start))


def ring_array(ring) -> np.ndarray:
    return np.array([complex(vertex["lon"], vertex["lat"]) for vertex in ring])


def signed_area(ring) -> float:
    vertices = ring_array(ring)
    return (vertices[:-1].conj() * vertices[1:]).imag.sum() / 2


def count_containing_polygons(polygons, points: np.ndarray, shifts=(0,)) -> np.ndarray:
    """Count the polygons containing each point, using eastward ray casting and the even-odd rule."""
    counts = np.zeros(len(points), dtype=int)
    for shift in shifts:
        for rings in polygons:
            is_inside = np.zeros(len(points), dtype=bool)
            for vertices in map(ring_array, rings):
                for south, north in (
                    sorted(edge, key=np.imag) for edge in zip(vertices, vertices[1:])
                ):
                    if south.imag < north.imag:
                        crossing_lon = (
                            south.real
                            + (points.imag - south.imag)
                            * (north - south).real
                            / (north - south).imag
                        )
                        is_inside ^= (
                            (south.imag <= points.imag)
                            & (points.imag < north.imag)
                            & (crossing_lon > points.real + shift)
                        )
            counts += is_inside
    return counts


def components(nodes, get_neighbours) -> list[set]:
    unvisited, connected_components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in get_neighbours(node)
            } & unvisited
            unvisited -= frontier
        connected_components.append(component)
    return connected_components
