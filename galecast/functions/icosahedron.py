"""Layout of the 122 base cells on an icosahedron, used to build the lookup arrays for the hexagon expressions.

Each vertex has a *chart*: its five faces unfolded into the complex plane, with the vertex at 0. A face is a *sector*
of 60 degrees around the real axis, and its other two vertices lie at 3 +- i sqrt(3). The base cells are the points
i + j * SIXTH_ROOT_OF_UNITY of that plane for integer i and j: the vertices, the edge midpoints, the face centres, and
three more per face. Positions are mapped between face and sphere by gnomonic projection. See Sahr, White and
Kimerling (2003), "Geodesic Discrete Global Grid Systems".
"""

import cmath
import math
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

from galecast.functions.hexid import BASE_CELLS, PENTAGONS

SIXTH_ROOT_OF_UNITY = cmath.exp(1j * math.pi / 3)
CHART_SECTOR_ANGLE = math.pi / 3
SPHERE_SECTOR_ANGLE = 2 * math.pi / 5

# A sector's point x + iy lies at (RADIAL_SCALE * x, TANGENTIAL_SCALE * y, 1 - AXIAL_SCALE * x) in its vertex's frame.
_EDGE_ANGLE = math.atan(2)
RADIAL_SCALE = math.sin(_EDGE_ANGLE) * math.cos(SPHERE_SECTOR_ANGLE / 2) / 3
TANGENTIAL_SCALE = (
    math.sin(_EDGE_ANGLE) * math.sin(SPHERE_SECTOR_ANGLE / 2) / math.sqrt(3)
)
AXIAL_SCALE = (1 - math.cos(_EDGE_ANGLE)) / 3
# Distance from the centre of the sphere to a face (the inradius).
_FACE_HEIGHT = math.sqrt((1 + 2 * math.cos(_EDGE_ANGLE)) / 3)

# The standard orientation, symmetric about the equator, with a vertex at 11.25 E, 58.28 N.
_FIRST_VERTEX_LON = math.radians(11.25)

# Lattice coordinates of the candidate base cells for a point in a sector of its nearest vertex.
NEARBY_I, NEARBY_J = (0, 1, 2), (-1, 0, 1)


class Home(NamedTuple):
    """A base cell's reference sector, which defines the orientation of its digits, and its position in that sector."""

    corner: int
    sector: int
    place: complex


def refinement(level: int) -> tuple[int, int]:
    """Return a level's norm-7 refinement factor a + b * SIXTH_ROOT_OF_UNITY as (a, b). Its rotation alternates."""
    return (2, 1) if level % 2 else (3, -1)


def lattice_scale(level: int) -> complex:
    """Return the factor that converts chart coordinates to lattice coordinates at a level."""
    return math.prod(
        (a + b * SIXTH_ROOT_OF_UNITY for a, b in map(refinement, range(1, level + 1))),
        start=1 + 0j,
    )


def max_centre_spacing(level: int) -> float:
    """Return an upper bound, in radians, on the spacing of neighbouring centres. Scale is largest at a face's centre."""
    return TANGENTIAL_SCALE / _FACE_HEIGHT / abs(lattice_scale(level))


def min_edge_length(level: int) -> float:
    """Return a lower bound, in radians, on a cell's edge length. Scale is smallest at a face's vertices."""
    return TANGENTIAL_SCALE * _FACE_HEIGHT / abs(lattice_scale(level)) / math.sqrt(3)


def max_descendant_distance(level: int) -> float:
    """Return an upper bound, in radians, on a cell's centre distance to any descendant, summing one step per level."""
    return max_centre_spacing(level) / (math.sqrt(7) - 1)


@cache
def frames() -> np.ndarray:
    """Return each vertex's orthonormal basis: radial (along the middle of sector 0), tangential (to its left) and up."""
    golden_ratio = (1 + math.sqrt(5)) / 2
    vertices = np.array(
        [
            np.roll([a, 0, b], shift)
            for shift in range(3)
            for b in (golden_ratio, -golden_ratio)
            for a in (1, -1)
        ]
    )
    cos = math.cos(_FIRST_VERTEX_LON)
    sin = math.sin(_FIRST_VERTEX_LON)
    vertices = (
        vertices
        @ np.array([[cos, sin, 0], [-sin, cos, 0], [0, 0, 1]])
        / math.hypot(1, golden_ratio)
    )
    axes = []
    for up in vertices:
        neighbour = next(
            other
            for other in vertices
            if math.isclose(other @ up, math.cos(_EDGE_ANGLE))
        )
        radial = (up * (neighbour @ up) - neighbour) / math.sin(_EDGE_ANGLE)
        axes.append([radial, np.cross(up, radial), up])
    return np.array(axes)


def _position_key(vertex: int, sector: int, point: complex) -> tuple[int, ...]:
    """Return a chart point's rounded 3D position, which is the same in every chart that contains the point."""
    sector_offset = round(cmath.phase(point) / CHART_SECTOR_ANGLE)
    local_point = point / SIXTH_ROOT_OF_UNITY**sector_offset
    frame_xy = complex(
        RADIAL_SCALE * local_point.real, TANGENTIAL_SCALE * local_point.imag
    ) * cmath.exp(1j * SPHERE_SECTOR_ANGLE * (sector + sector_offset))
    position = (
        np.array([frame_xy.real, frame_xy.imag, 1 - AXIAL_SCALE * local_point.real])
        @ frames()[vertex]
    )
    return tuple(np.rint(position * 10_000).astype(int).tolist())


@cache
def homes() -> list[Home]:
    """Return the `Home` of every base cell, indexed by base cell number."""
    hexagons: dict[tuple, Home] = {}
    for home in map(
        Home._make,
        product(range(12), range(5), (1 + 0j, 2 + 0j, 1 + SIXTH_ROOT_OF_UNITY)),
    ):
        hexagons.setdefault(_position_key(*home), home)
    hexagon_homes = iter(hexagons.values())
    return [
        Home(PENTAGONS.index(base), 0, 0j) if base in PENTAGONS else next(hexagon_homes)
        for base in range(BASE_CELLS)
    ]


@cache
def nearby_base_cells() -> list[tuple[int, int]]:
    """Return a lookup table of (base cell, rotation), indexed by vertex, sector, i and j.

    The rotation is the number of 60-degree steps that map the sector's directions to the base cell's.
    """
    probe_offset = 0.25
    cells_by_probe = {
        _position_key(
            home.corner,
            home.sector,
            home.place + probe_offset * SIXTH_ROOT_OF_UNITY**rotation,
        ): (base, rotation)
        for base, home in enumerate(homes())
        for rotation in range(6)
    }
    lattice_points = product(range(12), range(5), NEARBY_I, NEARBY_J)
    return [
        cells_by_probe[
            _position_key(vertex, sector, i + j * SIXTH_ROOT_OF_UNITY + probe_offset)
        ]
        for vertex, sector, i, j in lattice_points
    ]
