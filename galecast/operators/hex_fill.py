"""Convert polygons to compacted hexagon covers by refining cells along their boundaries. No cell table is needed.

A cell's bounding box contains the centres of all its descendants. If no polygon edge intersects the box, they are all on
the same side as the cell's own centre, so the cell needs no refinement at any resolution. Otherwise, the intersecting
edges are passed to its children. Row counts and work per level therefore scale with the boundary length.

Containment follows the ray-casting rule of `galecast.operators.polygons`, using only the edges in the box. Chains of other
edges can only start or stop crossing a point's latitude where they join one of those edges, at a vertex east of the box.
Flipping the parity for each such vertex makes the other edges' parity constant across the box, so children inherit it
as a single bit.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from galecast.domain import HEX_RESOLUTION
from galecast.functions import hexid, icosahedron
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    pushdown_barrier,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import wrap_longitude
from galecast.operators.hex_geometry import with_centre
from galecast.operators.hex_hierarchy import compact_disjoint_cells
from galecast.operators.joins import repartition_by_key
from galecast.operators.polygons import CROSSES, finite_vertices, following_vertices
from galecast.sources.scratch import materialize

# Each of the seven children copies its parent's edges, which are compressed on disk.
_GROWTH_FACTOR = 20
_EDGE_INTERSECTS_BBOX = (
    "e.y1 <= lat + _tall AND e.y2 >= lat - _tall"
    " AND least(e.x1, e.x2) <= _middle + _wide AND greatest(e.x1, e.x2) >= _middle - _wide"
    " AND abs((e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (_middle - e.x1))"
    " <= abs(e.x2 - e.x1) * _tall + (e.y2 - e.y1) * _wide"
)


def _crossing_parity_expr(meridian: str) -> str:
    """Build SQL that flips a polygon's parity per edge crossing east of `lon`, `lat` and per endpoint south-east of `meridian`, `lat`."""
    endpoint_parity = " != ".join(
        f"(e.x{endpoint} > {meridian} AND e.y{endpoint} <= lat)" for endpoint in (1, 2)
    )
    return f"aggregate(claim.edges, claim.is_odd, (odd, e) -> odd != (({CROSSES}) != ({endpoint_parity})))"


def _polygon_state_expr(is_odd: str, edges: str) -> str:
    return named_struct(
        is_odd=is_odd, edges=edges, west="claim.west", east="claim.east"
    )


def _build_root_cells(shapes: DataFrame, key: str) -> DataFrame:
    """Build each shape's root above the base cells. `claims` holds each polygon's state and edges, south endpoint first."""
    forward_edge, reversed_edge = (
        named_struct(x1=f"{a}.lon", y1=f"{a}.lat", x2=f"{b}.lon", y2=f"{b}.lat")
        for a, b in ("ab", "ba")
    )
    edges = f"zip_with(ring, {following_vertices('ring')}, (a, b) -> if(a.lat <= b.lat, {forward_edge}, {reversed_edge}))"
    polygon_state = named_struct(
        is_odd="false",
        edges=f"flatten(transform(rings, ring -> {edges}))",
        west="array_min(flatten(rings).lon)",
        east="array_max(flatten(rings).lon)",
    )
    cleaned_polygons = f"transform(polygons, rings -> transform(array_compact(rings), ring -> {finite_vertices('ring')}))"
    return shapes.select(
        *aliased_columns(
            shape=key,
            meridian="0D",
            claims=f"transform({cleaned_polygons}, rings -> {polygon_state})",
        )
    )


def _cell_bbox_exprs(level: int) -> dict[str, str]:
    """Build SQL for a cell's bounding box centre and half-extents. It spans all longitudes at a pole or the antimeridian."""
    radius = icosahedron.max_descendant_distance(level)
    half_width = (
        f"degrees(asin({double_literal(math.sin(radius))} / cos(radians(lat))))"
    )
    return {
        "_tall": double_literal(math.degrees(radius)),
        "_reach": f"if(abs(lat) + _tall < 90, nanvl({half_width}, 180D), 180D)",
        "_middle": "if(abs(lon) + _reach < 180, lon, 0D)",
        "_wide": "if(abs(lon) + _reach < 180, _reach, 181D)",
    }


def _descend(parents: DataFrame, level: int, is_last: bool) -> DataFrame:
    """Return child cells that are centred in a shape (`is_inside`), fully covered (`is_full`) or still need refinement."""
    if level:
        digits = f"if({hexid.is_pentagon('cell_id')}, array(0, 2, 3, 4, 5, 6), sequence(0, 6))"
        child = hexid.child("cell_id", level, "digit")
        parents = repartition_by_key(parents, "shape", "cell_id", growth=_GROWTH_FACTOR)
    else:
        digits = f"sequence(0, {hexid.BASE_CELLS - 1})"
        child = hexid.build_cell_id("digit", "0", 0)
        parents = repartition_by_key(parents, "shape", growth=_GROWTH_FACTOR)
    children = parents.withColumns(
        derived_columns(digit=f"explode({digits})")
    ).withColumns(derived_columns(cell_id=child))

    overlaps_lon_range = f"abs({wrap_longitude('lon - (claim.west + claim.east) / 2')}) <= (claim.east - claim.west) / 2 + _reach"
    local_edges = (
        "slice(claim.edges, 1, 0)"
        if is_last
        else f"filter(claim.edges, e -> {_EDGE_INTERSECTS_BBOX})"
    )
    centre_states = f"transform(filter(claims, claim -> {overlaps_lon_range}), claim -> {_polygon_state_expr(_crossing_parity_expr('meridian'), local_edges)})"
    unresolved_states = "filter(sides, claim -> NOT is_full AND size(claim.edges) > 0)"
    return (
        with_centre(children, finest=level)
        .withColumns(derived_columns(**_cell_bbox_exprs(level)))
        .select("shape", "cell_id", "lon", "lat", pushdown_barrier(sides=centre_states))
        .filter("exists(sides, claim -> claim.is_odd OR size(claim.edges) > 0)")
        .withColumns(
            derived_columns(
                is_full="exists(sides, claim -> claim.is_odd AND size(claim.edges) = 0)"
            )
        )
        .selectExpr(
            "shape",
            "cell_id",
            "is_full",
            "array_contains(sides.is_odd, true) AS is_inside",
            "lon AS meridian",
            f"transform({unresolved_states}, claim -> {_polygon_state_expr(_crossing_parity_expr('lon'), 'claim.edges')}) AS claims",
        )
    )


def refine_cells_by_level(
    shapes: DataFrame, key: str, resolution: int
) -> list[DataFrame]:
    """Return the retained cells per level up to `resolution`. Levels are materialized so retries skip earlier ones."""
    levels = []
    parents = _build_root_cells(shapes, key)
    for level in range(resolution + 1):
        levels.append(materialize(_descend(parents, level, level == resolution)))
        parents = levels[-1].filter("size(claims) > 0").drop("is_full", "is_inside")
    return levels


def fill_with_hexagons(
    shapes: DataFrame, key: str, resolutions: Sequence[int] = (HEX_RESOLUTION,)
) -> DataFrame:
    """Return the compacted set of hexagons whose centres lie inside each shape, per `fill_resolution`.

    `shapes` has one row per `key`, with `polygons` that may overlap. `n_cells` is the number of hexagons that each
    `cell_id` represents. All resolutions are computed in a single traversal of the hierarchy.
    """
    if (
        not resolutions
        or not 0 <= min(resolutions) <= max(resolutions) <= hexid.MAX_RESOLUTION
    ):
        raise ValueError(f"Resolutions lie between 0 and {hexid.MAX_RESOLUTION}")
    requested_resolutions = f"array({', '.join(map(str, sorted(set(resolutions))))})"
    fills = []
    for level, cells in enumerate(refine_cells_by_level(shapes, key, max(resolutions))):
        matching_resolutions = f"filter({requested_resolutions}, finest -> finest = {level} OR finest > {level} AND is_full)"
        fills.append(
            cells.filter("is_inside").selectExpr(
                f"explode({matching_resolutions}) AS fill_resolution",
                "shape",
                "cell_id",
            )
        )
    interior_cells = materialize(reduce(DataFrame.union, fills))
    compacted = compact_disjoint_cells(
        interior_cells, ["fill_resolution", "shape"], "fill_resolution"
    )
    return materialize(compacted.withColumnRenamed("shape", key))
