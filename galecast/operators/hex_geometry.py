"""Convert between coordinates and cells of a global icosahedral hexagon grid, using shuffle-free column expressions.

Cell ids use the layout in `galecast.functions.hexid`. The grid's orientation and numbering are specific to this library,
so ids from other tools must be supplied with their centres. At resolution 6 a cell covers about 36 square km.
"""

import cmath
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from galecast.domain import HEX_RESOLUTION
from galecast.functions import hexid, icosahedron
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    pushdown_barrier,
    is_finite,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import vector_to_lon_lat, unit_vector
from galecast.functions.icosahedron import (
    CHART_SECTOR_ANGLE,
    AXIAL_SCALE,
    RADIAL_SCALE,
    TANGENTIAL_SCALE,
    SIXTH_ROOT_OF_UNITY,
    SPHERE_SECTOR_ANGLE,
)

_MAX_PARTITIONS = 2**31 - 1
_CHART_COLUMNS = ("_corner", "_sector", "_re", "_im")


def _array_lookup_expr(values: Iterable[float], index: str) -> str:
    literals = (
        str(value) if isinstance(value, int) else double_literal(value)
        for value in values
    )
    return f"get(array({', '.join(literals)}), {index})"


def _frame_axis_expr(axis: int, component: int) -> str:
    return _array_lookup_expr(icosahedron.frames()[:, axis, component], "_corner")


def _chart_position_exprs() -> dict[str, str]:
    """Build SQL that maps a unit vector to its nearest `_corner`, its `_sector` and its position `_re + i _im` there."""
    corner_dot_products = ", ".join(
        " + ".join(
            f"_{name} * {double_literal(component)}"
            for name, component in zip("xyz", normal)
        )
        for normal in icosahedron.frames()[:, 2]
    )
    local_x, local_y = (
        " + ".join(
            f"_{name} * {_frame_axis_expr(axis, n)}" for n, name in enumerate("xyz")
        )
        for axis in (0, 1)
    )
    azimuth_offset = f"(_azimuth - _turns * {double_literal(SPHERE_SECTOR_ANGLE)})"
    return {
        "_heights": f"array({corner_dot_products})",
        "_height": "array_max(_heights)",
        "_corner": "int(array_position(_heights, _height)) - 1",
        "_ahead": local_x,
        "_left": local_y,
        "_azimuth": "atan2(_left, _ahead)",
        "_turns": f"int(rint(_azimuth / {double_literal(SPHERE_SECTOR_ANGLE)}))",
        "_sector": "pmod(_turns, 5)",
        "_out": f"hypot(_ahead, _left) * cos({azimuth_offset}) / {double_literal(RADIAL_SCALE)}",
        "_side": f"hypot(_ahead, _left) * sin({azimuth_offset}) / {double_literal(TANGENTIAL_SCALE)}",
        "_re": f"_out / (_height + _out * {double_literal(AXIAL_SCALE)})",
        "_im": f"_side / (_height + _out * {double_literal(AXIAL_SCALE)})",
    }


def _nearest_lattice_point_exprs(level: int) -> dict[str, str]:
    """Build SQL that rounds a chart position to the nearest cell centre's integer coordinates `_i<level>`, `_j<level>`."""
    scale = icosahedron.lattice_scale(level)
    return {
        "_j": f"(_re * {double_literal(scale.imag)} + _im * {double_literal(scale.real)}) / {double_literal(SIXTH_ROOT_OF_UNITY.imag)}",
        "_i": f"_re * {double_literal(scale.real)} - _im * {double_literal(scale.imag)} - _j / 2",
        "_di": "_i - rint(_i)",
        "_dj": "_j - rint(_j)",
        f"_i{level}": "int(rint(_i) + if(abs(_di) >= abs(_dj), rint(_di + _dj / 2), 0D))",
        f"_j{level}": "int(rint(_j) + if(abs(_di) >= abs(_dj), 0D, rint(_dj + _di / 2)))",
    }


def _parent_step_exprs(level: int) -> dict[str, str]:
    """Build SQL for a lattice point's parent and its direction `_d<level>` (null, or 0 to 5) from that parent.

    Multiplying a point by the conjugate of the refinement gives 7 times its parent plus a remainder that encodes
    the direction.
    """
    a, b = icosahedron.refinement(level + 1)
    unit_offsets = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]
    direction_by_remainder = {
        (a * i - b * j) % 7: str(direction)
        for direction, (i, j) in enumerate(unit_offsets)
    }
    p = f"({a} * _i{level} - {b} * _j{level})"
    q = f"({b} * _i{level} + {a + b} * _j{level})"
    return {
        f"_d{level}": f"array({', '.join(direction_by_remainder.get(remainder, 'NULL') for remainder in range(7))})[pmod({p}, 7)]",
        f"_i{level - 1}": f"int(rint({p} / 7))",
        f"_j{level - 1}": f"int(rint({q} / 7))",
    }


def _with_isolated_codegen(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add a long chain of expressions in a separate whole-stage codegen method.

    If fused with adjacent operators, the method would be too large to JIT-compile and would run ten times slower.
    Coalescing to more partitions than exist creates a codegen boundary without moving any rows.
    """
    return df.coalesce(_MAX_PARTITIONS).selectExpr("*", *_alias_exprs(exprs))


def _alias_exprs(exprs: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def _position_to_chart_exprs() -> dict[str, str]:
    is_valid_position = f"{is_finite('lon')} AND lat BETWEEN -90 AND 90"
    return (
        {"_lat": f"if({is_valid_position}, lat, NULL)"}
        | unit_vector("_", lat="_lat")
        | _chart_position_exprs()
    )


def _chart_to_cell_exprs(resolution: int) -> tuple[dict[str, str], str]:
    """Return the intermediate expressions and the final expression that convert a chart position to a cell id."""
    levels = range(1, resolution + 1)
    exprs = _nearest_lattice_point_exprs(resolution)
    for level in reversed(levels):
        exprs |= _parent_step_exprs(level)

    # A corner has five directions. They are numbered 1 to 5 so that no path starts with digit 1.
    heading = "pmod(_sector + pmod(_lead + 3, 6) - 4, 5) + 1"
    base_cell_lookup = [
        6 * base_cell + rotation
        for base_cell, rotation in icosahedron.nearby_base_cells()
    ]
    exprs |= {
        "_nearby": _array_lookup_expr(
            base_cell_lookup, "((_corner * 5 + _sector) * 3 + _i0) * 3 + _j0 + 1"
        ),
        "_lead": f"coalesce({', '.join([*(f'_d{level}' for level in levels), '0'])})",
        "_turn": f"if(_i0 = 0 AND _j0 = 0, {heading} - _lead, _nearby % 6)",
    }
    digits = [
        f"shiftleft(coalesce(pmod(_d{level} + _turn, 6) + 1L, 0L), {3 * (resolution - level)})"
        for level in levels
    ]
    return exprs, hexid.build_cell_id(
        "_nearby DIV 6", " | ".join(["0L", *digits]), resolution
    )


def with_hex_cell(
    points: DataFrame, output_col: str = "cell_id", resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Add the id of the hexagon containing each `lon`, `lat`, or null for invalid coordinates."""
    intermediate_exprs, cell_id_expr = _chart_to_cell_exprs(resolution)
    projected = _with_isolated_codegen(points, _position_to_chart_exprs()).select(
        *points.columns, *_CHART_COLUMNS
    )
    return _with_isolated_codegen(projected, intermediate_exprs).select(
        *points.columns, pushdown_barrier(**{output_col: cell_id_expr})
    )


def hex_cell_query(
    query: str,
    columns: Sequence[str],
    output_col: str,
    resolution: int = HEX_RESOLUTION,
) -> str:
    """Wrap a query with the given `columns` in the SQL equivalent of `with_hex_cell`, for use in catalog views."""
    intermediate_exprs, cell_id_expr = _chart_to_cell_exprs(resolution)
    for passthrough_cols, exprs in (
        (columns, _position_to_chart_exprs()),
        ([*columns, *_CHART_COLUMNS], intermediate_exprs),
    ):
        query = f"SELECT {', '.join([*passthrough_cols, *_alias_exprs(exprs)])} FROM ({query})"
        query = f"SELECT /*+ COALESCE({_MAX_PARTITIONS}) */ * FROM ({query})"
    return f"SELECT {', '.join(columns)}, {cell_id_expr} AS {output_col} FROM ({query})"


def _with_chart_position(
    cells: DataFrame, cell_col: str, finest: int = hexid.MAX_RESOLUTION
) -> DataFrame:
    """Add each cell's `_corner`, `_sector`, position `_re + i _im` in that sector, and `_heading` from a pentagon."""
    base_positions = icosahedron.homes()
    base_cell = hexid.base_cell(cell_col)
    terms = [([position.place for position in base_positions], base_cell)]
    for level in range(1, finest + 1):
        child_offsets = [
            SIXTH_ROOT_OF_UNITY**direction / icosahedron.lattice_scale(level)
            for direction in range(6)
        ]
        terms.append(([0j, *child_offsets, 0j], hexid.digit(cell_col, level)))
    leading_digit = hexid.leading_digit(hexid.path(cell_col))
    return cells.withColumns(
        derived_columns(
            _corner=_array_lookup_expr(
                (position.corner for position in base_positions), base_cell
            ),
            _heading=f"if({base_cell} IN {hexid.PENTAGONS}, greatest({leading_digit} - 1, 0), 0)",
            _sector=f"{_array_lookup_expr((position.sector for position in base_positions), base_cell)} + _heading",
            _re=" + ".join(
                _array_lookup_expr((offset.real for offset in offsets), index)
                for offsets, index in terms
            ),
            _im=" + ".join(
                _array_lookup_expr((offset.imag for offset in offsets), index)
                for offsets, index in terms
            ),
        )
    )


def _chart_to_lon_lat_steps(prefix: str) -> list[dict[str, str]]:
    """Build SQL steps that convert chart `re`, `im` to `lon`, `lat`. Each reads the previous outputs under `prefix`."""
    heading_offset = f"atan2({prefix}im, {prefix}re) - _heading * {double_literal(CHART_SECTOR_ANGLE)}"
    sector_offset = f"rint({prefix}angle / {double_literal(CHART_SECTOR_ANGLE)})"
    angle_in_sector = (
        f"({prefix}angle - {sector_offset} * {double_literal(CHART_SECTOR_ANGLE)})"
    )
    radial = f"{prefix}out * {double_literal(RADIAL_SCALE)}"
    tangential = f"{prefix}side * {double_literal(TANGENTIAL_SCALE)}"
    return [
        {
            "reach": f"hypot({prefix}re, {prefix}im)",
            "angle": f"pmod({heading_offset} + pi(), 2 * pi()) - pi()",
        },
        {
            "out": f"{prefix}reach * cos({angle_in_sector})",
            "side": f"{prefix}reach * sin({angle_in_sector})",
            "azimuth": f"(_sector + {sector_offset}) * {double_literal(SPHERE_SECTOR_ANGLE)}",
        },
        {
            "a0": f"{radial} * cos({prefix}azimuth) - {tangential} * sin({prefix}azimuth)",
            "a1": f"{radial} * sin({prefix}azimuth) + {tangential} * cos({prefix}azimuth)",
            "a2": f"1 - {prefix}out * {double_literal(AXIAL_SCALE)}",
        },
        {
            name: " + ".join(
                f"{prefix}a{axis} * {_frame_axis_expr(axis, n)}" for axis in range(3)
            )
            for n, name in enumerate("xyz")
        },
        vector_to_lon_lat(f"{prefix}x", f"{prefix}y", f"{prefix}z"),
    ]


def with_centre(
    cells: DataFrame, cell_col: str = "cell_id", finest: int = hexid.MAX_RESOLUTION
) -> DataFrame:
    """Add the `lon` and `lat` of each valid cell's centre, at any resolution up to `finest`."""
    df = _with_chart_position(cells, cell_col, finest)
    for step in _chart_to_lon_lat_steps("_"):
        df = df.selectExpr("*", *(f"{expr} AS _{name}" for name, expr in step.items()))
    return df.select(*cells.columns, pushdown_barrier(lon="_lon", lat="_lat"))


def with_boundary(cells: DataFrame, cell_col: str = "cell_id") -> DataFrame:
    """Add each valid cell's `boundary`: a closed, anticlockwise ring through its six vertices (five for a pentagon)."""
    level = hexid.resolution(cell_col)
    radius = f"pow(7, -{level} / 2) / {double_literal(math.sqrt(3))}"
    angle = f"((n + 0.5D) * {double_literal(CHART_SECTOR_ANGLE)} - {level} % 2 * {double_literal(cmath.phase(icosahedron.lattice_scale(1)))})"
    vertex = named_struct(
        re=f"_re + _radius * cos({angle})", im=f"_im + _radius * sin({angle})"
    )
    vertices = f"transform(sequence(-2, if({hexid.is_pentagon(cell_col)}, 2, 3)), n -> {vertex})"
    for step in _chart_to_lon_lat_steps("at."):
        vertices = f"transform({vertices}, at -> {named_struct(**step)})"
    passthrough_cols = {
        name: name for name in ("_corner", "_heading", "_sector", "_re", "_im")
    }
    return (
        _with_chart_position(cells, cell_col)
        .select(*cells.columns, pushdown_barrier(**passthrough_cols, _radius=radius))
        .select(*cells.columns, pushdown_barrier(_corners=vertices))
        .selectExpr(
            *cells.columns, "concat(_corners, slice(_corners, 1, 1)) AS boundary"
        )
    )


def get_neighbour_cells(
    cells: DataFrame, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Pair each `cell_id` at `resolution` with every `neighbour`, found by reflecting its centre across each edge."""
    edges = "inline(arrays_zip(slice(boundary, 1, size(boundary) - 1), slice(boundary, 2, size(boundary)))) AS (a, b)"
    a, b, centre = (
        unit_vector(lon=f"{prefix}lon", lat=f"{prefix}lat")
        for prefix in ("a.", "b.", "")
    )
    reflected_centres = (
        with_boundary(with_centre(cells.select("cell_id")))
        .selectExpr("cell_id", "lon", "lat", edges)
        .select(
            "cell_id",
            pushdown_barrier(
                **{axis: f"{a[axis]} + {b[axis]} - {centre[axis]}" for axis in "xyz"}
            ),
        )
        .select("cell_id", *aliased_columns(**vector_to_lon_lat("x", "y", "z")))
    )
    return with_hex_cell(reflected_centres, "neighbour", resolution).select(
        "cell_id", "neighbour"
    )
