"""Area-weighted resampling of a raster onto another square grid or onto hexagons, without loss or double counting.

Areas are measured in the lon/lat plane. Everything uses column expressions and is pre-aggregated before the shuffle.
"""

import math

from pyspark.sql import DataFrame

from galecast.domain import HEX_RESOLUTION
from galecast.functions import icosahedron
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    pushdown_barrier,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import unwrap_ring
from galecast.operators.hex_geometry import (
    get_neighbour_cells,
    with_boundary,
    with_hex_cell,
)
from galecast.operators.joins import repartition_by_key
from galecast.operators.rasters import PIXEL_KEY, Raster, SquareGrid
from galecast.sources.scratch import materialize

# An overlap below this fraction is rounding error from a boundary that only touches the pixel.
_MIN_OVERLAP_FRACTION = 1e-12
_MAX_BLOCK_WIDTH = 64
_CLIPPING_GROWTH_FACTOR = 30


def _floor_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) DIV {divisor}"


def regrid(pixels: DataFrame, raster: Raster, per_degree: int) -> DataFrame:
    """Resample distinct pixels to any finer or coarser grid, with the `n_pixels` of source data in each new pixel.

    Additive rasters preserve their total, and others their mean weighted by `n_pixels`. A pixel that overlaps only null
    pixels has a null `value`. Both grids' lines are integer multiples of a common unit, so the overlaps are exact.
    """
    if per_degree < 1:
        raise ValueError("A grid has at least one pixel per degree")
    source_width = per_degree
    target_width = raster.per_degree
    fragments = pixels.selectExpr(*PIXEL_KEY, "value", "1L AS area")
    for axis in PIXEL_KEY:
        start = f"bigint({axis}) * {source_width}"
        stop = f"(bigint({axis}) + 1) * {source_width}"
        target_indices = f"explode(sequence({_floor_div(start, target_width)}, {_floor_div(f'{stop} - 1', target_width)}))"
        overlap = f"least({stop}, (target + 1) * {target_width}) - greatest({start}, target * {target_width})"
        fragments = fragments.withColumns(derived_columns(target=target_indices))
        fragments = fragments.withColumns(
            derived_columns(area=f"area * ({overlap})", **{axis: "int(target)"})
        )
    covered_area = "sum(if(value IS NULL, 0, area))"
    source_area = double_literal(source_width**2)
    value_expr = f"try_divide(sum(area * value), {source_area if raster.merge == 'sum' else covered_area})"
    return fragments.groupBy(*PIXEL_KEY).agg(
        *aliased_columns(n_pixels=f"{covered_area} / {source_area}", value=value_expr)
    )


def _find_candidate_hexagons(
    pixels: DataFrame, grid: SquareGrid, resolution: int
) -> DataFrame:
    """Return every hexagon that may overlap a pixel, with its `boundary`.

    Pixels are sampled at points less than one hexagon edge apart, so every overlapping hexagon either contains a
    sample point or is a neighbour of one that does.
    """
    samples_per_axis = math.ceil(
        1 / grid.per_degree / math.degrees(icosahedron.min_edge_length(resolution))
    )
    samples = (
        repartition_by_key(
            pixels.select(*PIXEL_KEY), *PIXEL_KEY, growth=samples_per_axis**2
        )
        if samples_per_axis > 1
        else pixels.select(*PIXEL_KEY)
    )
    for axis in PIXEL_KEY:
        subpixel_indices = f"explode(sequence(bigint({axis}) * {samples_per_axis}, (bigint({axis}) + 1) * {samples_per_axis} - 1))"
        samples = samples.withColumns(derived_columns(**{axis: subpixel_indices}))
    points = samples.select(
        *aliased_columns(**SquareGrid(grid.per_degree * samples_per_axis).centre())
    )
    sampled_cells = materialize(
        with_hex_cell(points, "cell_id", resolution).select("cell_id").distinct()
    )
    neighbours = get_neighbour_cells(
        repartition_by_key(sampled_cells, "cell_id", growth=_CLIPPING_GROWTH_FACTOR),
        resolution,
    ).select("neighbour")
    candidates = repartition_by_key(
        sampled_cells.union(neighbours), "cell_id", growth=_CLIPPING_GROWTH_FACTOR
    ).distinct()
    return materialize(
        with_boundary(candidates).withColumns(
            derived_columns(boundary=unwrap_ring("boundary"))
        )
    )


def _project_boundaries(hexagons: DataFrame, grid: SquareGrid) -> DataFrame:
    """Return each hexagon's `sides` and bounding box in pixel units, once per 360-degree shift that overlaps the grid."""
    vertex_expr = named_struct(
        x=f"(at.lon + 180 + turn) * {grid.per_degree}",
        y=f"(at.lat + 90) * {grid.per_degree}",
    )
    edge_expr = named_struct(
        x1="a.x", y1="a.y", x2="b.x", slope="try_divide(b.y - a.y, b.x - a.x)"
    )
    edges_expr = f"filter(zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> {edge_expr}), side -> side.slope IS NOT NULL)"
    return (
        hexagons.withColumns(derived_columns(turn="explode(array(-360, 0, 360))"))
        .select(
            "cell_id",
            pushdown_barrier(ring=f"transform(boundary, at -> {vertex_expr})"),
        )
        .selectExpr(
            "cell_id",
            f"{edges_expr} AS sides",
            "greatest(floor(array_min(ring.y)), 0) AS first_px_row",
            f"least(floor(array_max(ring.y)), {grid.rows - 1}) AS last_px_row",
            "greatest(floor(array_min(ring.x)), 0) AS first_px_col",
            f"least(floor(array_max(ring.x)), {grid.columns - 1}) AS last_px_col",
        )
        .filter("first_px_col <= last_px_col")
    )


def _overlap_fraction_expr() -> str:
    """Build SQL for the pixel area inside an anticlockwise ring: the area under westward edges minus eastward ones."""

    def clamp_to_pixel(offset: str) -> str:
        return f"least(greatest({offset}, 0D), 1D)"

    x_start, x_stop = (
        clamp_to_pixel(f"side.{endpoint} - px_col") for endpoint in ("x1", "x2")
    )
    y_start, y_stop = (
        f"side.y1 - px_row + side.slope * (px_col - side.x1 + {x})"
        for x in (x_start, x_stop)
    )
    edges_in_column = "filter(sides, side -> least(side.x1, side.x2) < px_col + 1 AND greatest(side.x1, side.x2) > px_col)"
    strips = f"transform({edges_in_column}, side -> {named_struct(width=f'{x_start} - {x_stop}', a=y_start, b=y_stop)})"
    a = clamp_to_pixel("strip.a")
    b = clamp_to_pixel("strip.b")
    height_integral = f"({b} - {a}) * ({b} + {a}) / 2 + (greatest(strip.b, 1D) - greatest(strip.a, 1D))"
    mean_height = (
        f"if(strip.a = strip.b, {a}, ({height_integral}) / (strip.b - strip.a))"
    )
    return (
        f"aggregate({strips}, 0D, (area, strip) -> area + strip.width * {mean_height})"
    )


def apportion_to_hexagons(
    pixels: DataFrame, grid: SquareGrid, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Return each hexagon's `boundary`, `n_pixels` and total `exposure`, splitting boundary pixels by area.

    Pixels must be distinct and may be larger than a hexagon. Null and out-of-bounds pixels are dropped.
    Pixels and boundaries are equi-joined on blocks about one hexagon wide, so each join key has few rows per side.
    """
    in_bounds = f"px_row BETWEEN 0 AND {grid.rows - 1} AND px_col BETWEEN 0 AND {grid.columns - 1}"
    pixels = materialize(
        pixels.filter(f"value IS NOT NULL AND {in_bounds}").select(*PIXEL_KEY, "value")
    )
    hexagons = _find_candidate_hexagons(pixels, grid, resolution)
    boundaries = _project_boundaries(hexagons, grid)
    block_keys = [f"{axis}_block" for axis in PIXEL_KEY]
    block_width = min(
        math.ceil(
            math.degrees(icosahedron.max_centre_spacing(resolution)) * grid.per_degree
        ),
        _MAX_BLOCK_WIDTH,
    )
    for axis, block_key in zip(PIXEL_KEY, block_keys):
        block_indices = f"explode(sequence(first_{axis} DIV {block_width}, last_{axis} DIV {block_width}))"
        boundaries = boundaries.withColumns(
            derived_columns(**{block_key: block_indices})
        )
        pixels = pixels.withColumns(
            derived_columns(**{block_key: f"{axis} DIV {block_width}"})
        )
    totals = (
        repartition_by_key(pixels, *block_keys, growth=_CLIPPING_GROWTH_FACTOR)
        .join(boundaries.hint("merge"), block_keys)
        .filter(
            " AND ".join(
                f"{axis} BETWEEN first_{axis} AND last_{axis}" for axis in PIXEL_KEY
            )
        )
        .select("cell_id", "value", pushdown_barrier(share=_overlap_fraction_expr()))
        .filter(f"share > {double_literal(_MIN_OVERLAP_FRACTION)}")
        .groupBy("cell_id")
        .agg(*aliased_columns(n_pixels="sum(share)", exposure="sum(share * value)"))
    )
    return hexagons.join(totals, "cell_id")
