"""Scanline rasterization of polygons into run-length encoded masks, without a pixel table.

Each edge yields a crossing for every row of pixel centres it intersects, and a polygon's crossings pair up into spans.
Boundaries follow the rule in `galecast.operators.polygons`. Only the crossings are shuffled, once, so the cost scales
with boundary length rather than pixel count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from galecast.functions.columns import derived_columns, aliased_columns
from galecast.operators.joins import broadcast_if_small, repartition_by_key
from galecast.operators.polygons import BORDER_GROWTH, shape_edges
from galecast.operators.rasters import SquareGrid

_BLOCK_BITS = 8


def _scanline_crossings(shapes: DataFrame, key: str, grid: SquareGrid) -> DataFrame:
    """For each edge and scanline it crosses, return the first `px_col` whose centre is at or east of the crossing."""

    def pixel_index_expr(degrees: str, n_pixels: int) -> str:
        return (
            f"int(least(greatest(({degrees}) * {grid.per_degree}, 0), {n_pixels - 1}))"
        )

    centre = grid.centre()
    row_bounds = (
        pixel_index_expr(f"{endpoint}.lat + 90", grid.rows)
        for endpoint in ("south", "north")
    )
    crossing_lon = "south.lon + (lat - south.lat) * (north.lon - south.lon) / (north.lat - south.lat)"
    return (
        shape_edges(shapes, key)
        .withColumns(
            derived_columns(px_row=f"explode(sequence({', '.join(row_bounds)}))")
        )
        .withColumns(derived_columns(lat=centre["lat"]))
        .filter("south.lat <= lat AND lat < north.lat")
        .withColumns(
            derived_columns(
                crossing=crossing_lon,
                px_col=pixel_index_expr("crossing + 180", grid.columns),
            )
        )
        .selectExpr(
            "px_row",
            "shape",
            "part",
            f"px_col + int({centre['lon']} < crossing) AS px_col",
        )
    )


def rasterize(shapes: DataFrame, key: str, grid: SquareGrid) -> DataFrame:
    """Return maximal spans (`px_row`, `first_col`, `last_col`) labelled with the smallest `key` covering their centres.

    Crossings split each row into segments. A polygon covers those between its pairs of crossings, each segment takes
    the smallest key, and adjacent segments with the same key merge. Uncovered pixels are omitted and spans never wrap.
    """
    polygon_window = "OVER (PARTITION BY px_row, shape, part ORDER BY px_col)"
    row_window = "OVER (PARTITION BY px_row ORDER BY first_col)"
    crossings = (
        repartition_by_key(
            _scanline_crossings(shapes, key, grid),
            "px_row",
            growth=BORDER_GROWTH * grid.per_degree,
        )
        .withColumns(
            derived_columns(
                mark="dense_rank() OVER (PARTITION BY px_row ORDER BY px_col)"
            )
        )
        .withColumns(
            derived_columns(
                until=f"if(row_number() {polygon_window} % 2 = 1, lead(mark) {polygon_window}, mark)"
            )
        )
    )
    segments = (
        crossings.withColumns(
            derived_columns(
                stretch="explode(sequence(mark, greatest(until - 1, mark)))"
            )
        )
        .groupBy("px_row", "stretch")
        .agg(
            *aliased_columns(
                first_col="max(px_col)", shape="min(if(stretch < until, shape, NULL))"
            )
        )
    )
    return (
        segments.withColumns(derived_columns(before=f"lag(shape) {row_window}"))
        .filter("shape IS DISTINCT FROM before")
        .selectExpr(
            "px_row",
            "first_col",
            f"lead(first_col) {row_window} - 1 AS last_col",
            f"shape AS {key}",
        )
        .filter(f"{key} IS NOT NULL")
    )


def label_pixels(pixels: DataFrame, mask: DataFrame, key: str) -> DataFrame:
    """Add the `key` of the span containing each pixel, or null. Pixels are only compared with spans in their block."""
    blocks_expr = f"explode(sequence(shiftright(first_col, {_BLOCK_BITS}), shiftright(last_col, {_BLOCK_BITS})))"
    spans = broadcast_if_small(
        mask.select(
            key,
            *aliased_columns(
                _row="px_row", _block=blocks_expr, _first="first_col", _last="last_col"
            ),
        )
    )
    join_condition = f"px_row = _row AND shiftright(px_col, {_BLOCK_BITS}) = _block AND px_col BETWEEN _first AND _last"
    return pixels.join(spans, expr(join_condition), "left").select(*pixels.columns, key)
