"""Raster neighbourhood operations: gap filling and connected-component labelling of settlements.

Both run per tile. The number of distinct pixels in a tile is bounded, however large a gap or a settlement is.
"""

from functools import reduce

from pyspark.sql import DataFrame

from galecast.functions.columns import derived_columns, aliased_columns
from galecast.kernels.pixels import fill_tile_gaps, label_tile
from galecast.operators.components import with_component
from galecast.operators.rasters import PIXEL_KEY, SquareGrid
from galecast.sources.scratch import materialize, materialize_counted


def _choose_tile_size(grid: SquareGrid, wanted: int) -> int:
    """Return the largest tile size up to `wanted` that leaves no partial tile at the antimeridian."""
    return next(size for size in range(wanted, 0, -1) if grid.columns % size == 0)


def _run_fill_passes(
    frontier: DataFrame,
    grid: SquareGrid,
    tile_size: int,
    completed_passes: int,
    n_passes: int,
) -> DataFrame:
    """Run `n_passes` more fill passes. Each tile also gets a halo of the gaps that can affect it in those passes."""
    tile_exprs = {
        axis: [
            f"floor(({axis} + {shift}) / {tile_size})"
            for shift in (-n_passes, 0, n_passes)
        ]
        for axis in ("px_row", "px_col")
    }
    wrapped_tile_cols = [
        f"pmod({tile_expr}, {grid.columns // tile_size})"
        for tile_expr in tile_exprs["px_col"]
    ]
    grid_width = grid.columns
    return (
        frontier.withColumns(
            derived_columns(
                tile_row=f"explode(array_distinct(array({', '.join(tile_exprs['px_row'])})))"
            )
        )
        .withColumns(
            derived_columns(
                tile_col=f"explode(array_distinct(array({', '.join(wrapped_tile_cols)})))"
            )
        )
        .withColumns(
            derived_columns(
                is_own=f"tile_row = {tile_exprs['px_row'][1]} AND tile_col = {wrapped_tile_cols[1]}"
            )
        )
        .groupBy("tile_row", "tile_col")
        .applyInArrow(
            lambda tile: fill_tile_gaps(tile, grid_width, completed_passes, n_passes),
            "px_row int, px_col int, fill_round int, value double",
        )
    )


def fill_gaps(
    pixels: DataFrame,
    grid: SquareGrid,
    tile_size: int = 360,
    passes_per_shuffle: int = 60,
) -> DataFrame:
    """Fill null pixels from the gap edges inwards, and return them with the `fill_round` in which they were filled.

    Each pass sets a null pixel to the mean of its non-null neighbours. Only the first pass needs the full raster;
    later ones process just the remaining gaps and the most recently filled pixels. Unreachable gaps stay null.
    """
    size = _choose_tile_size(grid, tile_size)
    n_passes = min(passes_per_shuffle, size)
    gap_neighbours = pixels.filter("value IS NULL").selectExpr(
        "px_row AS gap_row", "px_col AS gap_col", f"inline({grid.neighbours()})"
    )
    first_pass = (
        gap_neighbours.join(pixels.hint("merge"), PIXEL_KEY, "left")
        .groupBy(*aliased_columns(px_row="gap_row", px_col="gap_col"))
        .agg(
            *aliased_columns(
                fill_round="if(count(value) > 0, 1, NULL)", value="avg(value)"
            )
        )
    )
    completed_passes, filled_batches = 1, []
    latest, n_newly_filled = materialize_counted(first_pass, "fill_round = 1")
    while n_newly_filled:
        filled_batches.append(latest.filter("fill_round IS NOT NULL"))
        frontier = latest.filter(
            f"fill_round IS NULL OR fill_round = {completed_passes}"
        )
        latest, n_newly_filled = materialize_counted(
            _run_fill_passes(frontier, grid, size, completed_passes, n_passes),
            f"fill_round = {completed_passes + n_passes}",
        )
        completed_passes += n_passes
    return reduce(DataFrame.unionByName, [*filled_batches, latest])


def find_settlements(
    built_up_pixels: DataFrame, grid: SquareGrid, tile_size: int = 480
) -> DataFrame:
    """Aggregate distinct pixels into 4-connected settlements, each identified by its smallest pixel id.

    Tiles are labelled independently and aggregated into fragments. Only the pixels on tile edges are kept, to link
    the fragments of neighbouring tiles.
    """
    size = _choose_tile_size(grid, tile_size)
    grid_width = grid.columns
    labelled = (
        built_up_pixels.withColumns(
            derived_columns(
                tile_row=f"floor(px_row / {size})", tile_col=f"floor(px_col / {size})"
            )
        )
        .groupBy("tile_row", "tile_col")
        .applyInArrow(
            lambda tile: label_tile(tile, grid_width),
            "px_row int, px_col int, value double, fragment bigint",
        )
    )
    on_edge = " OR ".join(
        f"pmod({axis}, {size}) IN (0, {size - 1})" for axis in PIXEL_KEY
    )
    partial_totals = materialize(
        labelled.groupBy(
            "fragment",
            *aliased_columns(
                **{axis: f"if({on_edge}, {axis}, NULL)" for axis in PIXEL_KEY}
            ),
        ).agg(
            *aliased_columns(
                n_pixels="count(*)", exposure="sum(value)", peak_value="max(value)"
            )
        )
    )
    edge_pixels = partial_totals.filter("px_row IS NOT NULL")
    fragment_links = edge_pixels.selectExpr(
        "fragment AS a", f"inline(slice({grid.neighbours()}, 1, 2))"
    ).join(edge_pixels.selectExpr("fragment AS b", *PIXEL_KEY), PIXEL_KEY)
    return (
        with_component(partial_totals, "fragment", fragment_links)
        .groupBy("component")
        .agg(
            *aliased_columns(
                settlement_id="min(fragment)",
                n_pixels="sum(n_pixels)",
                exposure="sum(exposure)",
                peak_value="max(peak_value)",
            )
        )
        .drop("component")
    )
