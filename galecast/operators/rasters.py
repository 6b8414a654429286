"""Rasters as pixel tables: pixel centres, sampling, downsampling and zonal statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from galecast.domain import HEX_RESOLUTION
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    finite_or_null,
    is_finite,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import (
    squared_chord_to_km,
    box_ring,
    squared_chord,
    unit_vector,
    within_km,
)
from galecast.operators.hex_geometry import with_centre, with_hex_cell
from galecast.operators.joins import broadcast_if_small
from galecast.operators.polygons import with_country
from galecast.operators.tiles import tiling_for_radius

PIXEL_KEY = ["px_row", "px_col"]

_TIE_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class SquareGrid:
    """A grid with `per_degree` pixels per degree, indexed from 180 W, 90 S. Pixels include their west and south edges."""

    per_degree: int

    @property
    def rows(self) -> int:
        return 180 * self.per_degree

    @property
    def columns(self) -> int:
        return 360 * self.per_degree

    def cell_id(self, row: str = "px_row", column: str = "px_col") -> str:
        return f"(bigint({row}) * {self.columns} + {column})"

    def _position(self, col_offset: float, row_offset: float) -> dict[str, str]:
        return {
            "lon": f"(px_col + {double_literal(col_offset)}) / {self.per_degree} - 180",
            "lat": f"(px_row + {double_literal(row_offset)}) / {self.per_degree} - 90",
        }

    def centre(self) -> dict[str, str]:
        """Return SQL expressions for the centre `lon` and `lat` of the pixel at `px_row`, `px_col`."""
        return self._position(0.5, 0.5)

    def boundary(self) -> str:
        """Return a SQL expression for the pixel's closed ring, anticlockwise from its south-west corner."""
        return box_ring(*self._position(0, 0).values(), *self._position(1, 1).values())

    def square_at(self) -> dict[str, str]:
        """Return SQL expressions for the `px_row` and `px_col` containing `lon`, `lat`; null for a non-finite coordinate."""
        return {
            "px_row": f"try_cast(floor(({finite_or_null('lat')} + 90) * {self.per_degree}) AS INT)",
            "px_col": f"try_cast(floor(({finite_or_null('lon')} + 180) * {self.per_degree}) AS INT)",
        }

    def neighbours(self) -> str:
        """Return a SQL expression for an array of the four edge-adjacent pixels, wrapping at the antimeridian."""
        offsets = [(0, 1), (1, 0), (0, -1), (-1, 0)]
        neighbour_exprs = (
            named_struct(
                px_row=f"px_row + {dy}", px_col=f"pmod(px_col + {dx}, {self.columns})"
            )
            for dy, dx in offsets
        )
        return f"array({', '.join(neighbour_exprs)})"


@dataclass(frozen=True)
class Raster(SquareGrid):
    """A layer of the pixel table. `merge` is its aggregate function: `sum` for additive values and `avg` otherwise."""

    layer: str
    merge: str

    def at(self, per_degree: int) -> "Raster":
        """Return this layer at a resolution that evenly divides its own. Use `overlay.regrid` for other resolutions."""
        if self.per_degree % per_degree:
            raise ValueError(
                f"{self.per_degree} pixels per degree do not divide into {per_degree} blocks"
            )
        return replace(self, per_degree=per_degree)


COAST_RASTER = Raster(24, "coast", "avg")
ASSETS_RASTER = Raster(120, "assets", "sum")


def get_layer_pixels(
    raster_pixels: DataFrame, raster: Raster, condition: str = "true"
) -> DataFrame:
    """Return a layer's pixels that match `condition`, deduplicated, with a null `value` for no data."""
    pixels = raster_pixels.filter(col("layer") == raster.layer).selectExpr(
        *PIXEL_KEY, f"{finite_or_null('value')} AS value"
    )
    return (
        pixels.filter(condition)
        .groupBy(*PIXEL_KEY)
        .agg(*aliased_columns(value="max(value)"))
    )


def pixels_to_points(raster_pixels: DataFrame, raster: Raster) -> DataFrame:
    """Convert each pixel with data to a point at its centre, with its `cell_id` in the square grid."""
    pixels = get_layer_pixels(raster_pixels, raster, "value IS NOT NULL")
    return pixels.withColumns(
        derived_columns(cell_id=raster.cell_id(), **raster.centre())
    )


def downsample(
    pixels: DataFrame, raster: Raster, resolutions: Sequence[int]
) -> DataFrame:
    """Downsample distinct pixels to several resolutions (pixels per degree) in one pass; `n_pixels` counts those with data."""
    block_exprs = []
    for level in map(raster.at, resolutions):
        factor = raster.per_degree // level.per_degree
        block_exprs.append(
            named_struct(
                per_degree=str(level.per_degree),
                **{axis: f"int(floor({axis} / {factor}))" for axis in PIXEL_KEY},
            )
        )
    return (
        pixels.selectExpr(f"inline(array({', '.join(block_exprs)}))", "value")
        .groupBy("per_degree", *PIXEL_KEY)
        .agg(*aliased_columns(n_pixels="count(value)", value=f"{raster.merge}(value)"))
    )


def sample(
    points: DataFrame, pixels: DataFrame, grid: SquareGrid, output_column: str
) -> DataFrame:
    """Add the value of the pixel containing each point, or null if there is none. `pixels` must be deduplicated."""
    values = pixels.selectExpr(*PIXEL_KEY, f"value AS {output_column}")
    return (
        points.withColumns(derived_columns(**grid.square_at()))
        .join(values, PIXEL_KEY, "left")
        .select(*points.columns, output_column)
    )


def totals_by_country(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Count and sum pixel points per country. Unmatched points form an extra row to preserve the overall total."""
    return (
        with_country(points, countries)
        .groupBy("country_id")
        .agg(
            *aliased_columns(
                n_pixels="count(*)",
                n_built="count_if(value > 0)",
                exposure="sum(value)",
            )
        )
        .join(countries.select("country_id", "iso_a3"), "country_id", "left")
        .select("country_id", "iso_a3", "n_pixels", "n_built", "exposure")
    )


def totals_by_hexagon(points: DataFrame, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """Count and sum pixel points per hexagon of the global grid, and add the hexagon's centre."""
    indexed = with_hex_cell(
        points.select("lon", "lat", "value"), "map_cell", resolution
    )
    return with_centre(
        indexed.groupBy("map_cell").agg(
            *aliased_columns(n_pixels="count(*)", exposure="sum(value)")
        ),
        "map_cell",
    )


def totals_by_nearest_cell(
    points: DataFrame, cells: DataFrame, max_km: float = 4.0
) -> DataFrame:
    """Count and sum pixel points by nearest cell centre within `max_km`. Unmatched points get a null `cell_id`.

    Distances within a millimetre are ties, broken by lowest id. Cells that share a centre are first deduplicated
    to the lowest id.
    """
    tiling = tiling_for_radius(max_km, tiles_per_radius=0.5)
    centres = (
        cells.filter(f"{is_finite('lon')} AND lat BETWEEN -90 AND 90")
        .groupBy("lon", "lat")
        .agg(*aliased_columns(candidate="min(cell_id)"))
    )
    candidates = tiling.cover_discs(centres, double_literal(max_km)).select(
        "candidate", *aliased_columns(cell_tile="tile", **unit_vector("cell_"))
    )
    pixels = points.select(
        *PIXEL_KEY,
        "value",
        *aliased_columns(tile=tiling.tile(), **unit_vector("pixel_")),
    )
    join_condition = expr(
        f"tile = cell_tile AND {within_km('pixel_', 'cell_', max_km)}"
    )
    return (
        pixels.join(broadcast_if_small(candidates), join_condition, "left")
        .select(
            *PIXEL_KEY,
            "value",
            "candidate",
            *aliased_columns(km=squared_chord_to_km(squared_chord("pixel_", "cell_"))),
        )
        .withColumns(
            derived_columns(least_km="min(km) OVER (PARTITION BY px_row, px_col)")
        )
        .filter(f"km <= least_km + {double_literal(_TIE_TOLERANCE_KM)}")
        .groupBy(*PIXEL_KEY)
        .agg(*aliased_columns(cell_id="min(candidate)", value="max(value)"))
        .groupBy("cell_id")
        .agg(*aliased_columns(n_pixels="count(*)", exposure="sum(value)"))
    )
