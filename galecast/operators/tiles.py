"""A global tiling that turns distance searches into equi-joins.

One side of a join is keyed by its containing tile and the other is replicated to every tile in range, so each pair
matches exactly once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from galecast.domain import EARTH_RADIUS_KM
from galecast.functions.columns import derived_columns, double_literal, aliased_columns
from galecast.functions.geometry import squared_chord_to_km, squared_chord, unit_vector
from galecast.operators.joins import broadcast_or_salted_join

_ROUNDING_MARGIN = 1e-7


@dataclass(frozen=True)
class Tiling:
    """Square lon/lat tiles of at most `degrees` per side. Tile columns wrap at the antimeridian."""

    degrees: float

    @property
    def columns(self) -> int:
        return math.ceil(360 / self.degrees)

    def join(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join on `tile`, handling key skew on the probe side."""
        return broadcast_or_salted_join(probes, targets, "tile")

    def _step(self, coordinate: str) -> str:
        return f"floor(({coordinate}) * {double_literal(self.columns / 360)})"

    def _steps_within(self, centre: str, radius: str) -> tuple[str, str]:
        padded_radius = f"({radius} + {double_literal(_ROUNDING_MARGIN)})"
        return self._step(f"{centre} - {padded_radius}"), self._step(
            f"{centre} + {padded_radius}"
        )

    def _number(self, row: str, column: str) -> str:
        """Return a tile id expression. It is non-nullable so that joins do not push a copy of it down as a null check."""
        return f"coalesce(shiftleft({row}, 32) | pmod({column}, {self.columns}), 0L)"

    def tile(self, lon: str = "lon", lat: str = "lat") -> str:
        """Return a SQL expression for the id of the tile containing a position."""
        return self._number(self._step(lat), self._step(lon))

    def cover_boxes(
        self, df: DataFrame, lon: str, lat: str, half_width: str, half_height: str
    ) -> DataFrame:
        """Explode each row into one row per `tile` that intersects the bounding box around its position."""
        west, east = self._steps_within(lon, half_width)
        south, north = self._steps_within(lat, half_height)
        return (
            df.withColumns(derived_columns(_west=west, _east=east))
            .withColumns(derived_columns(_row=f"explode(sequence({south}, {north}))"))
            .withColumns(
                derived_columns(
                    _column=f"explode(sequence(_west, least(_east, _west + {self.columns - 1})))"
                )
            )
            .withColumns(derived_columns(tile=self._number("_row", "_column")))
            .drop("_west", "_east", "_row", "_column")
        )

    def cover_discs(
        self, df: DataFrame, radius_km: str, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Explode each row into one row per `tile` that may contain a point within `radius_km` of its position."""
        angle = f"({radius_km} / {double_literal(EARTH_RADIUS_KM)})"
        contains_pole = f"abs({lat}) + degrees({angle}) >= 90"
        half_width = f"if({contains_pole}, 180D, degrees(asin(least(1D, sin({angle}) / cos(radians({lat}))))))"
        return self.cover_boxes(df, lon, lat, half_width, f"degrees({angle})")


def tiling_for_radius(radius_km: float, tiles_per_radius: float = 2) -> Tiling:
    """Return a tiling for searches within `radius_km`. Finer tiles replicate more rows but compare fewer distant pairs."""
    return Tiling(math.degrees(radius_km / EARTH_RADIUS_KM) / tiles_per_radius)


def join_cells_within_radius(
    points: DataFrame, cells: DataFrame, radius_km: str, tiling: Tiling
) -> DataFrame:
    """Join each point to the cells within `radius_km`, a SQL expression that may vary per point.

    Adds `cell_id`, `cell_lon`, `cell_lat` and the great-circle `distance_km` to the point's columns.
    """
    max_chord_sq = (
        f"pow(2 * sin({radius_km} / {double_literal(2 * EARTH_RADIUS_KM)}), 2)"
    )
    probes = tiling.cover_discs(
        points.withColumns(
            derived_columns(**unit_vector("_point_"), _reach=max_chord_sq)
        ),
        radius_km,
    )
    targets = cells.select(
        "cell_id",
        *aliased_columns(
            cell_lon="lon", cell_lat="lat", **unit_vector("_cell_"), tile=tiling.tile()
        ),
    )
    chord_sq = squared_chord("_point_", "_cell_")
    return (
        tiling.join(probes, targets)
        .filter(f"{chord_sq} <= _reach")
        .selectExpr(
            *points.columns,
            "cell_id",
            "cell_lon",
            "cell_lat",
            f"{squared_chord_to_km(chord_sq)} AS distance_km",
        )
    )
