from collections import Counter
from itertools import pairwise, product

import pytest
from galecast.operators.overlay import regrid, apportion_to_hexagons
from galecast.operators.rasters import ASSETS_RASTER, Raster, SquareGrid
from galecast.queries.rasters import exposure_by_boundary
from galecast.sources.tables import read_table
from tests.brute import signed_area
from tests.compare import run_duckdb_query
from tests.rows import table, collect_sorted_tuples

PIXEL_SCHEMA = "px_row int, px_col int, value double"


def test_regrid_matches_hand_computed_values(spark):
    # Regrid from 1/2 to 1/3 degree. The row south of the origin maps to two target rows with weights 1/3 and 2/3.
    pixels_df = spark.createDataFrame(
        [(-1, 0, 9.0), (-1, 1, 18.0), (-1, 2, None)], PIXEL_SCHEMA
    )
    sum_rows, avg_rows = (
        collect_sorted_tuples(regrid(pixels_df, Raster(2, "any", aggregation), 3))
        for aggregation in ("sum", "avg")
    )
    assert [row[:2] for row in sum_rows] == list(product([-2, -1], range(5)))
    assert [9 * row[2] for row in sum_rows] == pytest.approx(
        [2, 2, 2, 0, 0, 4, 4, 4, 0, 0]
    )
    assert [row[3] for row in sum_rows] == [2, 3, 4, None, None, 4, 6, 8, None, None]
    assert [row[3] for row in avg_rows] == [9, 13.5, 18, None, None] * 2


@pytest.mark.parametrize("per_degree", [7, 100])
def test_regrid_preserves_totals_and_weighted_means(spark, per_degree):
    pixels_df = spark.range(900).selectExpr(
        "int(id % 30 - 9) AS px_row", "int(id DIV 30) AS px_col", "1D * id AS value"
    )
    for aggregation, total_expr in (
        ("sum", "sum(value)"),
        ("avg", "sum(value * n_pixels)"),
    ):
        actual = (
            regrid(pixels_df, Raster(24, "any", aggregation), per_degree)
            .selectExpr("sum(n_pixels)", total_expr)
            .first()
        )
        assert tuple(actual) == pytest.approx((900, 899 * 450), rel=1e-12)


def clipped_area(vertices: list[complex]) -> float:
    """Return the signed area of a ring clipped to the unit square, one side at a time (Sutherland-Hodgman)."""
    for _ in range(4):
        clipped = []
        for a, b in pairwise(vertices + vertices[:1]):
            clipped += [a] if a.real >= 0 else []
            clipped += (
                [a + (b - a) * a.real / (a - b).real]
                if (a.real >= 0) != (b.real >= 0)
                else []
            )
        vertices = [1 + 1j * vertex for vertex in clipped]
    return (
        sum((a.conjugate() * b).imag for a, b in pairwise(vertices + vertices[:1])) / 2
    )


@pytest.mark.parametrize(
    ("grid", "resolution"), [(ASSETS_RASTER, 6), (SquareGrid(1), 4)]
)
def test_area_weights_match_clipping_at_poles_antimeridian_and_pentagon(
    spark, grid, resolution
):
    pentagon_pixel = (int(148.28 * grid.per_degree), int(191.25 * grid.per_degree))
    centres = [
        (0, 0),
        (grid.rows, pentagon_pixel[1]),
        (grid.rows // 2, 0),
        pentagon_pixel,
    ]
    offsets = range(-3, 3)
    pixels = {
        (row + d_row, (col + d_col) % grid.columns)
        for row, col in centres
        for d_row, d_col in product(offsets, offsets)
    }
    values = {pixel: float(i % 5) for i, pixel in enumerate(sorted(pixels))}
    pixels_df = spark.createDataFrame(
        [(*pixel, value) for pixel, value in values.items()] + [(9, 9, None)],
        PIXEL_SCHEMA,
    )
    total_weights = Counter()
    for hexagon in apportion_to_hexagons(pixels_df, grid, resolution).collect():
        vertices = [
            complex(vertex.lon + 180, vertex.lat + 90) * grid.per_degree
            for vertex in hexagon.boundary
        ]
        south, north, weights = (
            min(vertex.imag for vertex in vertices),
            max(vertex.imag for vertex in vertices),
            Counter(),
        )
        for (row, col), wrap_offset in product(
            values, (-grid.columns, 0, grid.columns)
        ):
            if south < row + 1 and row < north:
                weights[row, col] += clipped_area(
                    [vertex - complex(col + wrap_offset, row) for vertex in vertices]
                )
        assert (
            hexagon.n_pixels == pytest.approx(weights.total(), abs=1e-7)
            and hexagon.n_pixels > 0
        )
        assert hexagon.exposure == pytest.approx(
            sum(weights[pixel] * values[pixel] for pixel in weights), abs=1e-7
        )
        total_weights.update(weights)
    assert total_weights == pytest.approx(
        {pixel: 1 for pixel in values if 0 <= pixel[0] < grid.rows}, abs=1e-7
    )


def test_exposure_by_boundary_preserves_raster_totals(spark, sample_dir):
    hexagons = exposure_by_boundary(spark, sample_dir).collect()
    totals_sql = "SELECT count(*), sum(value) FROM (SELECT DISTINCT * FROM raster_pixels) WHERE layer = 'assets'"
    (expected,) = run_duckdb_query(
        sample_dir, f"{totals_sql} AND isfinite(value)"
    ).to_pylist()
    actual = [
        sum(hexagon[column] for hexagon in hexagons)
        for column in ("n_pixels", "exposure")
    ]
    assert actual == pytest.approx(list(expected.values()), rel=1e-9)
    assert len({hexagon.idx for hexagon in hexagons}) == len(hexagons)
    assert all(signed_area(hexagon.boundary) > 0 for hexagon in hexagons)
