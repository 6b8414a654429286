from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from galecast.functions import hexid
from galecast.operators.hex_geometry import with_boundary, with_centre, with_hex_cell
from galecast.operators.hex_hierarchy import (
    enumerate_cells,
    compact_cells,
    join_countries_by_cover,
    parse_cell_ids,
)
from galecast.queries import grids, rasters, risk, views
from galecast.queries.sql_parts import (
    EXPOSURES_CTE,
    HEXAGONS_CTE,
    LATEST_MEMBERS_CTE,
    MEMBER_WINDS_CTE,
    PIXELS_CTE,
)
from tests.brute import group_rows, great_circle_km, to_unit_vectors
from tests.compare import run_duckdb_query
from tests.rows import make_hex_id, table, collect_sorted_tuples


def ids(spark, cell_ids):
    return spark.createDataFrame(pa.table({"cell_id": list(cell_ids)}))


def vectors(points: pa.Table) -> np.ndarray:
    return to_unit_vectors(points["lon"].to_numpy(), points["lat"].to_numpy())


def make_random_points_df(spark, n: int):
    rng = np.random.default_rng(1)
    coordinates = {
        "lon": rng.uniform(-180, 180, n),
        "lat": np.degrees(np.arcsin(rng.uniform(-1, 1, n))),
    }
    return spark.createDataFrame(pa.table(coordinates))


def test_parse_cell_ids_accepts_only_valid_ids(spark):
    valid_ids = [
        make_hex_id(0),
        make_hex_id(121, 6, 1),
        make_hex_id(4, 0, 2, 1),
        make_hex_id(5, *[1] * 15),
    ]
    invalid_ids = [
        make_hex_id(122),
        make_hex_id(4, 0, 1),
        make_hex_id(4, *[1] * 15),
        make_hex_id(5, 7, 1),
        make_hex_id(5, 1) - 1,
        make_hex_id(5) + (1 << 56),
    ]
    raw_ids = [f" {cell_id:X} " for cell_id in valid_ids + invalid_ids] + [
        None,
        "",
        "idx",
        f"{valid_ids[0]:x}0",
        f"{valid_ids[0]:x}\n",
    ]
    parsed_df = parse_cell_ids(
        table(spark, "hex_cells", [(raw_id,) for raw_id in raw_ids])
    )
    assert [row.cell_id for row in parsed_df.collect()] == valid_ids + [None] * (
        len(raw_ids) - len(valid_ids)
    )


@pytest.mark.parametrize("resolution", range(4))
def test_every_cell_is_enumerated_once_and_contains_its_centre(spark, resolution):
    cells_df = with_hex_cell(
        with_centre(enumerate_cells(spark, resolution)), "found", resolution
    )
    counts_df = cells_df.selectExpr(
        "count(*)",
        "count(DISTINCT cell_id)",
        f"count_if(found = cell_id AND {hexid.is_valid('cell_id')})",
    )
    assert tuple(counts_df.first()) == (2 + 120 * 7**resolution,) * 3


def test_points_are_within_five_km_of_their_hexagon_centre(spark):
    indexed_df = with_hex_cell(make_random_points_df(spark, 20_000))
    distances = great_circle_km(
        vectors(indexed_df.toArrow()),
        vectors(with_centre(indexed_df.select("cell_id")).toArrow()),
    )
    assert 2 < distances.mean() and distances.max() < 5


def test_parent_cell_contains_child_centres(spark):
    children_df = with_hex_cell(
        with_centre(enumerate_cells(spark, 2)), "found", resolution=1
    )
    assert children_df.filter(f"found != {hexid.ancestor('cell_id', 1)}").isEmpty()


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_boundaries_tile_the_sphere(spark, resolution):
    rings = [
        row.boundary
        for row in with_boundary(enumerate_cells(spark, resolution)).collect()
    ]
    assert all(ring[0] == ring[-1] for ring in rings)
    assert Counter(map(len, rings)) == {6: 12, 7: len(rings) - 12}
    ring_vertices = [to_unit_vectors(*np.array(ring[:-1]).T) for ring in rings]
    all_vertices = np.concatenate(ring_vertices)
    assert all(
        (great_circle_km(all_vertices, vertex) < 1e-3).sum() == 3
        for vertex in all_vertices[:: len(all_vertices) // 300]
    )

    def spherical_triangle_area(a, b, c):
        return 2 * np.arctan2(a @ np.cross(b, c), 1 + a @ b + b @ c + c @ a)

    total_area = sum(
        spherical_triangle_area(ring[0], *edge)
        for ring in ring_vertices
        for edge in zip(ring[1:], ring[2:])
    )
    assert total_area == pytest.approx(4 * np.pi)


def test_indexing_handles_antimeridian_pole_and_invalid_coordinates(spark):
    points = [
        (180.0, 12.3),
        (-180.0, 12.3),
        (0.0, 90.0),
        (77.0, 90.0),
        (None, 1.0),
        (np.nan, 1.0),
        (1.0, 91.0),
    ]
    cell_ids = [
        row.cell_id
        for row in with_hex_cell(
            spark.createDataFrame(points, "lon double, lat double")
        ).collect()
    ]
    assert (
        cell_ids[0] == cell_ids[1] is not None
        and cell_ids[2] == cell_ids[3] is not None
        and cell_ids[4:] == [None] * 3
    )


def test_compaction_requires_all_children_of_hexagon_or_pentagon(spark):
    hexagon_descendants = [
        make_hex_id(15, *path) for path in product(range(7), repeat=2)
    ]
    pentagon_children = [make_hex_id(4, 0, digit) for digit in (0, 2, 3, 4, 5, 6)]
    incomplete_children = [make_hex_id(4, 2, digit) for digit in (0, 2, 3, 4, 5, 6)]
    compacted_df = compact_cells(
        ids(spark, hexagon_descendants + pentagon_children + incomplete_children),
        resolution=2,
    )
    assert collect_sorted_tuples(compacted_df) == [
        (make_hex_id(15), 49),
        (make_hex_id(4, 0), 6),
        *((cell_id, 1) for cell_id in incomplete_children),
    ]


def test_cover_join_matches_cover_cells_and_their_descendants(spark):
    cover_id = make_hex_id(15, 1, 2)
    descendant_id = make_hex_id(15, 3, 4)
    outside_id = make_hex_id(15, 1, 3)
    countries_df = table(
        spark,
        "countries",
        [dict(country_id=1, cover=[f"{cover_id:x}", f"{make_hex_id(15, 3):X}", None])],
    )
    matched_df = join_countries_by_cover(
        ids(spark, [cover_id, descendant_id, outside_id]), countries_df, resolution=2
    )
    assert collect_sorted_tuples(matched_df, "cell_id", "matched_id") == [
        (cover_id, cover_id),
        (descendant_id, make_hex_id(15, 3)),
    ]


def test_input_ids_map_to_hexagons_of_about_36_square_km(spark, data_dir):
    hexagons = grids.hex_cell_geometry(spark, data_dir).collect()
    input_ids = run_duckdb_query(
        data_dir, f"WITH {HEXAGONS_CTE} SELECT idx FROM hexagons"
    )["idx"].to_pylist()
    assert sorted(hexagon.idx for hexagon in hexagons) == sorted(input_ids)
    for hexagon in hexagons:
        vertices = to_unit_vectors(*np.array(hexagon.boundary).T)
        assert (
            15
            < 6371**2
            / 2
            * (
                np.cross(vertices[:-1], vertices[1:])
                @ to_unit_vectors(hexagon.lon, hexagon.lat)
            ).sum()
            < 45
        )


def test_every_position_is_indexed(spark, data_dir):
    indexed_df = grids.hex_index_points(spark, data_dir)
    all_points_sql = (
        "(SELECT lon, lat FROM grid_cells UNION ALL SELECT lon, lat FROM track_points)"
    )
    expected_counts = run_duckdb_query(
        data_dir,
        f"SELECT count(*), count(*) FILTER (isfinite(lon) AND abs(lat) <= 90) FROM {all_points_sql}",
    )
    assert list(indexed_df.selectExpr("count(*)", "count(map_cell)").first()) == list(
        expected_counts.to_pylist()[0].values()
    )


def test_impact_aggregates_cells_by_hexagon(spark, data_dir):
    cells_df = with_hex_cell(
        spark.read.parquet(f"{data_dir}/grid_cells.parquet"), "map_cell"
    )
    cell_to_hex = dict(cells_df.select("cell_id", "map_cell").collect())
    wind_rows = run_duckdb_query(
        data_dir,
        f"""WITH {LATEST_MEMBERS_CTE}, {MEMBER_WINDS_CTE}, {EXPOSURES_CTE}
        SELECT l.sid, cell_id, valid_time, l.ensemble_no, exposure, max(value) AS wind
        FROM member_winds JOIN latest l USING (track_id) JOIN exposures USING (cell_id)
        WHERE storm_name = '{views.DEFAULT_STORM_NAME}' GROUP BY ALL""",
    ).to_pylist()
    expected = group_rows(
        (
            wind_row | {"map_cell": cell_to_hex[wind_row["cell_id"]]}
            for wind_row in wind_rows
            if wind_row["cell_id"] in cell_to_hex
        ),
        "sid",
        "map_cell",
        "valid_time",
    )
    impact = risk.impact_by_hex_cell(spark, data_dir).collect()
    assert len(impact) == len(expected) > 0
    for row in impact:
        group = expected[row.sid, row.map_cell, row.valid_time]
        exposure_by_cell = {
            wind_row["cell_id"]: wind_row["exposure"] for wind_row in group
        }
        assert row.intensity == pytest.approx(
            np.mean([wind_row["wind"] for wind_row in group])
        )
        assert (
            row.probability == len({wind_row["ensemble_no"] for wind_row in group}) / 50
        )
        assert row.n_cells == len(exposure_by_cell)
        assert (row.exposure or 0) == pytest.approx(
            sum(filter(None, exposure_by_cell.values()))
        )


def test_every_asset_pixel_is_assigned_to_its_containing_hexagon(spark, awkward_dir):
    pixels = run_duckdb_query(
        awkward_dir,
        f"WITH {PIXELS_CTE} SELECT * FROM pixels WHERE layer = 'assets' AND value IS NOT NULL",
    )
    points = vectors(pixels)
    values = pixels["value"].to_numpy()
    totals = with_boundary(
        rasters.exposure_by_global_hex(spark, awkward_dir), "map_cell"
    ).collect()
    assert sum(row.n_pixels for row in totals) == len(pixels)
    for row in totals:
        vertices = to_unit_vectors(*np.array(row.boundary).T)
        is_inside = (points @ np.cross(vertices[:-1], vertices[1:]).T > 0).all(axis=1)
        assert (row.n_pixels, row.exposure) == (
            is_inside.sum(),
            pytest.approx(values[is_inside].sum()),
        )
