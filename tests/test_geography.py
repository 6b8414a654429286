"""Test border and grid loading with deliberately invalid input."""

import json
from collections import Counter

import numpy as np
import pytest
from galecast.plans.migration import migrate_to_hexagons
from galecast.queries.grids import world_hex_grid_build
from tests.brute import count_containing_polygons
from tests.compare import run_duckdb_query
from tests.rows import at, table, collect_sorted_tuples, make_wind_row

SQUARE = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]


def make_feature(country_id, geometry_type="Polygon", coordinates=SQUARE) -> dict:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return {
        "type": "Feature",
        "properties": {"country_id": country_id},
        "geometry": geometry,
    }


def make_feature_collection(*features, indent=None) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=indent
    )


@pytest.fixture
def land(tmp_path):
    def write_input_file(text: str) -> str:
        (tmp_path / "landed").write_text(text)
        return str(tmp_path / "landed")

    return write_input_file


@pytest.fixture
def filled(spark, store):
    rows_by_table = {
        "countries": [(1,), (2,)],
        "grid_cells": [
            (10, 1.0, 1.0, 5.0, 1),
            (11, 1.0001, 1.0, 7.0, 1),
            (12, 30.0, 1.0, 9.0),
            (13, 200.0, 0.0),
        ],
        "cell_exposure": [
            (10, 2.0),
            (10, 4.0),
            (11, 5.0),
            (11, float("nan")),
            (None, 1.0),
        ],
        "wind_series": [
            make_wind_row(10, 1, 20),
            make_wind_row(10, 1, 20),
            make_wind_row(11, 1, 26),
            make_wind_row(11, 1, run=at(12)),
            make_wind_row(99, 1),
        ],
    }
    with store.change() as txn:
        for table_name, rows in rows_by_table.items():
            txn.replace(table_name, table(spark, table_name, rows))
    return store


def test_migration_merges_cells_exposure_and_series_into_hexagons(filled):
    migrate_to_hexagons(filled)
    cell_to_hex = dict(collect_sorted_tuples(filled.read("cell_moves")))
    assert (
        filled.version() == 2
        and cell_to_hex.keys() == {10, 11, 12}
        and cell_to_hex[10] == cell_to_hex[11]
    )
    assert set(collect_sorted_tuples(filled.read("grid_cells").drop("lon", "lat"))) == {
        (cell_to_hex[10], 6, 1),
        (cell_to_hex[12], 9, None),
    }
    assert collect_sorted_tuples(filled.read("cell_exposure")) == [
        (cell_to_hex[10], 3 + 5)
    ]
    series = collect_sorted_tuples(
        filled.read("wind_series"), "basetime", "cell_id", "value"
    )
    assert series == [(at(0), cell_to_hex[10], 22), (at(12), cell_to_hex[10], 20)]
    assert collect_sorted_tuples(filled.read("rejected_exposure"), "reason") == [
        ("not_finite",),
        ("null",),
    ]
    assert collect_sorted_tuples(
        filled.read("rejected_series"), "cell_id", "reason"
    ) == [(99, "unknown_cell_id")]


def to_octal_path(idx: str) -> str:
    """Encode the base cell and digits in octal, so an ancestor's path is a prefix of its descendants' paths."""
    return f"{int(idx, 16) % 2**52:018o}"[: 3 + int(idx[1])]


def test_compacted_world_grid_covers_every_cell(spark, tiny_dir):
    rows = world_hex_grid_build(spark, tiny_dir, resolution=3).collect()
    counts_by_path = {to_octal_path(row.idx): row.n_cells for row in rows}
    top_level_counts = [
        n
        for path, n in counts_by_path.items()
        if not any(path[:end] in counts_by_path for end in range(3, len(path)))
    ]
    assert sum(top_level_counts) == 2 + 120 * 7**3
    sibling_counts = Counter(
        (row.cover_country, to_octal_path(row.idx)[:-1])
        for row in rows
        if row.idx[1] != "0"
    )
    assert max(sibling_counts.values()) == 6

    polygons_by_country = dict(
        zip(
            *run_duckdb_query(tiny_dir, "SELECT country_id, polygons FROM countries")
            .to_pydict()
            .values()
        )
    )
    land_cells = [row for row in rows if row.cover_country is not None]
    assert land_cells and all(
        (row.country_id is None) == (row.cover_country is None) for row in rows
    )
    assert all(
        count_containing_polygons(
            polygons_by_country[row.cover_country],
            np.array([complex(row.lon, row.lat)]),
        )
        for row in land_cells
    )
