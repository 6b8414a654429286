from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from galecast.operators.components import connected_components
from galecast.operators.raster_regions import fill_gaps, find_settlements
from galecast.operators.rasters import ASSETS_RASTER, COAST_RASTER, SquareGrid
from galecast.queries import rasters
from galecast.queries.sql_parts import PIXELS_CTE
from tests.brute import components, group_rows
from tests.compare import run_duckdb_query, assert_same_rows

ONE_DEGREE_GRID = SquareGrid(1)


def get_adjacent_pixels(pixel, grid):
    row, column = pixel
    return [
        (row + 1, column),
        (row - 1, column),
        (row, (column + 1) % grid.columns),
        (row, (column - 1) % grid.columns),
    ]


def read_layer_values(data_dir, layer: str) -> dict:
    rows = run_duckdb_query(
        data_dir, f"WITH {PIXELS_CTE} SELECT * FROM pixels WHERE layer = '{layer}'"
    ).to_pylist()
    return {(row["px_row"], row["px_col"]): row["value"] for row in rows}


def make_pixels_df(spark, values: dict):
    return spark.createDataFrame(
        [(*pixel, value) for pixel, value in values.items()],
        "px_row int, px_col int, value double",
    )


def reference_gap_fill(values: dict, grid) -> pa.Table:
    known_values = {
        pixel: value for pixel, value in values.items() if value is not None
    }
    fill_rounds = dict.fromkeys(values.keys() - known_values.keys())
    for fill_round in range(1, len(fill_rounds) + 1):
        neighbour_values_by_gap = {
            gap: [
                known_values[neighbour]
                for neighbour in get_adjacent_pixels(gap, grid)
                if neighbour in known_values
            ]
            for gap in fill_rounds.keys() - known_values.keys()
        }
        if not (
            newly_filled := {
                gap: np.mean(neighbour_values)
                for gap, neighbour_values in neighbour_values_by_gap.items()
                if neighbour_values
            }
        ):
            break
        known_values |= newly_filled
        fill_rounds |= dict.fromkeys(newly_filled, fill_round)
    schema = pa.schema(
        {
            "px_row": pa.int32(),
            "px_col": pa.int32(),
            "fill_round": pa.int32(),
            "value": pa.float64(),
        }
    )
    return pa.Table.from_pylist(
        [
            dict(zip(schema.names, (*gap, fill_round, known_values.get(gap))))
            for gap, fill_round in fill_rounds.items()
        ],
        schema,
    )


def reference_settlements(values: dict, grid) -> pa.Table:
    positive_values = {
        pixel: value for pixel, value in values.items() if value and value > 0
    }
    return pa.Table.from_pylist(
        [
            dict(
                settlement_id=min(
                    row * grid.columns + column for row, column in pixels
                ),
                n_pixels=len(pixels),
                exposure=sum(map(positive_values.get, pixels)),
                peak_value=max(map(positive_values.get, pixels)),
            )
            for pixels in components(
                positive_values, lambda pixel: get_adjacent_pixels(pixel, grid)
            )
        ]
    )


def test_gap_fill_matches_iterative_reference(spark, data_dir):
    assert_same_rows(
        rasters.raster_gap_fill(spark, data_dir),
        reference_gap_fill(read_layer_values(data_dir, "coast"), COAST_RASTER),
    )


def test_gap_larger_than_tile_is_filled_over_multiple_shuffles(spark):
    values = {
        (row, column % 360): None
        for row in range(-3, 7)
        for column in range(-9, 9)
        if (row, column) != (2, 0)
    }
    values |= {(-3, 351): 10.0, (6, 8): 30.0, (50, 50): None}
    filled_df = fill_gaps(
        make_pixels_df(spark, values),
        ONE_DEGREE_GRID,
        tile_size=4,
        passes_per_shuffle=3,
    )
    assert_same_rows(filled_df, reference_gap_fill(values, ONE_DEGREE_GRID))


def test_settlements_match_flood_fill_reference(spark, data_dir):
    assert_same_rows(
        rasters.settlement_clusters(spark, data_dir),
        reference_settlements(read_layer_values(data_dir, "assets"), ASSETS_RASTER),
    )


def test_settlements_merge_across_tiles_and_antimeridian(spark):
    rng = np.random.default_rng(5)
    values = {
        (row, column): 1.0 + row
        for row in range(12)
        for column in range(360)
        if row == 0 or rng.random() < 0.55
    }
    assert_same_rows(
        find_settlements(make_pixels_df(spark, values), ONE_DEGREE_GRID, tile_size=4),
        reference_settlements(values, ONE_DEGREE_GRID),
    )


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_links):
    rng = np.random.default_rng(2)
    graphs = {
        "chain": [(node, node + 1) for node in range(500)],
        "star": [(-7, node) for node in range(300)] * 2,
        "random": [
            (a, b) for a, b in rng.integers(400, size=(250, 2)).tolist() if a != b
        ],
    }
    edges_df = spark.createDataFrame(
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
        "graph string, a long, b long",
    )
    rows_by_component = group_rows(
        connected_components(edges_df, ["graph"], task_links).collect(),
        "graph",
        "component",
    )
    for name, edges in graphs.items():
        neighbours = defaultdict(set)
        for a, b in edges:
            neighbours[a].add(b)
            neighbours[b].add(a)
        actual = [
            sorted(row.node for row in rows)
            for (graph_name, _), rows in rows_by_component.items()
            if graph_name == name
        ]
        assert sorted(actual) == sorted(
            map(sorted, components(neighbours, neighbours.get))
        )
