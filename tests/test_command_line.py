"""End-to-end CLI tests covering the operator workflow from raw inputs to map export."""

import json

import pyarrow.parquet as pq
import pytest

from galecast.cli import main
from tests.rows import (
    make_arrow_table,
    at,
    make_fix,
    make_hex_id,
    make_message,
    collect_sorted_tuples,
)


@pytest.fixture
def inputs(tmp_path):
    island = {
        "type": "Polygon",
        "coordinates": [[[5, 15], [15, 15], [15, 25], [5, 25], [5, 15]]],
    }
    feature = {
        "type": "Feature",
        "geometry": island,
        "properties": {"country_id": 4, "iso_a3": "AAA", "iso_n3": "004"},
    }
    (tmp_path / "countries.json").write_text(json.dumps(feature))
    hex_id = f"{make_hex_id(15, 1, 2, 3, 4, 5, 6):X}"
    (tmp_path / "hexagons.csv").write_text(
        f"idx,lon,lat\n{hex_id},10.51,20.51\n {hex_id} ,10.6,20.6\nnonsense,1,1\n"
    )
    pixels = [
        ("coast", 2652, 4572, 12.0),
        ("assets", 13260, 22860, 3.0),
        ("assets", 13264, 22864, 4.0),
    ]
    pq.write_table(make_arrow_table("raster_pixels", pixels * 2), tmp_path / "pixels")
    tracks = [
        make_message(
            n, [make_fix(0, 10, 20), make_fix(6, 11, 20)], number=n, storm_name="ana"
        )
        for n in (1, 2)
    ]
    pq.write_table(make_arrow_table("track_feed", tracks), tmp_path / "tracks")
    pq.write_table(
        make_arrow_table("wind_vectors", [(1, at(0), [999], [30], [0])]),
        tmp_path / "vectors",
    )
    return tmp_path


@pytest.fixture
def run(store, inputs, capsys):
    def run_command(command: str, *args) -> str:
        main([command, store.root.location, *map(str, args)])
        return capsys.readouterr().out

    run_command("countries", inputs / "countries.json")
    return run_command


def test_end_to_end_from_raw_inputs_to_impact_map(spark, store, inputs, run):
    run("grid", inputs / "pixels")
    assert collect_sorted_tuples(store.read("grid_cells"), "cell_id", "country_id") == [
        (2652 * 8640 + 4572, 4)
    ]
    run("grid", inputs / "pixels", "--hex-list", inputs / "hexagons.csv")
    assert collect_sorted_tuples(store.read("grid_cells")) == [
        (make_hex_id(15, 1, 2, 3, 4, 5, 6), 10.51, 20.51, 12, 4)
    ]
    assert collect_sorted_tuples(store.read("rejected_hex_ids"), "idx", "reason") == [
        ("nonsense", "invalid_id")
    ]

    assert "done" in run("forecast", inputs / "tracks")
    assert "AAA" in run("sql", "SELECT DISTINCT iso_a3 FROM latest_intensity")
    assert run("lookup", "track_id", 2).count("01L") == 3
    assert [
        run("near", 10.5, 20.5, km, "--runs", at(0)).count("01L") for km in (1, 2)
    ] == [0, 6]
    run("sql", "SELECT * FROM range(500)", "--output", inputs / "all")
    assert pq.read_table(inputs / "all").num_rows == 500
    options = [
        "--parameters",
        '{"storm_name": "ana"}',
        "--format",
        "geojson",
        "--export-to",
        inputs / "maps",
    ]
    features = [
        json.loads(line)
        for (line,) in spark.read.text(
            run("report", "storm_impact", *options).strip()
        ).collect()
    ]
    properties = [feature["properties"] for feature in features]
    assert [(props["probability"], props["exposure"]) for props in properties] == [
        (0.04, 7)
    ] * 3

    for command in ("impacts", "repair", "refresh", "archive"):
        run(command)
    assert (
        store.read("latest_intensity").count(),
        store.read("series_archive").count(),
    ) == (6, 12)


def test_builds_world_grid_without_hex_list(store, inputs, run):
    run("grid", inputs / "pixels", "--world-resolution", 3)
    cells_df = store.read("grid_cells")
    land_cells_df = cells_df.filter("country_id = 4")
    assert cells_df.count() == 2 + 120 * 7**3
    assert collect_sorted_tuples(land_cells_df) == collect_sorted_tuples(
        cells_df.filter("lon BETWEEN 5 AND 15 AND lat BETWEEN 15 AND 25")
    )
    assert 0 < len(store.read("countries").first().cover) < land_cells_df.count()


def test_blocked_promotion_exits_with_error(inputs, run):
    assert "added" in run("register", "hazard", "wind") and "added" in run(
        "tracks", inputs / "tracks"
    )
    run("stage", inputs / "vectors")
    with pytest.raises(SystemExit, match="2023-03-12"):
        run("promote")


def test_builds_masks_and_covers_from_borders_and_saves_query_results(
    store, inputs, run
):
    run("mask", 1)
    run("covers", "--resolution", 1)
    run("exposure", inputs / "pixels")
    assert store.read("countries").first().cover
    assert store.read("hexagon_exposure").groupBy().sum("exposure").first()[
        0
    ] == pytest.approx(7)
    run(
        "sql",
        "SELECT px_row, last_col - first_col + 1 AS width FROM country_mask",
        "--save-as",
        "island_widths",
    )
    assert "100" in run("sql", "SELECT sum(width) FROM island_widths")


def test_append_with_duplicate_keys_exits_with_error(store, inputs, run):
    pq.write_table(
        make_arrow_table("grid_cells", [(1, 10.0, 20.0, 0.0, 4)]), inputs / "cells"
    )
    run("append", inputs / "cells", "grid_cells")
    with pytest.raises(SystemExit, match="key_violations"):
        run("append", inputs / "cells", "grid_cells")
    assert store.read("grid_cells").count() == 1


def test_job_refreshes_shared_views(spark, store, inputs, run):
    main(
        [
            "--share-as",
            "island_forecasts",
            "grid",
            store.root.location,
            str(inputs / "pixels"),
        ]
    )
    assert collect_sorted_tuples(
        spark.newSession().table("island_forecasts.cell_regions"), "region_id"
    ) == [("004",)]
