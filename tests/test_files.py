import json
import math
from datetime import datetime

import numpy as np
import pytest
from galecast.queries import exports
from galecast.queries.sql_parts import (
    EXPOSURES_CTE,
    LATEST_MEMBERS_CTE,
    POINTS_CTE,
    WINDS_CTE,
)
from galecast.sources.tables import read_table
from tests.brute import group_rows, signed_area, count_containing_polygons
from tests.compare import run_duckdb_query, assert_same_rows
from tests.rows import at, table, collect_sorted_tuples

# Synthetic storm names that exercise quoting, escaping and null handling in text formats.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " a ",
    'a,"b"',
    "é\\n",
    "x\ny",
    "x\r\ny",
    "\\",
    '"',
    '""',
    "#c",
    "null",
    "NaN",
]


def parse_and_check_feature(row: dict) -> dict:
    """Pop the row's GeoJSON feature, assert its properties match the other columns, and return its geometry."""
    feature = json.loads(row.pop("feature"))
    expected_properties = {
        name: (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
    }
    assert feature["type"] == "Feature" and feature["properties"] == expected_properties
    return feature["geometry"]


def test_footprint_features_are_counterclockwise_squares(spark, data_dir):
    features = exports.export_footprint_geojson(spark, data_dir).toArrow()
    assert_same_rows(
        features.drop_columns("feature"),
        run_duckdb_query(data_dir, exports.FOOTPRINT_PROPERTIES_SQL),
    )
    for row in features.to_pylist():
        x, y = row["west"], row["south"]
        assert parse_and_check_feature(row) == {
            "type": "Polygon",
            "coordinates": [[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]],
        }


def extract_outline(geometry: dict) -> list[dict]:
    (ring,) = geometry["coordinates"]
    assert geometry["type"] == "Polygon" and ring[0] == ring[-1]
    return [dict(lon=lon, lat=lat) for lon, lat in ring]


def test_impact_features_aggregate_cell_winds_by_hexagon(spark, data_dir):
    peak_winds = run_duckdb_query(
        data_dir,
        f"""WITH {LATEST_MEMBERS_CTE}, {WINDS_CTE}, {EXPOSURES_CTE}
        SELECT latest.sid, valid_time, cell_id, ensemble_no, lon, lat, exposure, max(value) AS wind
        FROM latest JOIN winds USING (track_id) JOIN grid_cells USING (cell_id) JOIN exposures USING (cell_id)
        WHERE is_ensemble AND ensemble_no <= 50 GROUP BY ALL""",
    )
    winds_by_cell = group_rows(peak_winds.to_pylist(), "sid", "valid_time", "cell_id")
    for row in exports.export_impact_geojson(spark, data_dir).toArrow().to_pylist():
        cell_groups = [
            winds_by_cell.pop((row["sid"], row["valid_time"], cell_id))
            for cell_id in row["cell_ids"]
        ]
        wind_rows, ring = sum(cell_groups, []), extract_outline(
            parse_and_check_feature(row)
        )
        assert row["intensity"] == pytest.approx(
            np.mean([wind_row["wind"] for wind_row in wind_rows])
        )
        assert (
            row["probability"]
            == len({wind_row["ensemble_no"] for wind_row in wind_rows}) / 50
        )
        assert (row["exposure"] or 0) == pytest.approx(
            sum(group[0]["exposure"] or 0 for group in cell_groups)
        )
        equal_area_ring = [
            dict(lon=math.radians(v["lon"]), lat=math.sin(math.radians(v["lat"])))
            for v in ring
        ]
        assert 15 < signed_area(equal_area_ring) * 6371**2 < 46
        points = np.array(
            [
                complex(wind_row["lon"], min(wind_row["lat"], 89.9999))
                for wind_row in wind_rows
            ]
        )
        assert count_containing_polygons([[ring]], points, shifts=(-360, 0, 360)).all()
    assert peak_winds.num_rows and not winds_by_cell


def test_track_features_include_all_points_with_unwrapped_longitudes(spark, data_dir):
    features = exports.export_track_geojson(spark, data_dir).toArrow()
    assert_same_rows(
        features.drop_columns("feature"),
        run_duckdb_query(data_dir, exports.TRACK_PROPERTIES_SQL),
    )
    points_by_track = group_rows(
        run_duckdb_query(
            data_dir, f"WITH {POINTS_CTE} SELECT * FROM points ORDER BY valid_time"
        ).to_pylist(),
        "track_id",
    )
    for row in features.to_pylist():
        geometry = parse_and_check_feature(row)
        points = points_by_track[row["track_id"],]
        line = geometry["coordinates"]
        assert geometry["type"] == "LineString" and line[0][0] == points[0]["lon"]
        assert all(abs(end[0] - start[0]) <= 180 for start, end in zip(line, line[1:]))
        for (lon, lat), point in zip(line, points, strict=True):
            assert (
                abs(math.remainder(lon - point["lon"], 360)) < 1e-9
                and lat == point["lat"]
            )


def test_wkt_preserves_coordinate_precision(spark, data_dir):
    points = exports.track_points_wkt(spark, data_dir).toArrow()
    expected = run_duckdb_query(data_dir, exports.FINITE_POSITIONS_SQL)
    assert_same_rows(points.drop_columns("wkt"), expected)
    assert set(points["lon"].to_pylist()) == set(expected["lon"].to_pylist())
    for row in points.to_pylist():
        parsed = row["wkt"] and [
            float(part)
            for part in row["wkt"].removeprefix("POINT (").removesuffix(")").split(" ")
        ]
        assert parsed == (None if row["lon"] is None else [row["lon"], row["lat"]])
