import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galecast.kernels.rings import polygonise_group
from galecast.queries import feed, hazard
from galecast.queries.sql_parts import TRACKS_CTE
from tests.brute import (
    distance_to_segment,
    group_rows,
    to_planar_line,
    signed_area,
    count_containing_polygons,
)
from tests.compare import run_duckdb_query
from tests.rows import collect_sorted_tuples

LONGITUDE_SHIFTS = (-360, 0, 360)


def total_area(polygons) -> float:
    return sum(signed_area(ring) for rings in polygons for ring in rings)


def assert_well_formed(polygons):
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = [
        (vertex["lon"], vertex["lat"]) for ring in rings for vertex in ring[:-1]
    ]
    assert all(ring[0] == ring[-1] for ring in rings) and len(set(vertices)) == len(
        vertices
    )
    assert all(
        signed_area(exterior) > 0 and all(signed_area(hole) < 0 for hole in holes)
        for exterior, *holes in polygons
    )


@settings(deadline=None, database=None)
@given(st.lists(st.booleans(), min_size=72, max_size=72).filter(any), st.booleans())
def test_rings_enclose_exactly_the_selected_squares(selection, smooth):
    rows, columns = np.divmod(np.arange(72), 12)
    mask = np.array(selection)
    spans = pa.table(
        {
            "key": rows[mask] * 0,
            "row": rows[mask],
            "first": columns[mask],
            "last": columns[mask],
        }
    )
    polygons = polygonise_group(spans, ["key"], 12, smooth)["polygons"][0].as_py()
    centres = (columns + 0.5) * 30 - 180 + 1j * ((rows + 0.5) * 30 - 90)
    assert_well_formed(polygons)
    assert (
        count_containing_polygons(polygons, centres, LONGITUDE_SHIFTS).tolist()
        == mask.astype(int).tolist()
    )
    if not smooth:
        assert total_area(polygons) == pytest.approx(900 * mask.sum(), rel=1e-4)


def test_corridor_outlines_buffer_tracks_by_five_and_a_half_to_six_degrees(
    spark, data_dir
):
    fixes = run_duckdb_query(
        data_dir,
        f"WITH {TRACKS_CTE} SELECT * FROM usable JOIN tracks USING (message_id) ORDER BY valid_time",
    )
    fixes_by_storm = group_rows(fixes.to_pylist(), "basetime", "sid")
    outlines = feed.corridor_outlines(spark, data_dir).toArrow().to_pylist()
    assert len(outlines) == len(fixes_by_storm)
    rng = np.random.default_rng(0)
    for outline in outlines:
        lines = [
            to_planar_line(track)
            for track in group_rows(
                fixes_by_storm[outline["basetime"], outline["sid"]], "message_id"
            ).values()
        ]
        segments = np.array([pair for line in lines for pair in zip(line, line[1:])])
        start, end = segments[rng.integers(len(segments), size=3000)].T
        offsets = rng.uniform(4.5, 6.5, 3000) * np.exp(2j * np.pi * rng.random(3000))
        sample_points = (
            start + rng.choice([0, 0.3, 0.5, 1], 3000) * (end - start) + offsets
        )
        sample_points = (sample_points.real + 180) % 360 - 180 + 1j * sample_points.imag
        distances = np.min(
            [
                distance_to_segment(sample_points + shift, *segment)
                for segment in segments
                for shift in LONGITUDE_SHIFTS
            ],
            axis=0,
        )
        containment_counts = count_containing_polygons(
            outline["polygons"], sample_points, LONGITUDE_SHIFTS
        )
        assert_well_formed(outline["polygons"])
        assert outline["n_tracks"] == len(lines)
        assert (
            (containment_counts[distances <= 5.5] == 1).all()
            and (containment_counts[distances > 6] == 0).all()
            and containment_counts.max() == 1
        )


def test_contours_enclose_exactly_the_squares_meeting_probability_threshold(
    spark, data_dir
):
    probabilities_sql = f"SELECT * FROM ({hazard.WIND_PROBABILITIES_SQL}) JOIN grid_cells USING (cell_id) WHERE level = 'gale'"
    cells_by_storm = group_rows(
        run_duckdb_query(data_dir, probabilities_sql).to_pylist(), "basetime", "sid"
    )
    contours = group_rows(
        hazard.probability_contours(spark, data_dir).toArrow().to_pylist(),
        "basetime",
        "sid",
        "percent",
    )
    for storm_key, cells in cells_by_storm.items():
        centres = np.array(
            [
                complex(cell["lon"] // 0.5, cell["lat"] // 0.5) / 2 + 0.25 + 0.25j
                for cell in cells
            ]
        )
        for percent in (10, 50, 90):
            expected_squares = set(
                centres[[2 * cell["n_members"] >= percent for cell in cells]]
            )
            polygons = [
                polygon
                for row in contours.pop((*storm_key, percent), [])
                for polygon in row["polygons"]
            ]
            assert_well_formed(polygons)
            assert count_containing_polygons(
                polygons, centres, LONGITUDE_SHIFTS
            ).tolist() == [centre in expected_squares for centre in centres]
            assert total_area(polygons) == pytest.approx(
                len(expected_squares) / 4, rel=1e-4
            )
    assert not contours


def test_polyfill_returns_exactly_the_cells_inside_outlines(spark, awkward_dir):
    cells_pdf = run_duckdb_query(awkward_dir, "SELECT * FROM grid_cells").to_pandas()
    points = cells_pdf.lon.to_numpy() + 1j * cells_pdf.lat.to_numpy()
    expected = [
        (outline["basetime"], outline["sid"], cell_id)
        for outline in feed.corridor_outlines(spark, awkward_dir).toArrow().to_pylist()
        for cell_id in cells_pdf.cell_id[
            count_containing_polygons(outline["polygons"], points, LONGITUDE_SHIFTS) > 0
        ]
    ]
    assert collect_sorted_tuples(
        feed.corridor_polyfill(spark, awkward_dir), "basetime", "sid", "cell_id"
    ) == sorted(expected)
