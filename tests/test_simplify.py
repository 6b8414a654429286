import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galecast.kernels.thinning import compute_simplification_mask, thin_tracks
from galecast.queries.sql_parts import POINTS_CTE
from galecast.queries.tracks import simplify_tracks
from tests.brute import distance_to_segment, group_rows, to_planar_line
from tests.compare import run_duckdb_query


def fits(line, start: int, end: int, tolerance: float) -> bool:
    return (
        distance_to_segment(line[start:end], line[start], line[end]) <= tolerance
    ).all()


def brute_force_min_vertices(line, tolerance: float) -> int:
    min_counts = [1]
    for end in range(1, len(line)):
        min_counts.append(
            1
            + next(
                min_counts[start]
                for start in np.argsort(min_counts)
                if fits(line, start, end, tolerance)
            )
        )
    return min_counts[-1]


def assert_preserves_shape(line, vertex_indices, tolerance: float):
    assert (vertex_indices[0], vertex_indices[-1]) == (0, len(line) - 1)
    assert all(
        fits(line, start, end, tolerance)
        for start, end in zip(vertex_indices, vertex_indices[1:])
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(complex, st.integers(-4, 4), st.integers(-4, 4)),
        min_size=1,
        max_size=12,
    )
)
def test_simplification_is_minimal_with_loops_and_repeated_points(positions):
    line, tolerance = np.array(positions), 1.2345
    vertex_indices = np.flatnonzero(
        compute_simplification_mask(line, np.arange(len(line)) == 0, tolerance)
    )
    assert_preserves_shape(line, vertex_indices, tolerance)
    assert len(vertex_indices) == brute_force_min_vertices(line, tolerance)


def test_simplification_is_independent_of_batch_boundaries():
    steps = np.arange(3072)
    points = pa.table(
        {
            "track_id": np.minimum(steps // 70, 9),
            "lon": (steps / 5) % 360 - 180,
            "lat": np.sin(steps / 9),
        }
    )
    single_batch, multi_batch = (
        pa.Table.from_batches(thin_tracks(iter(points.to_batches(size)), 0.1))
        for size in (len(points), 333)
    )
    assert single_batch.equals(multi_batch)


@pytest.mark.parametrize(
    ("n_points", "corners"),
    [(1026, [0, 1025]), (200_000, [0, 199_999]), (5001, [0, 2500, 5000])],
)
def test_long_tracks_keep_only_their_corners(n_points, corners):
    steps = np.arange(n_points)
    lat = np.interp(steps, corners, [0, 80, 0][: len(corners)])
    lon = (100 + 150 * steps / n_points + 180) % 360 - 180
    points = pa.table({"track_id": 0 * steps, "step": steps, "lon": lon, "lat": lat})
    assert (
        pa.Table.from_batches(thin_tracks(iter(points.to_batches(999)), 0.001))[
            "step"
        ].to_pylist()
        == corners
    )


def test_simplified_stored_tracks_preserve_shape_with_minimal_vertices(spark, data_dir):
    tracks = group_rows(
        run_duckdb_query(
            data_dir, f"WITH {POINTS_CTE} SELECT * FROM points ORDER BY valid_time"
        ).to_pylist(),
        "track_id",
    )
    simplified = group_rows(
        simplify_tracks(spark, data_dir).toArrow().to_pylist(), "track_id"
    )
    assert simplified.keys() == tracks.keys()
    for track_id, points in tracks.items():
        line = to_planar_line(points)
        vertex_indices = sorted(map(points.index, simplified[track_id]))
        assert_preserves_shape(line, vertex_indices, 0.1)
        assert len(vertex_indices) <= brute_force_min_vertices(line, 0.1 - 1e-8)
