"""Test feed and track operators against hand-calculated results."""

import math

import pytest

from galecast.domain import STORM_KEY
from galecast.operators.ensemble_tracks import compute_mean_track, member_points
from galecast.operators.feed import (
    get_current_tracks,
    get_rejected_messages,
    get_valid_fixes,
)
from galecast.operators.tracks import resample_fixes
from tests.rows import at, make_fix, member, make_message, table, collect_sorted_tuples

KM_PER_DEGREE = math.pi * 6371 / 180


def make_fixes_df(spark, *tracks):
    return get_valid_fixes(
        table(
            spark,
            "track_feed",
            [
                make_message(message_id, track)
                for message_id, track in enumerate(tracks)
            ],
        ),
        STORM_KEY,
    )


def make_cells_df(spark, *positions):
    return table(
        spark,
        "grid_cells",
        [(cell_id, *position) for cell_id, position in enumerate(positions)],
    )


def test_invalid_correction_still_supersedes_original_track(spark):
    fixes = [make_fix(0, 1, 1), make_fix(6, 2, 2)]
    messages = [
        make_message(1, fixes),
        make_message(2, fixes[:1]),
        make_message(3, fixes, number=2),
        make_message(4, fixes, sid=None),
        make_message(5, fixes, "07W "),
    ]
    feed_df = table(spark, "track_feed", messages * 2)
    assert collect_sorted_tuples(get_current_tracks(feed_df), "message_id") == [(3,)]
    expected_rejections = [
        (1, "superseded"),
        (2, "too_few_fixes"),
        (4, "sid_null"),
        (5, "sid_too_long"),
    ]
    assert (
        collect_sorted_tuples(get_rejected_messages(feed_df), "message_id", "reason")
        == expected_rejections
    )


def test_resampling_crosses_antimeridian_and_preserves_fixes(spark):
    track = [
        make_fix(6, -179, 12, central=math.nan),
        make_fix(0, 179, 10, central=980),
        make_fix(13, -172, 19, central=950),
    ]
    resampled_df = resample_fixes(make_fixes_df(spark, track, [make_fix(0, 0, 0)]))
    assert collect_sorted_tuples(
        resampled_df, "valid_time", "lon", "lat", "central_pressure"
    ) == [
        (at(0), 179, 10, 980),
        (at(3), -180, 11, None),
        (at(6), -179, 12, None),
        (at(9), pytest.approx(-176), pytest.approx(15), None),
        (at(12), pytest.approx(-173), pytest.approx(18), None),
    ]


def test_mean_position_is_null_for_antipodal_members(spark):
    points_df = table(
        spark, "track_points", [(1, at(0), 10, 20), (2, at(0), -170, -20)]
    )
    mean_track_df = compute_mean_track(
        member_points(
            points_df, table(spark, "storm_members", [member(1, 1), member(2, 2)])
        )
    )
    assert collect_sorted_tuples(
        mean_track_df, "n_tracks", "lon", "lat", "spread_km", "cone_km"
    ) == [(2, None, None, None, None)]
