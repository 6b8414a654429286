from datetime import datetime

import pytest

from galecast.functions.times import epoch_seconds
from galecast.operators import views
from tests.rows import at, member, table, collect_sorted_tuples, make_wind_row


@pytest.fixture
def forecast(spark):
    """Return the member, wind, cell and exposure DataFrames for a sample forecast.

    All 50 members forecast gale-force wind in cell 1, 49 in cell 2, and two in cells 3 and 4.
    Cell 4 has no exposure row.
    """
    members = [member(number, number) for number in range(52)] + [
        member(99, run=at(-12), insert_time=at(99))
    ]
    winds = [make_wind_row(1, track_id) for track_id in [*range(52), 99]] + [
        make_wind_row(2, track_id) for track_id in range(1, 50)
    ]
    winds += [
        make_wind_row(cell_id, track_id, value)
        for cell_id in (3, 4)
        for track_id, value in [(1, 20.0), (2, 30.0)]
    ]
    return (
        table(spark, "storm_members", members),
        table(spark, "wind_series", [*winds, make_wind_row(3, 3, 1e6, type_id=2)]),
        table(spark, "grid_cells", [(cell_id, cell_id, 0) for cell_id in (1, 2, 3, 4)]),
        table(spark, "cell_exposure", [(1, 5.0), (2, None), (3, 7.0)]),
    )


def test_density_counts_full_ensembles_and_mean_intensity_is_not_zero_filled(forecast):
    members_df, *other_dfs = forecast
    impact_df = views.storm_impact(views.latest_members(members_df), *other_dfs, "ana")
    columns = ("cell_id", "density", "probability", "intensity", "exposure")
    assert collect_sorted_tuples(impact_df, *columns) == [
        (1, 1, 1.0, 20, 5),
        (2, 0, 0.98, 20, None),
        (3, 0, 0.04, 25, 7),
    ]


def test_storm_name_run_and_ensemble_size_are_configurable(forecast):
    members_df, *other_dfs = forecast
    assert views.storm_impact(
        views.latest_members(members_df), *other_dfs, "Ana"
    ).isEmpty()
    earlier_impact_df = views.storm_impact(
        views.latest_members(members_df, "2023-03-11T12"), *other_dfs, "ana", size=4
    )
    assert collect_sorted_tuples(earlier_impact_df, "cell_id", "probability") == [
        (1, 0.25)
    ]


def test_epoch_seconds_ignores_session_time_zone(spark):
    times_df = spark.createDataFrame(
        [(datetime(2020, 9, 14),), (at(2.5),)], "time timestamp_ntz"
    )
    assert collect_sorted_tuples(times_df.selectExpr(epoch_seconds("time"))) == [
        (1600041600.0,),
        (1678588200.0,),
    ]
