"""Ensemble track statistics: mean track, spread, strike probability and position errors.

`points` arguments are cleaned track points from the `tracks` module.
"""

from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, STORM_KEY
from galecast.functions.columns import derived_columns, double_literal, aliased_columns
from galecast.functions.geometry import (
    squared_chord_to_km,
    vector_to_lon_lat,
    distance_km,
    squared_chord,
    unit_vector,
)
from galecast.functions.times import hours_between
from galecast.operators.ensemble import count_members, is_ensemble_member
from galecast.operators.joins import repartition_by_key
from galecast.operators.tiles import join_cells_within_radius, tiling_for_radius

MOMENT = [*STORM_KEY, "valid_time"]

_NO_LENGTH = 1e-9
# Side length of the areas used to partition strike counting, in multiples of the strike radius.
_AREA_RADII = 2
# Expansion factor: the per-cell counts are many times larger than the input points on disk.
_STRIKE_GROWTH = 64


def member_points(
    points: DataFrame, members: DataFrame, size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Return the track points of regular ensemble members, with their storm key and `ensemble_no`."""
    tracks = members.filter(
        f"basetime IS NOT NULL AND {is_ensemble_member(size)}"
    ).select("track_id", *STORM_KEY, "ensemble_no")
    return points.join(tracks, "track_id")


def compute_mean_track(ensemble_points: DataFrame) -> DataFrame:
    """Compute the mean position at each time, the members' mean distance from it, and the radius enclosing two thirds.

    Identical positions are first aggregated into one weighted row, so reloaded duplicates of a member do not enlarge a
    window partition.
    """
    window_spec = "PARTITION BY basetime, sid, valid_time"
    vector_sums = {
        f"sum_{axis}": f"sum(weight * {axis}) OVER ({window_spec})" for axis in "xyz"
    }
    norm = "sqrt(sum_x * sum_x + sum_y * sum_y + sum_z * sum_z)"
    mean_vector = {
        f"mean_{axis}": f"if({norm} > {double_literal(_NO_LENGTH)}, sum_{axis} / {norm}, NULL)"
        for axis in "xyz"
    }
    return (
        ensemble_points.groupBy(*MOMENT, "lon", "lat")
        .agg(*aliased_columns(weight="count(*)"))
        .select(*MOMENT, "weight", *aliased_columns(**unit_vector()))
        .withColumns(
            derived_columns(n_tracks=f"sum(weight) OVER ({window_spec})", **vector_sums)
        )
        .withColumns(
            derived_columns(
                **mean_vector,
                km=f"if(mean_x IS NULL, NULL, {squared_chord_to_km(squared_chord('', 'mean_'))})",
            )
        )
        .withColumns(
            derived_columns(n_within=f"sum(weight) OVER ({window_spec} ORDER BY km)")
        )
        .groupBy(*MOMENT)
        .agg(
            *aliased_columns(
                n_tracks="sum(weight)",
                **vector_to_lon_lat("max(mean_x)", "max(mean_y)", "max(mean_z)"),
                spread_km="sum(weight * km) / sum(weight)",
                cone_km="min(km) FILTER (WHERE 3 * n_within >= 2 * n_tracks)",
            )
        )
    )


def compute_strike_probabilities(
    ensemble_points: DataFrame,
    cells: DataFrame,
    km: float = 120.0,
    size: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Compute the probability of a storm's eye passing within `km` of each cell, its earliest time and minimum distance.

    Points are first repartitioned by storm and area, so each task aggregates over its own region rather than nearly
    the whole map, and the task count scales with the number of points.
    """
    tiled_points = ensemble_points.select(
        *MOMENT,
        "ensemble_no",
        "lon",
        "lat",
        *aliased_columns(_area=tiling_for_radius(_AREA_RADII * km).tile()),
    )
    partitioned_points = repartition_by_key(
        tiled_points, *STORM_KEY, "_area", growth=_STRIKE_GROWTH
    ).drop("_area")
    strikes = join_cells_within_radius(
        partitioned_points,
        cells,
        double_literal(km),
        tiling_for_radius(km, tiles_per_radius=1),
    )
    keys = [*STORM_KEY, "cell_id"]
    counts = count_members(
        strikes,
        keys,
        first_time=("min", "valid_time"),
        closest_km=("min", "distance_km"),
    )
    return counts.selectExpr(
        *keys,
        "n_members",
        f"n_members / {size} AS probability",
        "first_time",
        "closest_km",
    )


def compute_position_errors(
    points: DataFrame, members: DataFrame, size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Compute each forecast point's distance from the analysis: the initial position of a later run's deterministic track."""
    track_starts = members.filter("NOT is_ensemble").selectExpr(
        "track_id", "sid", "basetime AS valid_time"
    )
    analyses = (
        points.join(track_starts, ["track_id", "valid_time"])
        .groupBy("sid", "valid_time")
        .agg(*aliased_columns(truth="min(struct(track_id, lon, lat))"))
    )
    return (
        member_points(points, members, size)
        .filter("valid_time > basetime")
        .join(analyses, ["sid", "valid_time"])
        .selectExpr(
            *MOMENT,
            "track_id",
            f"{hours_between('basetime', 'valid_time')} AS lead_hours",
            f"{distance_km('lon', 'lat', 'truth.lon', 'truth.lat')} AS error_km",
        )
    )


def aggregate_errors_by_lead(errors: DataFrame) -> DataFrame:
    """Aggregate `compute_position_errors` output into the mean and maximum error per forecast and lead time."""
    return errors.groupBy(*MOMENT, "lead_hours").agg(
        *aliased_columns(
            n_tracks="count(*)",
            mean_error_km="avg(error_km)",
            max_error_km="max(error_km)",
        )
    )
