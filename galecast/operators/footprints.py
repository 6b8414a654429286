"""Aggregate stored winds by track, by cell and across the whole archive.

`winds` is the output of `ensemble.filter_gale_winds` and includes all track types.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window

from galecast.domain import STEP_HOURS, STORM_KEY
from galecast.functions.columns import (
    derived_columns,
    finite_or_null,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import distance_km
from galecast.functions.times import EPOCH, hours_between, add_hours
from galecast.operators.risk import MAP_SQUARE

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000


def compute_track_footprints(winds: DataFrame) -> DataFrame:
    """Compute the peak wind, its earliest time and the number of distinct gale timestamps per track and cell.

    Each timestamp is split into a step index (0 to 63) and an origin, so regularly spaced timestamps are partially
    aggregated into a bitmask before the shuffle.
    """
    step_index = f"int(bigint(valid_time - {EPOCH}) DIV {3600 * STEP_HOURS} & 63)"
    return (
        winds.withColumns(derived_columns(step=step_index, rank="-value"))
        .groupBy(
            "track_id",
            "cell_id",
            *aliased_columns(origin=add_hours("valid_time", f"-step * {STEP_HOURS}")),
        )
        .agg(
            *aliased_columns(
                peak="min(struct(rank, valid_time))",
                steps="bit_or(shiftleft(1L, step))",
            )
        )
        .groupBy("track_id", "cell_id")
        .agg(*aliased_columns(peak="min(peak)", n_times="sum(bit_count(steps))"))
        .selectExpr(
            "track_id",
            "cell_id",
            "-peak.rank AS peak_wind",
            "peak.valid_time AS peak_time",
            "n_times",
        )
    )


def find_gale_episodes(winds: DataFrame, step_hours: int = STEP_HOURS) -> DataFrame:
    """Sessionize gale winds into continuous episodes per track and cell. Each time step lasts `step_hours`."""
    return (
        winds.groupBy(
            "track_id", "cell_id", session_window("valid_time", f"{step_hours} hours")
        )
        .agg(*aliased_columns(peak_wind="max(value)"))
        .selectExpr(
            "track_id",
            "cell_id",
            "session_window.start AS start_time",
            f"{add_hours('session_window.end', -step_hours)} AS end_time",
            f"{hours_between('session_window.start', 'session_window.end')} AS hours",
            "peak_wind",
        )
    )


def compute_wind_radii(
    winds: DataFrame, points: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute the gale radius and the radius of maximum wind per track and time, measured from the storm centre."""
    track_time_key = ["track_id", "valid_time"]
    return (
        winds.groupBy(*track_time_key, "cell_id")
        .agg(*aliased_columns(wind="max(value)"))
        .join(
            cells.selectExpr("cell_id", "lon AS cell_lon", "lat AS cell_lat"), "cell_id"
        )
        .join(points, track_time_key)
        .withColumns(
            derived_columns(km=distance_km("lon", "lat", "cell_lon", "cell_lat"))
        )
        .groupBy(*track_time_key)
        .agg(
            *aliased_columns(
                n_cells="count(*)",
                gale_km="max(km)",
                peak=f"min({named_struct(rank='-wind', km='km')})",
            )
        )
        .selectExpr(
            *track_time_key,
            "n_cells",
            "gale_km",
            "-peak.rank AS peak_wind",
            "peak.km AS peak_km",
        )
    )


def compute_square_footprints(winds: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the peak wind and distinct track count per storm and one-degree square."""
    return (
        winds.join(cells.select("cell_id", *aliased_columns(**MAP_SQUARE)), "cell_id")
        .groupBy(*STORM_KEY, *MAP_SQUARE)
        .agg(
            *aliased_columns(
                peak_wind="max(value)", n_tracks="count(DISTINCT track_id)"
            )
        )
    )


def compute_cell_history(winds: DataFrame, cells: DataFrame) -> DataFrame:
    """Count the storms and tracks with gale winds at each cell, and find the earliest forecast of its peak wind."""
    history = (
        winds.groupingSets(
            [["cell_id", *STORM_KEY], ["cell_id", "track_id"]],
            "cell_id",
            *STORM_KEY,
            "track_id",
        )
        .agg(*aliased_columns(rank="-max(value)"))
        .groupBy("cell_id")
        .agg(
            *aliased_columns(
                n_storms="count(sid)",
                n_tracks="count(track_id)",
                peak="min(struct(rank, basetime, sid)) FILTER (WHERE sid IS NOT NULL)",
            )
        )
    )
    return cells.join(history, "cell_id", "left").selectExpr(
        "cell_id",
        "coalesce(n_storms, 0) AS n_storms",
        "coalesce(n_tracks, 0) AS n_tracks",
        "-peak.rank AS peak_wind",
        "peak.basetime AS peak_basetime",
        "peak.sid AS peak_sid",
    )


def stitch_footprints(winds: DataFrame, members: DataFrame) -> DataFrame:
    """Build one footprint per `sid`, using the latest deterministic forecast as of each valid time."""
    tracks = members.filter("NOT is_ensemble AND basetime IS NOT NULL").select(
        "track_id", *STORM_KEY
    )
    next_run = "lead(basetime) OVER (PARTITION BY sid ORDER BY basetime)"
    run_intervals = (
        tracks.select(*STORM_KEY)
        .distinct()
        .withColumns(derived_columns(next_run=next_run))
    )
    return (
        winds.drop(*STORM_KEY)
        .join(tracks, "track_id")
        .join(run_intervals, STORM_KEY)
        .filter(
            "valid_time >= basetime AND (next_run IS NULL OR valid_time < next_run)"
        )
        .groupBy("sid", "cell_id")
        .agg(
            *aliased_columns(
                peak_wind="max(value)",
                first_time="min(valid_time)",
                n_times="count(DISTINCT valid_time)",
            )
        )
    )


def estimate_distinct_counts(winds: DataFrame) -> DataFrame:
    """Estimate distinct cells, cell-time pairs and tracks per `sid`, plus an archive total with a null `sid`.

    The total is a union of the per-`sid` HyperLogLog sketches, so the winds are only sketched once.
    """
    distinct_exprs = {
        "cells": "cell_id",
        "cell_times": "xxhash64(cell_id, valid_time)",
        "tracks": "track_id",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {_SKETCH_BITS})"
        for name, expr in distinct_exprs.items()
    }
    by_sid = winds.groupBy("sid").agg(*aliased_columns(n_rows="count(*)", **sketches))
    merged_sketches = {name: f"hll_union_agg({name})" for name in distinct_exprs}
    overall = by_sid.agg(
        *aliased_columns(
            sid="string(NULL)", n_rows="coalesce(sum(n_rows), 0)", **merged_sketches
        )
    )
    estimates = (f"hll_sketch_estimate({name}) AS {name}" for name in distinct_exprs)
    return by_sid.unionByName(overall).selectExpr("sid", "n_rows", *estimates)


def estimate_wind_quantiles(winds: DataFrame) -> DataFrame:
    """Compute the exact row count and maximum wind per `sid`, with the approximate p50, p90 and p99."""
    quantiles = (
        f"percentile_approx(value, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    )
    return (
        winds.groupBy("sid")
        .agg(*aliased_columns(n_rows="count(*)", max_wind="max(value)", at=quantiles))
        .selectExpr(
            "sid", "n_rows", "max_wind", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def build_series_manifest(series: DataFrame) -> DataFrame:
    """Build a manifest of counts, ranges and a checksum per run and storm."""
    return series.groupBy(*STORM_KEY).agg(
        *aliased_columns(
            n_rows="count(*)",
            n_tracks="count(DISTINCT track_id)",
            min_cell_id="min(cell_id)",
            max_cell_id="max(cell_id)",
            first_time="min(valid_time)",
            last_time="max(valid_time)",
            value_sum=f"sum({finite_or_null('value')})",
        )
    )
