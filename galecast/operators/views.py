"""The store's views: cells with their attributes, and the latest run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from galecast.domain import ENSEMBLE_SIZE, WIND_TYPE
from galecast.functions.columns import (
    finite_or_null,
    is_finite,
    aliased_columns,
    parse_strict_int,
)
from galecast.functions.times import epoch_seconds, in_runs
from galecast.operators.ensemble import (
    count_members,
    filter_gale_winds,
    is_ensemble_member,
)
from galecast.operators.hex_geometry import with_hex_cell
from galecast.operators.joins import filter_to_key_range

# Cells at sea have no country. Use their cell id as the join key to avoid null-key skew in the shuffle.
COUNTRY_JOIN_CONDITION = (
    "coalesce(country_id, cell_id) = country AND country_id IS NOT NULL"
)


def _with_region_code(
    cells: DataFrame, countries: DataFrame, code_column: str
) -> DataFrame:
    return cells.join(
        countries.selectExpr("country_id AS country", code_column),
        expr(COUNTRY_JOIN_CONDITION),
        "left",
    )


def aggregate_cell_exposure(exposure: DataFrame) -> DataFrame:
    """Return the mean of the finite exposures and the total row count for each cell in `exposure`."""
    valid_rows = exposure.filter("cell_id IS NOT NULL")
    return valid_rows.groupBy("cell_id").agg(
        *aliased_columns(
            exposure=f"avg({finite_or_null('exposure')})", exposure_rows="count(*)"
        )
    )


def get_exposure_points(
    cells: DataFrame, exposure: DataFrame, countries: DataFrame
) -> DataFrame:
    """Left join cells to their exposure rows and add a numeric region code."""
    joined = _with_region_code(cells, countries, "iso_n3").join(
        exposure, "cell_id", "left"
    )
    return joined.selectExpr(
        "cell_id",
        "lat AS latitude",
        "lon AS longitude",
        "exposure AS value",
        "dist_coast",
        f"{parse_strict_int('iso_n3')} AS region_id",
    )


def cell_regions(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every cell with its region code as a string."""
    joined = _with_region_code(cells, countries, "iso_n3")
    return joined.selectExpr(
        "cell_id", "lon", "lat", "dist_coast", "iso_n3 AS region_id"
    )


def get_requested_cells(
    requests: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the requested cell records per key, deduplicating repeated ids and dropping unknown ones."""
    distinct_requests = requests.select(*keys, "cell_id").distinct()
    return distinct_requests.join(cells, "cell_id").select(
        *keys, "cell_id", "lon", "lat", "dist_coast"
    )


def latest_members(members: DataFrame, run: datetime | str | None = None) -> DataFrame:
    """Return the members of a run, defaulting to the latest basetime regardless of load order."""
    run_filter = (
        col("basetime") == members.selectExpr("max(basetime)").scalar()
        if run is None
        else in_runs([run])
    )
    return members.filter(run_filter).selectExpr("*", "basetime AS latest")


def get_track_series(series: DataFrame, tracks: DataFrame) -> DataFrame:
    """Join series rows to the given tracks. Track columns replace series columns of the same name."""
    pruned_series = series.drop(*(set(tracks.columns) - {"track_id"}))
    return filter_to_key_range(pruned_series, tracks, "track_id").join(
        tracks, "track_id"
    )


def latest_intensity(
    latest_members: DataFrame,
    series: DataFrame,
    cells: DataFrame,
    exposure: DataFrame,
    countries: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the unaggregated wind values of the given members, with location, exposure and member attributes."""
    return (
        get_track_series(series.filter(f"type_id = {WIND_TYPE}"), latest_members)
        .join(_with_region_code(cells, countries, "iso_a3"), "cell_id")
        .join(exposure, "cell_id", "left")
        .withColumnRenamed("value", "intensity")
        .selectExpr(
            *("lon", "lat", "iso_a3", "valid_time", "intensity", "exposure"),
            *(
                "basetime",
                "storm_name",
                "category",
                "basin",
                "is_ensemble",
                "ensemble_no",
            ),
            *extra_columns,
        )
    )


def get_ensemble_by_name(
    members: DataFrame, storm_name: str, size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Return the regular ensemble members of the storms whose name exactly matches `storm_name`."""
    return members.filter(is_ensemble_member(size)).filter(
        col("storm_name") == storm_name
    )


def storm_impact(
    latest_members: DataFrame,
    series: DataFrame,
    cells: DataFrame,
    exposure: DataFrame,
    storm_name: str,
    size: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Compute one storm's wind impact per cell and time from a run's ensemble, for cells with exposure.

    `intensity` is the mean over the members that have a value, and `probability` is their fraction of the ensemble.
    `density` is the number of series and exposure row pairs, integer-divided by the ensemble size, so duplicates
    increase it. Both tables are aggregated before the join, which gives the same means without the join fan-out.
    """
    tracks = get_ensemble_by_name(latest_members, storm_name, size).select(
        "track_id", "ensemble_no"
    )
    winds = count_members(
        get_track_series(series.filter(f"type_id = {WIND_TYPE}"), tracks),
        ["cell_id", "valid_time"],
        n_rows=("sum", "1L"),
        n_values=("sum", f"if({is_finite('value')}, 1L, NULL)"),
        total=("sum", finite_or_null("value")),
    )
    impact = (
        winds.join(aggregate_cell_exposure(exposure), "cell_id")
        .join(cells, "cell_id")
        .selectExpr(
            "cell_id",
            "valid_time",
            f"{epoch_seconds('valid_time')} AS epoch_s",
            "total / n_values AS intensity",
            f"n_rows * exposure_rows DIV {size} AS density",
            f"n_members / {size} AS probability",
            "exposure",
            "lon",
            "lat",
        )
    )
    return with_hex_cell(impact, "map_cell")


def compute_run_impact(
    latest_members: DataFrame,
    series: DataFrame,
    cells: DataFrame,
    exposure: DataFrame,
    size: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Compute a run's mean wind, probability and exposure per storm, cell and time, including cells without exposure."""
    keys = ["sid", "storm_name", "cell_id", "valid_time"]
    tracks = latest_members.filter(is_ensemble_member(size)).select(
        "track_id", "sid", "storm_name", "ensemble_no"
    )
    return (
        count_members(
            get_track_series(filter_gale_winds(series), tracks),
            keys,
            n_rows=("sum", "1L"),
            total=("sum", "value"),
        )
        .join(cells, "cell_id")
        .join(aggregate_cell_exposure(exposure), "cell_id", "left")
        .selectExpr(
            *keys,
            f"{epoch_seconds('valid_time')} AS epoch_s",
            "lon",
            "lat",
            "total / n_rows AS intensity",
            f"n_members / {size} AS probability",
            "exposure",
        )
    )
