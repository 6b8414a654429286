"""Ensemble wind probability, intensity and arrival time per storm and cell.

`winds` is the output of `ensemble.get_member_winds`. Members are deduplicated by ensemble number, so duplicate rows and
members loaded twice do not inflate probabilities. Arrays hold one value per member and are bounded by the ensemble size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, STORM_KEY, WIND_THRESHOLDS
from galecast.functions.columns import (
    derived_columns,
    double_literal,
    is_finite,
    aliased_columns,
    named_struct,
)
from galecast.functions.geometry import unit_vector, within_km
from galecast.functions.times import hours_between, add_hours
from galecast.operators.components import with_component
from galecast.operators.ensemble import (
    count_members,
    filter_gale_winds,
    is_ensemble_member,
)
from galecast.operators.joins import (
    BALANCED_SALT_COUNT,
    broadcast_if_small,
    salted_semi_join,
)
from galecast.operators.outlines import polygonize_spans
from galecast.operators.rasters import SquareGrid
from galecast.operators.tiles import tiling_for_radius
from galecast.operators.views import aggregate_cell_exposure
from galecast.sources.scratch import materialize

STORM_CELL_KEY = [*STORM_KEY, "cell_id"]


def max_wind_per_member_step(winds: DataFrame) -> DataFrame:
    """Return each member's maximum `wind` per storm, cell and time."""
    return winds.groupBy(*STORM_CELL_KEY, "valid_time", "ensemble_no").agg(
        *aliased_columns(wind="max(value)")
    )


def compute_cell_statistics(
    winds: DataFrame, exposure: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Compute mean wind and gale probability per time for cells with exposure. The mean excludes members without gale."""
    return (
        max_wind_per_member_step(winds)
        .groupBy(*STORM_CELL_KEY, "valid_time")
        .agg(*aliased_columns(n_members="count(*)", intensity="avg(wind)"))
        .join(aggregate_cell_exposure(exposure), "cell_id")
        .selectExpr(
            *STORM_CELL_KEY,
            "valid_time",
            "n_members",
            "intensity",
            f"n_members / {ensemble_size} AS probability",
            f"n_members DIV {ensemble_size} AS density",
            "exposure",
        )
    )


def compute_level_probabilities(
    winds: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Compute each cell's probability of exceeding each warning level at any forecast time, omitting zeros."""
    counts = count_members(
        winds,
        STORM_CELL_KEY,
        {
            level: f"value > {double_literal(threshold)}"
            for level, threshold in WIND_THRESHOLDS.items()
        },
    )
    return (
        counts.unpivot(STORM_CELL_KEY, list(WIND_THRESHOLDS), "level", "n_members")
        .filter("n_members > 0")
        .selectExpr("*", f"n_members / {ensemble_size} AS probability")
    )


def compute_arrival_times(winds: DataFrame) -> DataFrame:
    """Compute the earliest, lower median and latest gale arrival time across members, per storm and cell."""
    return (
        winds.groupBy(*STORM_CELL_KEY, "ensemble_no")
        .agg(*aliased_columns(arrival="min(valid_time)"))
        .groupBy(*STORM_CELL_KEY)
        .agg(
            *aliased_columns(
                n_members="count(*)", arrivals="sort_array(collect_list(arrival))"
            )
        )
        .selectExpr(
            *STORM_CELL_KEY,
            "n_members",
            "arrivals[0] AS earliest",
            "arrivals[int((n_members - 1) DIV 2)] AS median",
            "element_at(arrivals, -1) AS latest",
            f"{hours_between('basetime', 'arrivals[0]')} AS warning_hours",
        )
    )


def compute_peak_quantiles(
    winds: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
    percents: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute each cell's peak wind at each exceedance probability, or null if too few members forecast gale there."""
    quantiles = (
        f"try_element_at(peaks, {math.ceil(ensemble_size * percent / 100)}) AS wind_{percent}"
        for percent in percents
    )
    return (
        winds.groupBy(*STORM_CELL_KEY, "ensemble_no")
        .agg(*aliased_columns(peak="max(value)"))
        .groupBy(*STORM_CELL_KEY)
        .agg(
            *aliased_columns(
                n_members="count(*)", peaks="sort_array(collect_list(peak), false)"
            )
        )
        .selectExpr(*STORM_CELL_KEY, "n_members", "peaks[0] AS worst", *quantiles)
    )


def compare_with_previous_run(
    winds: DataFrame,
    members: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
    run_interval_hours: int = 12,
) -> DataFrame:
    """Compute the change in each cell's gale probability between consecutive runs, from the later run's base time on.

    A single aggregation counts each run as both the current and the previous run, so the winds are scanned once.
    """
    next_run = add_hours("basetime", run_interval_hours)
    storms = members.select(*STORM_KEY).distinct()
    storms_with_previous_run = storms.join(
        storms.selectExpr(f"{next_run} AS basetime", "sid"), STORM_KEY, "left_semi"
    )
    counts = count_members(
        winds,
        STORM_CELL_KEY,
        {"own": "valid_time >= basetime", "left_over": f"valid_time >= {next_run}"},
    )
    as_current_run = named_struct(basetime="basetime", n_now="own", n_before="0L")
    as_previous_run = named_struct(basetime=next_run, n_now="0L", n_before="left_over")
    return (
        counts.selectExpr(
            "sid", "cell_id", f"inline(array({as_current_run}, {as_previous_run}))"
        )
        .filter("n_now + n_before > 0")
        .join(storms_with_previous_run, STORM_KEY, "left_semi")
        .groupBy(*STORM_CELL_KEY)
        .agg(*aliased_columns(n_now="sum(n_now)", n_before="sum(n_before)"))
        .selectExpr("*", f"(n_now - n_before) / {ensemble_size} AS change")
    )


def compute_deterministic_coverage(
    series: DataFrame, members: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Compare each storm's deterministic gale cells with those where the ensemble rates gale as likely or possible."""
    tracks = members.filter(
        f"NOT is_ensemble OR {is_ensemble_member(ensemble_size)}"
    ).select("track_id", "is_ensemble", "ensemble_no")
    winds = filter_gale_winds(series).join(tracks, "track_id")
    is_likely = f"2 * n_members >= {ensemble_size}"
    return (
        count_members(
            winds,
            STORM_CELL_KEY,
            {"n_members": "is_ensemble"},
            is_shown=("max", "NOT is_ensemble"),
        )
        .groupBy(*STORM_KEY)
        .agg(
            *aliased_columns(
                n_deterministic="count_if(is_shown)",
                n_likely=f"count_if({is_likely})",
                n_possible="count_if(n_members > 0)",
                n_missed=f"count_if({is_likely} AND NOT is_shown)",
                n_unsupported="count_if(is_shown AND n_members = 0)",
            )
        )
    )


def _count_gale_members(winds: DataFrame, cells: DataFrame) -> DataFrame:
    valid_cells = cells.filter(f"{is_finite('lon')} AND lat BETWEEN -90 AND 90").select(
        "cell_id", "lon", "lat"
    )
    return count_members(winds, STORM_CELL_KEY).join(valid_cells, "cell_id")


def find_contiguous_regions(
    winds: DataFrame, cells: DataFrame, min_members: int = 5, link_km: float = 80.0
) -> DataFrame:
    """Find connected components of cells with gale in at least `min_members` members, linking cells within `link_km`.

    Tiles are small enough that all cells in a tile are connected, so tiles serve as the graph nodes. A semi join
    stops at a cell's first match in each nearby tile, so cell pairs are never materialized. Skewed tiles are salted.
    """
    tiling = tiling_for_radius(link_km, tiles_per_radius=1.42)
    qualifying_cells = _count_gale_members(winds, cells).filter(
        f"n_members >= {min_members}"
    )
    tiled_cells = materialize(
        qualifying_cells.withColumns(derived_columns(home=tiling.tile()))
    )
    probes = tiling.cover_discs(
        tiled_cells.withColumns(derived_columns(**unit_vector("own_"))),
        double_literal(link_km),
    ).filter("tile > home")
    candidates = tiled_cells.select(
        *STORM_KEY, *aliased_columns(tile="home", **unit_vector("their_"))
    )
    join_keys = [*STORM_KEY, "tile"]
    salt_counts = broadcast_if_small(
        candidates.groupBy(*join_keys).agg(*aliased_columns(lanes=BALANCED_SALT_COUNT))
    )
    is_near = within_km("own_", "their_", link_km)
    matched = salted_semi_join(
        probes.join(salt_counts, join_keys),
        candidates.join(salt_counts, join_keys),
        join_keys,
        is_near,
    )
    edges = matched.selectExpr(*STORM_KEY, "home AS a", "tile AS b")
    return (
        with_component(tiled_cells, "home", edges, STORM_KEY)
        .groupBy(*STORM_KEY, "component")
        .agg(
            *aliased_columns(
                region_id="min(cell_id)",
                n_cells="count(*)",
                max_members="max(n_members)",
            )
        )
        .drop("component")
    )


def build_contours(
    winds: DataFrame,
    cells: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
    percents: Sequence[int] = (10, 50, 90),
    grid: SquareGrid = SquareGrid(2),
) -> DataFrame:
    """Build `polygons` per storm and `percent` around the grid squares where any cell reaches that gale probability.

    Contours contain every qualifying cell, and higher-probability contours nest inside lower ones. Grid squares
    should be at least as large as the maximum cell spacing, otherwise the contours become fragmented.
    """
    square = grid.square_at()
    spans = (
        _count_gale_members(winds, cells)
        .groupBy(
            *STORM_KEY, *aliased_columns(row=square["px_row"], first=square["px_col"])
        )
        .agg(*aliased_columns(n_members="max(n_members)"))
        .selectExpr(
            "*",
            "first AS last",
            f"explode(array({', '.join(map(str, percents))})) AS percent",
        )
        .filter(f"100 * n_members >= percent * {ensemble_size}")
    )
    return polygonize_spans(spans, [*STORM_KEY, "percent"], grid.columns)
