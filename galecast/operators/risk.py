"""Asset exposure to the ensemble's gale-force winds. `winds` is the output of `ensemble.get_member_winds`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.domain import ENSEMBLE_SIZE, IMPACT_TYPE, STORM_KEY
from galecast.functions import hexid
from galecast.functions.columns import derived_columns, aliased_columns
from galecast.functions.geometry import is_valid_position
from galecast.functions.times import epoch_seconds
from galecast.operators.ensemble import (
    MEMBER_BITMASK,
    MEMBER_WORD_INDEX,
    count_members,
    filter_gale_winds,
    is_ensemble_member,
)
from galecast.operators.hazard import STORM_CELL_KEY, max_wind_per_member_step
from galecast.operators.hex_geometry import with_boundary, with_hex_cell
from galecast.operators.views import aggregate_cell_exposure, get_track_series
from galecast.operators.wind import as_series

MAP_SQUARE = {"west": "int(floor(lon))", "south": "int(floor(lat))"}


def _with_exposure_or_zero(df: DataFrame, exposure: DataFrame) -> DataFrame:
    joined = df.join(aggregate_cell_exposure(exposure), "cell_id", "left")
    return joined.selectExpr(*df.columns, "coalesce(exposure, 0D) AS exposure")


def _member_cell_exposures(winds: DataFrame, exposure: DataFrame) -> DataFrame:
    return _with_exposure_or_zero(
        winds.select(*STORM_CELL_KEY, "ensemble_no").distinct(), exposure
    )


def aggregate_impact_by_area(
    winds: DataFrame,
    areas: DataFrame,
    area_keys: Sequence[str],
    exposure: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
    **cell_aggregates: str,
) -> DataFrame:
    """Aggregate wind, probability and exposure per storm, time and map area, over the cells that have exposure.

    `areas` maps each `cell_id` to its area. A member counts once per area and a cell's exposure once however many
    members affect it, so grouping sets first aggregate both by cell and by member bitmask word. `cell_aggregates`
    are additional aggregate expressions over the distinct `cell_id` values.
    """
    group_keys = [*STORM_KEY, *area_keys, "valid_time"]
    exposed_cells = areas.select("cell_id", *area_keys).join(
        aggregate_cell_exposure(exposure), "cell_id"
    )
    return (
        max_wind_per_member_step(winds)
        .join(exposed_cells, "cell_id")
        .withColumns(derived_columns(word=MEMBER_WORD_INDEX))
        .groupingSets(
            [[*group_keys, "cell_id"], [*group_keys, "word"]],
            *group_keys,
            "cell_id",
            "word",
        )
        .agg(
            *aliased_columns(
                total="sum(wind)",
                n="count(*)",
                members=f"bit_or({MEMBER_BITMASK})",
                exposure="max(exposure)",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                intensity="sum(total) / sum(n)",
                probability=f"sum(bit_count(members)) FILTER (WHERE cell_id IS NULL) / {ensemble_size}",
                n_cells="count(cell_id)",
                exposure="sum(exposure) FILTER (WHERE cell_id IS NOT NULL)",
                **cell_aggregates,
            )
        )
    )


def aggregate_impact_by_hexagon(
    latest_members: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Aggregate a run's impact per storm, global hexagon and time, with the `boundary` and gale-affected `cell_ids`."""
    tracks = latest_members.filter(is_ensemble_member()).select(
        "track_id", *STORM_KEY, "ensemble_no"
    )
    areas = with_hex_cell(cells.filter(is_valid_position()), "map_cell")
    winds = get_track_series(filter_gale_winds(series), tracks)
    impact = aggregate_impact_by_area(
        winds,
        areas,
        ["map_cell"],
        exposure,
        cell_ids="sort_array(collect_list(cell_id))",
    )
    return with_boundary(impact, "map_cell").selectExpr(
        "sid",
        f"{hexid.format_hex('map_cell')} AS idx",
        "valid_time",
        f"{epoch_seconds('valid_time')} AS epoch_s",
        *("cell_ids", "intensity", "probability", "exposure", "boundary"),
    )


def aggregate_exposure_by_country(
    winds: DataFrame,
    cells: DataFrame,
    exposure: DataFrame,
    countries: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Return the expected and worst-member asset value exposed to gales, per storm and country."""
    return (
        _member_cell_exposures(winds, exposure)
        .join(cells.select("cell_id", "country_id"), "cell_id")
        .groupBy(*STORM_KEY, "country_id", "ensemble_no")
        .agg(*aliased_columns(total="sum(exposure)"))
        .groupBy(*STORM_KEY, "country_id")
        .agg(
            *aliased_columns(
                n_members="count(*)",
                expected_exposure=f"sum(total) / {ensemble_size}",
                worst_exposure="max(total)",
            )
        )
        .join(countries.select("country_id", "iso_a3"), "country_id")
        .select(
            *STORM_KEY,
            "country_id",
            "iso_a3",
            "n_members",
            "expected_exposure",
            "worst_exposure",
        )
    )


def compute_exceedance_curve(
    winds: DataFrame, exposure: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Rank members by descending asset value exposed to gales, with the probability of at least that exposure."""
    return (
        _member_cell_exposures(winds, exposure)
        .groupBy(*STORM_KEY, "ensemble_no")
        .agg(*aliased_columns(exposure="sum(exposure)"))
        .withColumns(
            derived_columns(
                place="row_number() OVER (PARTITION BY basetime, sid ORDER BY exposure DESC)"
            )
        )
        .selectExpr(
            *STORM_KEY, "place", "exposure", f"place / {ensemble_size} AS probability"
        )
    )


def get_top_risk_cells(
    winds: DataFrame,
    cells: DataFrame,
    exposure: DataFrame,
    ensemble_size: int = ENSEMBLE_SIZE,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` cells per storm by expected exposure (asset value times gale probability)."""
    rank_expr = "row_number() OVER (PARTITION BY basetime, sid ORDER BY expected_exposure DESC, cell_id)"
    return (
        count_members(winds, STORM_CELL_KEY)
        .join(aggregate_cell_exposure(exposure).filter("exposure > 0"), "cell_id")
        .join(cells, "cell_id")
        .withColumns(
            derived_columns(expected_exposure=f"n_members * exposure / {ensemble_size}")
        )
        .withColumns(derived_columns(place=rank_expr))
        .filter(f"place <= {int(top_n)}")
        .select(
            *STORM_KEY,
            "place",
            "cell_id",
            "lon",
            "lat",
            "n_members",
            "expected_exposure",
        )
    )


def compute_exposure_timeline(
    winds: DataFrame, exposure: DataFrame, ensemble_size: int = ENSEMBLE_SIZE
) -> DataFrame:
    """Compute the expected asset value exposed to gales at each forecast time, and at any time up to then."""
    previous_members = (
        "bit_or(members) OVER (PARTITION BY basetime, sid, cell_id, word ORDER BY valid_time"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    member_masks = (
        winds.groupBy(
            *STORM_CELL_KEY, "valid_time", *aliased_columns(word=MEMBER_WORD_INDEX)
        )
        .agg(*aliased_columns(members=f"bit_or({MEMBER_BITMASK})"))
        .withColumns(
            derived_columns(newcomers=f"members & ~coalesce({previous_members}, 0L)")
        )
    )
    return (
        _with_exposure_or_zero(member_masks, exposure)
        .groupBy(*STORM_KEY, "valid_time")
        .agg(
            *aliased_columns(
                present="sum(bit_count(members) * exposure)",
                added="sum(bit_count(newcomers) * exposure)",
            )
        )
        .selectExpr(
            *STORM_KEY,
            "valid_time",
            f"present / {ensemble_size} AS expected_now",
            f"sum(added) OVER (PARTITION BY basetime, sid ORDER BY valid_time) / {ensemble_size} AS expected_so_far",
        )
    )


def build_impact_rows(series: DataFrame, exposure: DataFrame) -> DataFrame:
    """Build impact-type series rows: a cell's asset value for every track and time with gale-force wind there."""
    asset_values = (
        aggregate_cell_exposure(exposure)
        .filter("exposure > 0")
        .selectExpr("cell_id", "exposure AS value")
    )
    return as_series(
        filter_gale_winds(series)
        .drop("value")
        .join(asset_values, "cell_id")
        .distinct(),
        IMPACT_TYPE,
    )
