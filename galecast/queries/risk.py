"""Reports on the asset value exposed to gale-force winds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import STORM_KEY
from galecast.functions import hexid
from galecast.functions.columns import derived_columns
from galecast.operators import risk
from galecast.operators.ensemble import filter_gale_winds
from galecast.operators.hex_geometry import with_centre, with_hex_cell
from galecast.operators.views import get_ensemble_by_name, get_track_series
from galecast.plans.catalog import latest_run
from galecast.queries.hazard import load_member_winds_and_tables
from galecast.queries.sql_parts import EXPOSURES_CTE, MEMBER_WINDS_CTE
from galecast.queries.views import DEFAULT_STORM_NAME
from galecast.sources.tables import open_tables

_MEMBER_CELLS = f"""{MEMBER_WINDS_CTE}, {EXPOSURES_CTE},
member_cells AS (
    SELECT basetime, sid, ensemble_no, cell_id, coalesce(exposure, 0) AS exposure, min(valid_time) AS arrival
    FROM member_winds LEFT JOIN exposures USING (cell_id) GROUP BY ALL)"""


def impact_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind, member agreement and exposure to a one-degree grid to avoid overplotting on maps."""
    winds, cells, exposure = load_member_winds_and_tables(
        spark, data_dir, "grid_cells", "cell_exposure"
    )
    return risk.aggregate_impact_by_area(
        winds,
        cells.withColumns(derived_columns(**risk.MAP_SQUARE)),
        list(risk.MAP_SQUARE),
        exposure,
    )


IMPACT_BY_MAP_CELL_SQL = f"""
WITH {MEMBER_WINDS_CTE}, {EXPOSURES_CTE},
steps AS (
    SELECT basetime, sid, cell_id, valid_time, ensemble_no, max(value) AS wind,
           row_number() OVER (PARTITION BY basetime, sid, cell_id, valid_time) = 1 AS stands_for_cell
    FROM member_winds GROUP BY basetime, sid, cell_id, valid_time, ensemble_no)
SELECT basetime, sid, floor(lon)::INT AS west, floor(lat)::INT AS south, valid_time, avg(wind) AS intensity,
       count(DISTINCT ensemble_no) / 50 AS probability, count(DISTINCT cell_id) AS n_cells,
       sum(exposure) FILTER (stands_for_cell) AS exposure
FROM steps JOIN grid_cells USING (cell_id) JOIN exposures USING (cell_id) GROUP BY ALL
"""


def impact_by_hex_cell(
    spark: SparkSession,
    data_dir: str,
    storm_name: str = DEFAULT_STORM_NAME,
    run: datetime | str | None = None,
) -> DataFrame:
    """Aggregate one storm's latest wind, member agreement and exposure by global hexagon and valid time."""
    latest_members, series, cells, exposure = latest_run(
        open_tables(spark, data_dir), run, "grid_cells", "cell_exposure"
    )
    tracks = get_ensemble_by_name(latest_members, storm_name).select(
        "track_id", *STORM_KEY, "ensemble_no"
    )
    impact = risk.aggregate_impact_by_area(
        get_track_series(filter_gale_winds(series), tracks),
        with_hex_cell(cells, "map_cell"),
        ["map_cell"],
        exposure,
    )
    return with_centre(
        impact.withColumns(derived_columns(idx=hexid.format_hex("map_cell"))),
        "map_cell",
    )


def country_exposure_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected and worst-case gale exposure per storm and country."""
    return risk.aggregate_exposure_by_country(
        *load_member_winds_and_tables(
            spark, data_dir, "grid_cells", "cell_exposure", "countries"
        )
    )


COUNTRY_EXPOSURE_AT_RISK_SQL = f"""
WITH {_MEMBER_CELLS},
totals AS (
    SELECT basetime, sid, country_id, iso_a3, ensemble_no, sum(exposure) AS total
    FROM member_cells JOIN grid_cells USING (cell_id) JOIN countries USING (country_id) GROUP BY ALL)
SELECT basetime, sid, country_id, iso_a3, count(*) AS n_members, sum(total) / 50 AS expected_exposure,
       max(total) AS worst_exposure
FROM totals GROUP BY ALL
"""


def exposure_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's exceedance curve: the probability that gale exposure is at least a given value."""
    return risk.compute_exceedance_curve(
        *load_member_winds_and_tables(spark, data_dir, "cell_exposure")
    )


EXPOSURE_EXCEEDANCE_SQL = f"""
WITH {_MEMBER_CELLS},
totals AS (SELECT basetime, sid, ensemble_no, sum(exposure) AS total FROM member_cells GROUP BY ALL)
SELECT basetime, sid, (row_number() OVER (PARTITION BY basetime, sid ORDER BY total DESC))::INT AS place,
       total AS exposure, place / 50 AS probability
FROM totals
"""


def top_cells_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's top ten cells by expected exposure (gale probability times asset value)."""
    return risk.get_top_risk_cells(
        *load_member_winds_and_tables(spark, data_dir, "grid_cells", "cell_exposure")
    )


TOP_CELLS_AT_RISK_SQL = f"""
WITH {_MEMBER_CELLS},
candidates AS (
    SELECT basetime, sid, cell_id, lon, lat, count(*) AS n_members, count(*) * max(exposure) / 50 AS expected_exposure
    FROM member_cells JOIN grid_cells USING (cell_id) WHERE exposure > 0 GROUP BY ALL)
SELECT basetime, sid,
       (row_number() OVER (PARTITION BY basetime, sid ORDER BY expected_exposure DESC, cell_id))::INT AS place,
       cell_id, lon, lat, n_members, expected_exposure
FROM candidates QUALIFY place <= 10
"""


def exposure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-step and cumulative expected gale exposure of each forecast."""
    return risk.compute_exposure_timeline(
        *load_member_winds_and_tables(spark, data_dir, "cell_exposure")
    )


EXPOSURE_TIMELINE_SQL = f"""
WITH {_MEMBER_CELLS},
steps AS (
    SELECT basetime, sid, valid_time, sum(coalesce(exposure, 0)) / 50 AS expected_now
    FROM (SELECT DISTINCT basetime, sid, valid_time, ensemble_no, cell_id FROM member_winds)
    LEFT JOIN exposures USING (cell_id) GROUP BY ALL)
SELECT basetime, sid, valid_time, expected_now, sum(exposure) / 50 AS expected_so_far
FROM steps JOIN member_cells USING (basetime, sid) WHERE arrival <= valid_time GROUP BY ALL
"""
