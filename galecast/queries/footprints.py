"""Reports that aggregate stored winds by track, by cell and across the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from galecast.operators import footprints
from galecast.operators.ensemble import filter_gale_winds
from galecast.operators.tracks import clean_points
from galecast.queries.sql_parts import POINTS_CTE, WINDS_CTE, haversine_km_sql
from galecast.sources.tables import read_tables


def _load_winds_and_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    series, *other_tables = read_tables(spark, data_dir, "wind_series", *names)
    return [filter_gale_winds(series), *other_tables]


def member_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's peak wind at every cell it affects."""
    return footprints.compute_track_footprints(*_load_winds_and_tables(spark, data_dir))


MEMBER_FOOTPRINTS_SQL = f"""
WITH {WINDS_CTE}
SELECT track_id, cell_id, max(value) AS peak_wind, first(valid_time ORDER BY value DESC, valid_time) AS peak_time,
       count(DISTINCT valid_time) AS n_times
FROM winds GROUP BY ALL
"""


def gale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods of gale-force wind per member and cell, with their duration and peak wind."""
    return footprints.find_gale_episodes(*_load_winds_and_tables(spark, data_dir))


GALE_EPISODES_SQL = f"""
WITH {WINDS_CTE},
steps AS (SELECT track_id, cell_id, valid_time, max(value) AS wind FROM winds GROUP BY ALL),
gaps AS (
    SELECT *, epoch(valid_time - lag(valid_time) OVER (PARTITION BY track_id, cell_id ORDER BY valid_time)) AS gap
    FROM steps),
spells AS (
    SELECT *, count(*) FILTER (gap > 3 * 3600) OVER (PARTITION BY track_id, cell_id ORDER BY valid_time) AS spell
    FROM gaps)
SELECT track_id, cell_id, min(valid_time) AS start_time, max(valid_time) AS end_time,
       epoch(end_time - start_time) / 3600 + 3 AS hours, max(wind) AS peak_wind
FROM spells GROUP BY track_id, cell_id, spell
"""


def gale_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radius of gale-force wind and the radius of maximum wind, per member and time."""
    winds, points, cells = _load_winds_and_tables(
        spark, data_dir, "track_points", "grid_cells"
    )
    return footprints.compute_wind_radii(winds, clean_points(points), cells)


GALE_RADIUS_SQL = f"""
WITH {WINDS_CTE}, {POINTS_CTE},
paired AS (
    SELECT track_id, valid_time, cell_id, value, {haversine_km_sql("p.", "c.")} AS km
    FROM winds JOIN points p USING (track_id, valid_time) JOIN grid_cells c USING (cell_id))
SELECT track_id, valid_time, count(DISTINCT cell_id) AS n_cells, max(km) AS gale_km, max(value) AS peak_wind,
       first(km ORDER BY value DESC, km) AS peak_km
FROM paired GROUP BY ALL
"""


def cell_hazard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often gales were forecast at each cell across the archive, along with the peak wind."""
    return footprints.compute_cell_history(
        *_load_winds_and_tables(spark, data_dir, "grid_cells")
    )


CELL_HAZARD_HISTORY_SQL = f"""
WITH {WINDS_CTE}
SELECT cell_id, count(DISTINCT (basetime, sid)) FILTER (sid IS NOT NULL) AS n_storms,
       count(DISTINCT track_id) AS n_tracks, max(value) AS peak_wind,
       first(basetime ORDER BY value DESC, basetime, sid) AS peak_basetime,
       first(sid ORDER BY value DESC, basetime, sid) AS peak_sid
FROM grid_cells LEFT JOIN winds USING (cell_id) GROUP BY cell_id
"""


def best_estimate_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one footprint per storm id from the latest deterministic forecast as of each valid time."""
    return footprints.stitch_footprints(
        *_load_winds_and_tables(spark, data_dir, "storm_members")
    )


BEST_ESTIMATE_FOOTPRINT_SQL = f"""
WITH {WINDS_CTE}, single AS (SELECT * FROM storm_members WHERE NOT is_ensemble)
SELECT m.sid, cell_id, max(value) AS peak_wind, min(valid_time) AS first_time, count(DISTINCT valid_time) AS n_times
FROM winds w JOIN single m USING (track_id)
WHERE m.basetime = (SELECT max(basetime) FROM single s WHERE s.sid = m.sid AND s.basetime <= w.valid_time)
GROUP BY ALL
"""


def approx_footprint_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells, (cell, time) pairs and tracks per storm id across the archive."""
    return footprints.estimate_distinct_counts(*_load_winds_and_tables(spark, data_dir))


def approx_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wind quantiles per storm id across the archive, for use as colour class breaks on maps."""
    return footprints.estimate_wind_quantiles(*_load_winds_and_tables(spark, data_dir))
