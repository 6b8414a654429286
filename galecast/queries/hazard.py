"""Per-cell ensemble wind hazard reports for every storm in every stored run."""

from pyspark.sql import DataFrame, SparkSession

from galecast.operators import hazard
from galecast.operators.ensemble import get_member_winds
from galecast.queries.sql_parts import (
    EXPOSURES_CTE,
    MEMBER_WINDS_CTE,
    WINDS_CTE,
    haversine_km_sql,
)
from galecast.sources.tables import read_tables


def load_member_winds_and_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Load the winds of the regular ensemble members, followed by the named tables."""
    series, members, *extra_tables = read_tables(
        spark, data_dir, "wind_series", "storm_members", *names
    )
    return [get_member_winds(series, members), *extra_tables]


def ensemble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wind, member agreement and exposure per cell and valid time."""
    return hazard.compute_cell_statistics(
        *load_member_winds_and_tables(spark, data_dir, "cell_exposure")
    )


ENSEMBLE_STATS_SQL = f"""
WITH {MEMBER_WINDS_CTE}, {EXPOSURES_CTE},
steps AS (SELECT basetime, sid, cell_id, valid_time, ensemble_no, max(value) AS wind FROM member_winds GROUP BY ALL)
SELECT basetime, sid, cell_id, valid_time, count(*) AS n_members, avg(wind) AS intensity,
       count(*) / 50 AS probability, count(*) // 50 AS density, exposure
FROM steps JOIN exposures USING (cell_id) GROUP BY ALL
"""


def wind_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's probability of gale, storm or hurricane winds at any time in a forecast."""
    return hazard.compute_level_probabilities(
        *load_member_winds_and_tables(spark, data_dir)
    )


WIND_PROBABILITIES_SQL = f"""
WITH {MEMBER_WINDS_CTE}, levels(level, wind) AS (VALUES ('gale', 17.5e0), ('storm', 25.7e0), ('hurricane', 32.9e0))
SELECT basetime, sid, cell_id, level, count(DISTINCT ensemble_no) AS n_members, n_members / 50 AS probability
FROM member_winds JOIN levels ON value > wind GROUP BY basetime, sid, cell_id, level
"""


def gale_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's earliest, median and latest gale arrival times and its warning lead time."""
    return hazard.compute_arrival_times(*load_member_winds_and_tables(spark, data_dir))


GALE_ARRIVAL_SQL = f"""
WITH {MEMBER_WINDS_CTE},
arrivals AS (SELECT basetime, sid, cell_id, ensemble_no, min(valid_time) AS arrival FROM member_winds GROUP BY ALL)
SELECT basetime, sid, cell_id, count(*) AS n_members, min(arrival) AS earliest,
       list(arrival ORDER BY arrival)[ceil(count(*) / 2)::INT] AS median, max(arrival) AS latest,
       epoch(min(arrival) - basetime) / 3600 AS warning_hours
FROM arrivals GROUP BY basetime, sid, cell_id
"""


def ensemble_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's peak wind at exceedance probabilities of 10, 50 and 90 percent."""
    return hazard.compute_peak_quantiles(*load_member_winds_and_tables(spark, data_dir))


ENSEMBLE_WIND_QUANTILES_SQL = f"""
WITH {MEMBER_WINDS_CTE},
peaks AS (
    SELECT basetime, sid, cell_id, max(value) AS peak,
           row_number() OVER (PARTITION BY basetime, sid, cell_id ORDER BY max(value) DESC) AS place
    FROM member_winds GROUP BY basetime, sid, cell_id, ensemble_no)
SELECT basetime, sid, cell_id, count(*) AS n_members, max(peak) AS worst, max(peak) FILTER (place = 5) AS wind_10,
       max(peak) FILTER (place = 25) AS wind_50, max(peak) FILTER (place = 45) AS wind_90
FROM peaks GROUP BY ALL
"""


def run_to_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each cell's gale probability since the storm's previous run."""
    return hazard.compare_with_previous_run(
        *load_member_winds_and_tables(spark, data_dir, "storm_members")
    )


RUN_TO_RUN_CHANGE_SQL = f"""
WITH {MEMBER_WINDS_CTE},
compared AS (
    SELECT basetime, sid FROM storm_members INTERSECT SELECT basetime + INTERVAL 12 HOUR, sid FROM storm_members)
SELECT c.basetime, c.sid, cell_id, count(DISTINCT ensemble_no) FILTER (w.basetime = c.basetime) AS n_now,
       count(DISTINCT ensemble_no) FILTER (w.basetime < c.basetime) AS n_before, (n_now - n_before) / 50 AS change
FROM compared c JOIN member_winds w ON w.sid = c.sid
WHERE w.basetime IN (c.basetime, c.basetime - INTERVAL 12 HOUR) AND w.valid_time >= c.basetime
GROUP BY c.basetime, c.sid, cell_id
"""


def deterministic_vs_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the ensemble's gale area the deterministic forecast covers or misses."""
    return hazard.compute_deterministic_coverage(
        *read_tables(spark, data_dir, "wind_series", "storm_members")
    )


DETERMINISTIC_VS_ENSEMBLE_SQL = f"""
WITH {WINDS_CTE},
cells AS (
    SELECT w.basetime, w.sid, cell_id, count(*) FILTER (NOT is_ensemble) > 0 AS shown,
           count(DISTINCT ensemble_no) FILTER (is_ensemble AND ensemble_no <= 50) AS n
    FROM winds w JOIN storm_members USING (track_id) GROUP BY ALL)
SELECT basetime, sid, count(*) FILTER (shown) AS n_deterministic, count(*) FILTER (n >= 25) AS n_likely,
       count(*) FILTER (n >= 1) AS n_possible, count(*) FILTER (n >= 25 AND NOT shown) AS n_missed,
       count(*) FILTER (shown AND n = 0) AS n_unsupported
FROM cells WHERE shown OR n >= 1 GROUP BY ALL
"""


def warning_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells with a gale probability of at least 10 percent into contiguous regions."""
    return hazard.find_contiguous_regions(
        *load_member_winds_and_tables(spark, data_dir, "grid_cells")
    )


WARNING_REGIONS_SQL = f"""
WITH RECURSIVE {MEMBER_WINDS_CTE},
warned AS (
    SELECT basetime, sid, cell_id, lon, lat, count(DISTINCT ensemble_no) AS n
    FROM member_winds JOIN grid_cells USING (cell_id) GROUP BY ALL HAVING n >= 5),
links AS (
    SELECT basetime, sid, a.cell_id, b.cell_id AS other FROM warned a JOIN warned b USING (basetime, sid)
    WHERE {haversine_km_sql("a.", "b.")} <= 80),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.basetime, r.sid, r.cell_id, l.other
    FROM reached r JOIN links l ON l.basetime = r.basetime AND l.sid = r.sid AND l.cell_id = r.other),
regions AS (SELECT basetime, sid, cell_id, min(other) AS region_id FROM reached GROUP BY ALL)
SELECT basetime, sid, region_id, count(*) AS n_cells, max(n) AS max_members
FROM regions JOIN warned USING (basetime, sid, cell_id) GROUP BY ALL
"""


def probability_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each storm's 10, 50 and 90 percent gale probability contour polygons for warning maps."""
    return hazard.build_contours(
        *load_member_winds_and_tables(spark, data_dir, "grid_cells")
    )
