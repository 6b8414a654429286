"""Reports on the stored tracks."""

from pyspark.sql import DataFrame, SparkSession

from galecast.operators import ensemble_tracks, tracks
from galecast.operators.medoids import find_medoid_tracks
from galecast.operators.polygons import with_country
from galecast.operators.scenarios import cluster_tracks, build_track_features
from galecast.queries.sql_parts import (
    MEMBER_POINTS_CTE,
    POINTS_CTE,
    containing_countries_cte,
    haversine_km_sql,
)
from galecast.sources.tables import read_tables


def load_points_and_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Load the cleaned track points, followed by the named tables."""
    points, *extra_tables = read_tables(spark, data_dir, "track_points", *names)
    return [tracks.clean_points(points), *extra_tables]


def assign_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every raw track point with at most one containing country."""
    points, countries = read_tables(spark, data_dir, "track_points", "countries")
    return with_country(
        points.select("track_id", "valid_time", "lon", "lat"), countries, ["iso_a3"]
    )


ASSIGN_COUNTRY_SQL = f"""
WITH {containing_countries_cte("track_points")}
SELECT track_id, valid_time, lon, lat, country_id, iso_a3
FROM track_points LEFT JOIN holder USING (lon, lat) LEFT JOIN countries USING (country_id)
"""


def landfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position, time and country of each member's landfalls."""
    return tracks.find_landfalls(*load_points_and_tables(spark, data_dir, "countries"))


LANDFALLS_SQL = f"""
WITH {POINTS_CTE}, {containing_countries_cte("points")},
arriving AS (
    SELECT * FROM points LEFT JOIN holder USING (lon, lat)
    QUALIFY country_id IS NOT NULL AND lag(country_id IS NULL) OVER (PARTITION BY track_id ORDER BY valid_time))
SELECT track_id, (row_number() OVER (PARTITION BY track_id ORDER BY valid_time))::INT AS landfall_no,
       valid_time, lon, lat, country_id
FROM arriving
"""


def track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance covered and forward speed at each step of every track."""
    return tracks.compute_motion(*load_points_and_tables(spark, data_dir))


TRACK_MOTION_SQL = f"""
WITH {POINTS_CTE},
steps AS (
    SELECT p.track_id, p.valid_time, if(b.lon IS NULL, 0, {haversine_km_sql("b.", "p.")}) AS step_km,
           coalesce(1000 * step_km / epoch(p.valid_time - b.valid_time), 0) AS speed_ms
    FROM points p ASOF LEFT JOIN points b ON p.track_id = b.track_id AND p.valid_time > b.valid_time)
SELECT *, sum(step_km) OVER (PARTITION BY track_id ORDER BY valid_time) AS total_km FROM steps
"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the track lines for rendering, with a tolerance of 0.1 degrees."""
    return tracks.simplify_lines(*load_points_and_tables(spark, data_dir))


def ensemble_mean_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's mean track, ensemble spread and cone of uncertainty radius."""
    return ensemble_tracks.compute_mean_track(
        ensemble_tracks.member_points(
            *load_points_and_tables(spark, data_dir, "storm_members")
        )
    )


ENSEMBLE_MEAN_TRACK_SQL = f"""
WITH {MEMBER_POINTS_CTE},
sums AS (
    SELECT basetime, sid, valid_time, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
           sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
    FROM member_points GROUP BY ALL),
means AS (
    SELECT *, degrees(atan2(y, x)) AS lon, degrees(atan2(z, sqrt(x * x + y * y))) AS lat
    FROM sums WHERE x * x + y * y + z * z > 1e-18),
distances AS (
    SELECT basetime, sid, valid_time, m.lon, m.lat, if(m.lon IS NULL, NULL, {haversine_km_sql("m.", "p.")}) AS km
    FROM member_points p LEFT JOIN means m USING (basetime, sid, valid_time))
SELECT basetime, sid, valid_time, count(*) AS n_tracks, lon, lat, avg(km) AS spread_km,
       list(km ORDER BY km)[ceil(2 * count(*) / 3)::INT] AS cone_km
FROM distances GROUP BY basetime, sid, valid_time, lon, lat
"""


def track_strike_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's strike probability (the storm's eye passing within 120 km) and closest approach."""
    points, members, cells = load_points_and_tables(
        spark, data_dir, "storm_members", "grid_cells"
    )
    return ensemble_tracks.compute_strike_probabilities(
        ensemble_tracks.member_points(points, members), cells
    )


TRACK_STRIKE_MAP_SQL = f"""
WITH {MEMBER_POINTS_CTE},
near AS (
    SELECT p.*, cell_id, {haversine_km_sql("p.", "c.")} AS km
    FROM member_points p JOIN grid_cells c ON c.lat BETWEEN p.lat - 1.1 AND p.lat + 1.1)
SELECT basetime, sid, cell_id, count(DISTINCT ensemble_no) AS n_members, n_members / 50 AS probability,
       min(valid_time) AS first_time, min(km) AS closest_km
FROM near WHERE km <= 120 GROUP BY basetime, sid, cell_id
"""


def representative_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each storm's representative track: the medoid, with the lowest mean distance to the other members."""
    return find_medoid_tracks(*load_points_and_tables(spark, data_dir, "storm_members"))


REPRESENTATIVE_MEMBER_SQL = f"""
WITH {MEMBER_POINTS_CTE},
scores AS (
    SELECT basetime, sid, a.track_id, avg({haversine_km_sql("a.", "b.")}) AS score_km
    FROM member_points a JOIN member_points b USING (basetime, sid, valid_time)
    WHERE a.track_id != b.track_id GROUP BY ALL),
tied AS (
    SELECT *, count(*) OVER (PARTITION BY basetime, sid) AS n_tracks FROM scores
    QUALIFY score_km <= min(score_km) OVER (PARTITION BY basetime, sid) + 1e-6)
SELECT * FROM tied QUALIFY track_id = min(track_id) OVER (PARTITION BY basetime, sid)
"""


def track_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track errors by lead time, measured against the initial positions of later runs."""
    errors = ensemble_tracks.compute_position_errors(
        *load_points_and_tables(spark, data_dir, "storm_members")
    )
    return ensemble_tracks.aggregate_errors_by_lead(errors)


POSITION_ERRORS_SQL = f"""
WITH {MEMBER_POINTS_CTE},
analyses AS (
    SELECT sid, valid_time, lon, lat FROM points JOIN storm_members USING (track_id)
    WHERE NOT is_ensemble AND valid_time = basetime
    QUALIFY track_id = min(track_id) OVER (PARTITION BY sid, valid_time))
SELECT basetime, sid, valid_time, track_id, epoch(valid_time - basetime) / 3600 AS lead_hours,
       {haversine_km_sql("p.", "a.")} AS error_km
FROM member_points p JOIN analyses a USING (sid, valid_time) WHERE valid_time > basetime
"""

TRACK_ERROR_BY_LEAD_SQL = f"""
SELECT basetime, sid, valid_time, lead_hours, count(*) AS n_tracks, avg(error_km) AS mean_error_km,
       max(error_km) AS max_error_km
FROM ({POSITION_ERRORS_SQL}) GROUP BY ALL
"""


def track_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each storm's member tracks into at most three scenarios as a summary of ensemble uncertainty."""
    return cluster_tracks(
        build_track_features(
            *read_tables(spark, data_dir, "track_points", "storm_members")
        )
    )
