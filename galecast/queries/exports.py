"""Exports for map and BI tools. Each is written to a store (a scratch store by default), then read back and returned."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from galecast.functions.columns import derived_columns
from galecast.functions.geotext import wkt_position
from galecast.operators.ensemble import filter_gale_winds
from galecast.operators.footprints import compute_square_footprints
from galecast.operators.tracks import clean_points, build_track_lines
from galecast.plans.exports import (
    export_geojson,
    export_impact,
    export_impact_map,
    points_as_wkt,
    through_csv,
)
from galecast.queries.sql_parts import (
    EXPOSURES_CTE,
    LATEST_MEMBERS_CTE,
    POINTS_CTE,
    WINDS_CTE,
)
from galecast.sources.geojson import read_features
from galecast.sources.scratch import scratch_folder
from galecast.sources.store import Store
from galecast.sources.tables import open_tables, read_table, read_tables


def _get_export_store(spark: SparkSession, export_store: str | None) -> Store:
    return Store(spark, export_store or scratch_folder(spark, "exports"))


def export_impact_csv(
    spark: SparkSession, data_dir: str, export_store: str | None = None
) -> DataFrame:
    """Export the latest run's wind intensity, probability and exposure as CSV, with one folder per storm."""
    return export_impact(
        _get_export_store(spark, export_store), open_tables(spark, data_dir)
    )


EXPORT_IMPACT_CSV_SQL = f"""
WITH {LATEST_MEMBERS_CTE}, {WINDS_CTE}, {EXPOSURES_CTE}
SELECT latest.sid, storm_name, cell_id, valid_time, epoch(valid_time) AS epoch_s, lon, lat, avg(value) AS intensity,
       count(DISTINCT ensemble_no) / 50 AS probability, exposure
FROM latest JOIN winds USING (track_id) JOIN grid_cells USING (cell_id) LEFT JOIN exposures USING (cell_id)
WHERE is_ensemble AND ensemble_no <= 50 GROUP BY ALL
"""


def export_impact_geojson(
    spark: SparkSession,
    data_dir: str,
    export_store: str | None = None,
    run: datetime | str | None = None,
    storm_name: str | None = None,
) -> DataFrame:
    """Export a run's impact (the latest by default) as GeoJSON hexagons, with one folder per storm."""
    return export_impact_map(
        _get_export_store(spark, export_store),
        open_tables(spark, data_dir),
        run,
        storm_name,
    )


def export_footprint_geojson(
    spark: SparkSession, data_dir: str, export_store: str | None = None
) -> DataFrame:
    """Export each storm's peak wind per one-degree square as GeoJSON polygons, with one folder per run."""
    series, cells = read_tables(spark, data_dir, "wind_series", "grid_cells")
    squares = compute_square_footprints(filter_gale_winds(series), cells)
    return read_features(
        spark,
        export_geojson(_get_export_store(spark, export_store), "footprints", squares),
        squares.schema,
    )


FOOTPRINT_PROPERTIES_SQL = f"""
WITH {WINDS_CTE}
SELECT basetime, sid, floor(lon)::INT AS west, floor(lat)::INT AS south, max(value) AS peak_wind,
       count(DISTINCT track_id) AS n_tracks
FROM winds JOIN grid_cells USING (cell_id) GROUP BY ALL
"""


def export_track_geojson(
    spark: SparkSession, data_dir: str, export_store: str | None = None
) -> DataFrame:
    """Export one time-ordered GeoJSON line per member for spaghetti plots, with one folder per run."""
    points, members = read_tables(spark, data_dir, "track_points", "storm_members")
    member_attributes = members.select(
        "track_id", "basetime", "sid", "storm_name", "ensemble_no"
    )
    tracks = member_attributes.join(build_track_lines(clean_points(points)), "track_id")
    properties_schema = tracks.drop("basetime", "line").schema
    folder = export_geojson(
        _get_export_store(spark, export_store),
        "tracks",
        tracks,
        properties_schema.names,
    )
    return read_features(spark, folder, properties_schema)


TRACK_PROPERTIES_SQL = f"""
WITH {POINTS_CTE}
SELECT track_id, sid, storm_name, ensemble_no, count(*) AS n_points, min(valid_time) AS start_time,
       max(valid_time) AS end_time
FROM storm_members JOIN points USING (track_id) GROUP BY ALL HAVING n_points >= 2
"""


def track_points_wkt(
    spark: SparkSession, data_dir: str, export_store: str | None = None
) -> DataFrame:
    """Export track points as WKT for spatial tools, and parse the coordinates back from the written files."""
    points = points_as_wkt(read_table(spark, data_dir, "track_points"))
    return through_csv(
        _get_export_store(spark, export_store), "points", points
    ).withColumns(derived_columns(**wkt_position("wkt")))


FINITE_POSITIONS_SQL = """
SELECT track_id, valid_time, if(isfinite(p.lon) AND isfinite(p.lat), p.lon, NULL) AS lon,
       if(isfinite(p.lon) AND isfinite(p.lat), p.lat, NULL) AS lat
FROM track_points p
"""
