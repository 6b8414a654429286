"""Queries for the store's views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import ENSEMBLE_SIZE, STORM_KEY
from galecast.operators import views
from galecast.plans.catalog import CATALOG_TABLES, latest_run, open_catalog
from galecast.queries.sql_parts import LATEST_MEMBERS_CTE
from galecast.sources.tables import open_tables, read_table, read_tables

DEFAULT_STORM_NAME = "zinvoreth"


def storm_impact(
    spark: SparkSession,
    data_dir: str,
    storm_name: str = DEFAULT_STORM_NAME,
    run: datetime | str | None = None,
    ensemble_size: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Aggregate a storm's latest ensemble wind forecast by exposed cell and valid time."""
    inputs = latest_run(
        open_tables(spark, data_dir), run, "grid_cells", "cell_exposure"
    )
    return views.storm_impact(*inputs, storm_name, ensemble_size)


# Omits `map_cell`, whose numbering is specific to this library.
STORM_IMPACT_SQL = f"""
WITH {LATEST_MEMBERS_CTE}
SELECT cell_id, valid_time, epoch(valid_time) AS epoch_s, avg(value) FILTER (isfinite(value)) AS intensity,
       count(*) // 50 AS density, count(DISTINCT ensemble_no) / 50 AS probability,
       avg(exposure) FILTER (isfinite(exposure)) AS exposure, lon, lat
FROM latest JOIN wind_series USING (track_id) JOIN cell_exposure USING (cell_id) JOIN grid_cells USING (cell_id)
WHERE storm_name = '{DEFAULT_STORM_NAME}' AND is_ensemble AND ensemble_no <= 50 AND type_id = 1
GROUP BY cell_id, valid_time, lon, lat
"""


def latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all member tracks of the latest run."""
    return views.latest_members(read_table(spark, data_dir, "storm_members"))


LATEST_MEMBERS_SQL = (
    f"WITH {LATEST_MEMBERS_CTE} SELECT *, basetime AS latest FROM latest"
)


def latest_intensity(
    spark: SparkSession, data_dir: str, run: datetime | str | None = None
) -> DataFrame:
    """Return the latest run's wind values, enriched with position, country, exposure and member attributes."""
    inputs = latest_run(
        open_tables(spark, data_dir), run, "grid_cells", "cell_exposure", "countries"
    )
    return views.latest_intensity(*inputs)


LATEST_INTENSITY_SQL = f"""
WITH {LATEST_MEMBERS_CTE}
SELECT lon, lat, iso_a3, valid_time, value AS intensity, exposure,
       latest.basetime, storm_name, category, basin, is_ensemble, ensemble_no
FROM latest JOIN wind_series USING (track_id) JOIN grid_cells USING (cell_id)
LEFT JOIN cell_exposure USING (cell_id) LEFT JOIN countries USING (country_id)
WHERE type_id = 1
"""


def exposure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's exposure, distance to coast and numeric region code in the format impact models expect."""
    return views.get_exposure_points(
        *read_tables(spark, data_dir, "grid_cells", "cell_exposure", "countries")
    )


EXPOSURE_POINTS_SQL = """
SELECT cell_id, lat AS latitude, lon AS longitude, exposure AS value, dist_coast,
       CASE WHEN regexp_full_match(iso_n3, ' *[+-]?[0-9]+ *') THEN try_cast(iso_n3 AS INT) END AS region_id
FROM grid_cells LEFT JOIN cell_exposure USING (cell_id) LEFT JOIN countries USING (country_id)
"""


def cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's position, distance to coast and string region code."""
    return views.cell_regions(*read_tables(spark, data_dir, "grid_cells", "countries"))


CELL_REGIONS_SQL = """
SELECT cell_id, lon, lat, dist_coast, iso_n3 AS region_id FROM grid_cells LEFT JOIN countries USING (country_id)
"""


def fetch_cells_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells referenced by each storm's staged rows."""
    return views.get_requested_cells(
        *read_tables(spark, data_dir, "series_staging", "grid_cells"), STORM_KEY
    )


FETCH_CELLS_BY_ID_SQL = """
SELECT DISTINCT basetime, sid, cell_id, lon, lat, dist_coast FROM series_staging JOIN grid_cells USING (cell_id)
"""


def catalog_setup(
    spark: SparkSession, data_dir: str, storm_name: str = DEFAULT_STORM_NAME
) -> DataFrame:
    """Register the tables and views in the catalog, and list them with their row counts as seen by a SQL client."""
    kinds_by_name = open_catalog(open_tables(spark, data_dir), storm_name)
    count_queries = (
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS n_rows FROM {name}"
        for name, kind in kinds_by_name.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


_VIEWS_SQL = {
    "exposure_points": EXPOSURE_POINTS_SQL,
    "cell_regions": CELL_REGIONS_SQL,
    "latest_members": LATEST_MEMBERS_SQL,
    "latest_intensity": LATEST_INTENSITY_SQL,
    "storm_impact": STORM_IMPACT_SQL,
}
CATALOG_SETUP_SQL = "\nUNION ALL ".join(
    [
        f"SELECT '{name}' AS name, 'table' AS kind, count(*) AS n_rows FROM {name}"
        for name in CATALOG_TABLES
    ]
    + [
        f"SELECT '{name}', 'view', count(*) FROM ({sql})"
        for name, sql in _VIEWS_SQL.items()
    ]
)
