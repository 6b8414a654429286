"""Data quality audits of the store and dry runs of its maintenance jobs."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import EARTH_RADIUS_KM, IMPACT_TYPE, STORM_KEY
from galecast.functions.columns import finite_or_null, is_finite, aliased_columns
from galecast.functions.times import in_runs
from galecast.operators.footprints import build_series_manifest
from galecast.operators.quality import (
    audit_duplicate_keys,
    union_with_label,
    find_orphan_keys,
)
from galecast.operators.views import aggregate_cell_exposure, latest_members
from galecast.plans.archive import archive_series, read_archive
from galecast.plans.series_index import index_series, lookup_series, series_near
from galecast.plans.staging import (
    derive_impacts,
    merge_staging,
    parents_of,
    promote,
    storm_counts,
)
from galecast.plans.track_loads import remove_double_loads, with_child_counts
from galecast.queries.sql_parts import (
    EXPOSURES_CTE,
    IS_ORPHAN,
    LATEST_MEMBERS_CTE,
    WINDS_CTE,
)
from galecast.schemas import FOREIGN_KEYS, NATURAL_KEYS, PARENT_TABLES
from galecast.sources.scratch import scratch_folder
from galecast.sources.tables import Tables, open_tables, create_scratch_store
from galecast.sources.workspace import Workspace

_STAGING_TABLES = (
    "series_staging",
    "wind_series",
    "grid_cells",
    "storm_members",
    "series_types",
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row, in both the store and staging."""
    tables = open_tables(spark, data_dir)
    orphans = {
        child: find_orphan_keys(tables.read(child), parents_of(tables, child))
        for child in FOREIGN_KEYS
    }
    return union_with_label("child_table", orphans)


ORPHAN_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id, count(*) AS n_rows
    FROM {child} ANTI JOIN {PARENT_TABLES[column]} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, columns in FOREIGN_KEYS.items()
    for column in columns
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate natural keys, which inflate counts, distinguishing exact duplicates from conflicting rows."""
    tables = open_tables(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: audit_duplicate_keys(tables.read(name), key)
            for name, key in NATURAL_KEYS.items()
        },
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, count(*) AS n_repeated_keys,
           coalesce(sum(n - 1), 0)::BIGINT AS n_surplus_rows, count(*) FILTER (variants > 1) AS n_conflicting_keys
    FROM (SELECT count(*) AS n, count(DISTINCT whole_row) AS variants FROM {name} whole_row
          WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)} GROUP BY {", ".join(key)} HAVING n > 1)"""
    for name, key in NATURAL_KEYS.items()
)


def promote_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a staging promotion's outcome per storm. Each run is promoted in full or blocked by its orphan rows."""
    store = create_scratch_store(open_tables(spark, data_dir), *_STAGING_TABLES)
    staged = store.read("series_staging")
    blocked_runs = promote(store, catch_up=False).blocked
    snapshot_after = store.snapshot()
    counts = storm_counts(
        n_staged=staged,
        n_orphans=snapshot_after.read("staging_orphans"),
        n_stored=snapshot_after.read("wind_series"),
        n_left=snapshot_after.read("series_staging"),
    )
    status_expr = f"CASE WHEN n_staged = 0 THEN 'untouched' WHEN {in_runs(blocked_runs)} THEN 'blocked' ELSE 'promoted' END"
    return counts.selectExpr(
        *STORM_KEY,
        f"{status_expr} AS status",
        "n_staged",
        "n_orphans",
        "n_stored",
        "n_left",
    )


PROMOTE_STAGING_SQL = f"""
WITH staged AS (
    SELECT basetime, sid, count(*) AS n_staged, count(*) FILTER ({IS_ORPHAN}) AS n_orphans
    FROM series_staging GROUP BY basetime, sid),
judged AS (SELECT *, sum(n_orphans) OVER (PARTITION BY basetime) > 0 AS blocked FROM staged),
held AS (SELECT basetime, sid, count(*) AS n FROM wind_series GROUP BY ALL)
SELECT basetime, sid, CASE blocked WHEN true THEN 'blocked' WHEN false THEN 'promoted' ELSE 'untouched' END AS status,
       coalesce(n_staged, 0) AS n_staged, coalesce(n_orphans, 0) AS n_orphans,
       coalesce(n, 0) + if(NOT blocked, n_staged, 0) AS n_stored, if(blocked, n_staged, 0) AS n_left
FROM judged FULL JOIN held USING (basetime, sid)
"""


def _get_most_exposed_cells(tables: Tables) -> DataFrame:
    """Return the cell with the highest finite exposure in each country, breaking ties by lowest `cell_id`."""
    cells_with_exposure = (
        tables.read("cell_exposure")
        .filter(is_finite("exposure"))
        .join(tables.read("grid_cells"), "cell_id")
    )
    by_country = cells_with_exposure.filter("country_id IS NOT NULL").groupBy(
        "country_id"
    )
    top_cells = by_country.agg(
        *aliased_columns(cell="min(struct(-exposure, cell_id, lon, lat))")
    )
    return top_cells.select("country_id", "cell.cell_id", "cell.lon", "cell.lat")


def series_lookup(
    spark: SparkSession,
    data_dir: str,
    cell_ids: list[int] | None = None,
    track_ids: list[int] | None = None,
) -> DataFrame:
    """Look up the full time series of the given cells and tracks in the live table right after a promotion.

    Defaults to each country's most exposed cell and the deterministic tracks of the latest run.
    """
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, *_STAGING_TABLES)
    promote(store)
    snapshot = store.snapshot()
    if cell_ids is None:
        cell_ids = _get_most_exposed_cells(tables)
    if track_ids is None:
        track_ids = latest_members(snapshot.read("storm_members")).filter(
            "NOT is_ensemble"
        )
    series_by_request = {
        "cell": lookup_series(snapshot, "cell_id", cell_ids),
        "track": lookup_series(snapshot, "track_id", track_ids),
    }
    return union_with_label("request", series_by_request)


SERIES_LOOKUP_SQL = f"""
WITH {LATEST_MEMBERS_CTE},
live AS (
    FROM wind_series
    UNION ALL FROM series_staging WHERE basetime NOT IN (SELECT basetime FROM series_staging WHERE {IS_ORPHAN})),
places AS (
    SELECT first(cell_id ORDER BY exposure DESC, cell_id) AS cell_id FROM grid_cells JOIN cell_exposure USING (cell_id)
    WHERE country_id IS NOT NULL AND isfinite(exposure) GROUP BY country_id)
SELECT 'cell' AS request, * FROM live SEMI JOIN places USING (cell_id)
UNION ALL SELECT 'track', * FROM live WHERE track_id IN (SELECT track_id FROM latest WHERE NOT is_ensemble)
"""


def series_near_places(
    spark: SparkSession,
    data_dir: str,
    places: list[tuple[str, float, float]] | None = None,
    km: float = 50,
) -> DataFrame:
    """Look up the full time series of all cells within `km` of each place in the clustered live table.

    Each place is a (name, lon, lat) tuple. Defaults to each country's most exposed cell, named by country id.
    """
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "wind_series", "grid_cells")
    index_series(store)
    if places is None:
        places_df = _get_most_exposed_cells(tables).selectExpr(
            "string(country_id) AS place", "lon", "lat"
        )
    else:
        place_rows = [(name, float(lon), float(lat)) for name, lon, lat in places]
        places_df = spark.createDataFrame(
            place_rows, "place string, lon double, lat double"
        )
    return series_near(store.snapshot(), places_df, km)


SERIES_NEAR_PLACES_SQL = f"""
WITH places AS (
    SELECT country_id::VARCHAR AS place, lon AS x, lat AS y FROM grid_cells JOIN cell_exposure USING (cell_id)
    WHERE country_id IS NOT NULL AND isfinite(exposure)
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY exposure DESC, cell_id) = 1),
pairs AS (
    SELECT place, cell_id, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(lat - y) / 2), 2)
           + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(lon - x) / 2), 2)))) AS distance_km
    FROM places JOIN grid_cells ON lat BETWEEN y - 1 AND y + 1 WHERE abs(x) <= 180 AND abs(y) <= 90)
SELECT place, distance_km, s.* FROM pairs JOIN wind_series s USING (cell_id) WHERE distance_km <= 50
"""


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save tables to the catalog, then query each cell's exposure and series totals from a second session."""
    tables = open_tables(spark, data_dir)
    workspace = Workspace(
        spark, scratch_folder(spark, "tables"), f"trial_{uuid4().hex}"
    )
    exposure = aggregate_cell_exposure(tables.read("cell_exposure")).select(
        "cell_id", "exposure"
    )
    temp_view = workspace.save(exposure, "cell_values", temporary=True)
    try:
        cells_with_exposure = tables.read("grid_cells").join(
            spark.table(temp_view), "cell_id", "left"
        )
        cells_table = workspace.save(
            cells_with_exposure, "valued_cells", join_key="cell_id"
        )
        reader_session = spark.newSession()
        is_temp_view_visible = reader_session.catalog.tableExists(temp_view)
    finally:
        spark.catalog.dropTempView(temp_view)
    workspace.save(tables.read("series_staging"), "saved_series", join_key="cell_id")
    series_table = workspace.save(
        tables.read("wind_series"), "saved_series", replace=True, join_key="cell_id"
    )
    joined = reader_session.sql(f"""
        SELECT cells.*, coalesce(n_rows, 0) AS n_rows, value_sum, last_time, {is_temp_view_visible} AS sees_temporary
        FROM {cells_table} AS cells LEFT JOIN (
            SELECT cell_id, count(*) AS n_rows, sum({finite_or_null("value")}) AS value_sum, max(valid_time) AS last_time
            FROM {series_table} GROUP BY cell_id) USING (cell_id)""")
    joined.write.parquet(output_path := f"{scratch_folder(spark, 'answer')}/rows")
    return spark.read.schema(joined.schema).parquet(output_path)


SAVE_TABLE_SQL = f"""
WITH {EXPOSURES_CTE},
totals AS (
    SELECT cell_id, count(*) AS n_rows, sum(value) FILTER (isfinite(value)) AS value_sum, max(valid_time) AS last_time
    FROM wind_series GROUP BY cell_id)
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows), false AS sees_temporary
FROM grid_cells LEFT JOIN exposures USING (cell_id) LEFT JOIN totals USING (cell_id)
"""


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-storm row counts and value totals after upserting recomputed values from staging."""
    store = create_scratch_store(open_tables(spark, data_dir), *_STAGING_TABLES)
    merge_counts = merge_staging(store)
    agg_columns = aliased_columns(
        n_stored="count(*)", value_sum=f"sum({finite_or_null('value')})"
    )
    stored_totals = store.read("wind_series").groupBy(*STORM_KEY).agg(*agg_columns)
    return merge_counts.join(stored_totals, STORM_KEY, "full").fillna(
        0, ["n_rejected", "n_updated", "n_inserted", "n_stored"]
    )


SERIES_UPSERT_SQL = f"""
WITH judged AS (
    SELECT *, cell_id IS NULL OR track_id IS NULL OR type_id IS NULL OR valid_time IS NULL OR value IS NULL
              OR NOT isfinite(value) OR {IS_ORPHAN} AS rejected
    FROM series_staging),
winners AS (
    SELECT cell_id, track_id, type_id, valid_time, basetime, sid, max(value) AS value
    FROM judged WHERE NOT rejected GROUP BY ALL),
fates AS (
    SELECT basetime, sid, NULL AS value, 'rejected' AS fate FROM judged WHERE rejected
    UNION ALL SELECT basetime, sid, value, 'updated'
    FROM winners SEMI JOIN wind_series USING (cell_id, track_id, type_id, valid_time, basetime, sid)
    UNION ALL SELECT basetime, sid, value, 'inserted'
    FROM winners ANTI JOIN wind_series USING (cell_id, track_id, type_id, valid_time, basetime, sid)
    UNION ALL SELECT basetime, sid, value, 'kept'
    FROM wind_series ANTI JOIN winners USING (cell_id, track_id, type_id, valid_time, basetime, sid))
SELECT basetime, sid, count(*) FILTER (fate = 'rejected') AS n_rejected,
       count(*) FILTER (fate = 'updated') AS n_updated, count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate != 'rejected') AS n_stored, sum(value) FILTER (isfinite(value)) AS value_sum
FROM fates GROUP BY ALL
"""


def drop_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the older loads removed by member deduplication, with counts of cascade-deleted points and winds."""
    store = create_scratch_store(
        open_tables(spark, data_dir), "storm_members", "track_points", "wind_series"
    )
    snapshot_before = store.snapshot()
    return with_child_counts(remove_double_loads(store), snapshot_before)


DROP_DOUBLE_LOADS_SQL = """
SELECT track_id, first(track_id) OVER (
           PARTITION BY basetime, sid, is_ensemble, ensemble_no ORDER BY insert_time DESC NULLS LAST, track_id DESC
       ) AS kept_track_id,
       (SELECT count(*) FROM track_points p WHERE p.track_id = m.track_id) AS n_points,
       (SELECT count(*) FROM wind_series w WHERE w.track_id = m.track_id) AS n_series
FROM storm_members m WHERE basetime IS NOT NULL AND is_ensemble IS NOT NULL AND ensemble_no IS NOT NULL
QUALIFY track_id != kept_track_id
"""


def series_archive_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of the series table after rewriting it partitioned by run and storm."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    archive_series(store, tables.read("wind_series"))
    return build_series_manifest(read_archive(store))


SERIES_ARCHIVE_LAYOUT_SQL = """
SELECT basetime, sid, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks, min(cell_id) AS min_cell_id,
       max(cell_id) AS max_cell_id, min(valid_time) AS first_time, max(valid_time) AS last_time,
       sum(value) FILTER (isfinite(value)) AS value_sum
FROM wind_series GROUP BY ALL
"""


def impact_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive gale exposure as a second series type, stored alongside the wind series."""
    store = create_scratch_store(
        open_tables(spark, data_dir), "wind_series", "cell_exposure", "series_types"
    )
    derive_impacts(store)
    impacts = store.read("wind_series").filter(f"type_id = {IMPACT_TYPE}")
    return impacts.select(
        *STORM_KEY, "track_id", "cell_id", "valid_time", "type_id", "value"
    )


IMPACT_SERIES_SQL = f"""
WITH {WINDS_CTE}, {EXPOSURES_CTE}
SELECT DISTINCT basetime, sid, track_id, cell_id, valid_time, 2::BIGINT AS type_id, exposure AS value
FROM winds JOIN exposures USING (cell_id) WHERE exposure > 0
"""
