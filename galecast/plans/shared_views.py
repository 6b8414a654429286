"""Persistent catalog views over a store, queryable with plain SQL from any session of the application.

Each stored table is registered as an external table with one partition per folder. The single-row view
`published_folders` is a version pointer: it lists the current folders, and all other views filter on it. A load only
registers its new folders and updates the pointer, so every query sees a consistent snapshot of all tables and the other
views never need to be recreated.

Partitions record their track id range, so the latest-run views scan only the folders that contain that run.
"""

from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql.types import StructType

from galecast.domain import ENSEMBLE_SIZE, WIND_TYPE
from galecast.functions.columns import finite_or_null, parse_strict_int, string_literal
from galecast.functions.times import epoch_seconds
from galecast.operators.ensemble import is_ensemble_member
from galecast.operators.hex_geometry import hex_cell_query
from galecast.operators.views import COUNTRY_JOIN_CONDITION
from galecast.plans.catalog import CATALOG_TABLES
from galecast.schemas import TRACK_INDEXED_TABLES, STORED_TABLE_SCHEMAS
from galecast.sources.store import Snapshot, Store
from galecast.sources.workspace import create_database, create_or_alter_view, sql_name

_PARTITION_SCHEMA = "folder STRING, run STRING, first_track BIGINT, last_track BIGINT"
_IMPACT_COLUMNS = (
    "cell_id valid_time epoch_s intensity density probability exposure lon lat".split()
)

# A partition's (column, value) pairs, as listed by the catalog.
_Partition = tuple[tuple[str, str], ...]


def _storm_impact_query(db: str, ensemble_size: int) -> str:
    """Build the SQL equivalent of `operators.views.storm_impact` for all storm names.

    A filter on the storm name is pushed down to the members scan.
    """
    impact_query = f"""
        SELECT storm_name, cell_id, valid_time, {epoch_seconds("valid_time")} AS epoch_s, intensity,
               n_rows * exposure_rows DIV {ensemble_size} AS density, n_members / {ensemble_size} AS probability,
               exposure, lon, lat
        FROM (SELECT storm_name, cell_id, valid_time, avg({finite_or_null("value")}) AS intensity, count(*) AS n_rows,
                     count(DISTINCT ensemble_no) AS n_members
              FROM {db}.latest_winds WHERE {is_ensemble_member(ensemble_size)} GROUP BY storm_name, cell_id, valid_time)
        JOIN (SELECT cell_id, avg({finite_or_null("exposure")}) AS exposure, count(*) AS exposure_rows
              FROM {db}.cell_exposure GROUP BY cell_id) USING (cell_id)
        JOIN {db}.grid_cells USING (cell_id)"""
    return hex_cell_query(impact_query, ["storm_name", *_IMPACT_COLUMNS], "map_cell")


def _view_queries(db: str, ensemble_size: int) -> dict[str, str]:
    """Return each view's query, keyed by view name, in dependency order."""

    def published_source(table: str) -> str:
        # `folder IS NOT NULL` is always true, but lets the planner look up file sizes.
        is_published = (
            f"array_contains((SELECT {table} FROM {db}.published_folders), folder)"
        )
        return f"{db}.{table}_files WHERE folder IS NOT NULL AND {is_published}"

    def select_list(table: str) -> str:
        return ", ".join(STORED_TABLE_SCHEMAS[table].names).replace(
            "basetime", "try_cast(run AS TIMESTAMP_NTZ) AS basetime"
        )

    country_codes = f"SELECT country_id AS country, iso_a3, iso_n3 FROM {db}.countries"
    cells_with_iso = f"(SELECT * FROM {db}.grid_cells LEFT JOIN ({country_codes}) ON {COUNTRY_JOIN_CONDITION})"
    min_track_id, max_track_id = (
        f"(SELECT {agg}(track_id) FROM {db}.latest_members)" for agg in ("min", "max")
    )
    return {
        table: f"SELECT {select_list(table)} FROM {published_source(table)}"
        for table in CATALOG_TABLES
    } | {
        "exposure_points": f"""
            SELECT cell_id, lat AS latitude, lon AS longitude, exposure AS value, dist_coast,
                   {parse_strict_int("iso_n3")} AS region_id
            FROM {cells_with_iso} LEFT JOIN {db}.cell_exposure USING (cell_id)""",
        "cell_regions": f"SELECT cell_id, lon, lat, dist_coast, iso_n3 AS region_id FROM {cells_with_iso}",
        "latest_members": f"""
            SELECT *, basetime AS latest FROM {db}.storm_members
            WHERE basetime = (SELECT latest FROM {db}.published_folders)""",
        "latest_winds": f"""
            SELECT * FROM (
                SELECT track_id, cell_id, valid_time, value FROM {published_source("wind_series")}
                AND last_track >= {min_track_id} AND first_track <= {max_track_id} AND type_id = {WIND_TYPE})
            JOIN {db}.latest_members USING (track_id)""",
        "latest_intensity": f"""
            SELECT lon, lat, iso_a3, valid_time, value AS intensity, exposure,
                   basetime, storm_name, category, basin, is_ensemble, ensemble_no
            FROM {db}.latest_winds JOIN {cells_with_iso} USING (cell_id) LEFT JOIN {db}.cell_exposure USING (cell_id)""",
        "storm_impacts": _storm_impact_query(db, ensemble_size),
    }


def _list_partitions(
    store: Store, snapshot: Snapshot, table: str
) -> dict[_Partition, str]:
    """Return a mapping from partition to location, with one entry per folder of the table."""
    if snapshot.has(table) and not snapshot.folders(table):
        raise ValueError(
            f"{table} is attached from elsewhere; import a copy to share it"
        )
    track_ranges = snapshot.track_ranges(table) if table in TRACK_INDEXED_TABLES else {}
    partitions = {}
    for run in snapshot.runs(table):
        for name in snapshot.folders(table, [run]):
            location, (first_track, last_track) = store.root / name, track_ranges.get(
                name, (0, -1)
            )
            folder_id = sha256(location.encode()).hexdigest()[:16]
            values = dict(
                folder=folder_id,
                run=run,
                first_track=first_track,
                last_track=last_track,
            )
            partitions[
                tuple((column, str(value)) for column, value in values.items())
            ] = location
    return partitions


def _partition_spec(partition: _Partition) -> str:
    return f"PARTITION ({', '.join(f'{column} = {string_literal(value)}' for column, value in partition)})"


def _register_partitions(
    store: Store, table: str, wanted: dict[_Partition, str], published_ids: list[str]
) -> None:
    """Add a table's missing partitions and drop its stale ones.

    Partitions whose folder is in `published_ids` are retained until the next load, for in-flight queries.
    """
    sql = store.spark.sql
    specs = (
        row.partition.split("/") for row in sql(f"SHOW PARTITIONS {table}").collect()
    )
    existing = {
        tuple(tuple(map(unquote, pair.split("="))) for pair in spec) for spec in specs
    }
    in_use = set(published_ids)
    if stale := [
        partition
        for partition in existing - wanted.keys()
        if dict(partition)["folder"] not in in_use
    ]:
        sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition_spec, stale))}"
        )
    if new := [
        f"{_partition_spec(added)} LOCATION {string_literal(wanted[added])}"
        for added in wanted.keys() - existing
    ]:
        sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")


def _update_version_pointer(store: Store, db: str) -> None:
    spark = store.spark
    snapshot = store.snapshot()
    pointer_view = f"{db}.published_folders"
    published = (
        spark.table(pointer_view).first().asDict()
        if spark.catalog.tableExists(pointer_view)
        else {}
    )
    latest_run = max(filter(None, snapshot.runs("storm_members")), default=None)
    columns = [f"try_cast('{latest_run}' AS TIMESTAMP_NTZ) AS latest"]
    for table in CATALOG_TABLES:
        partitions = _list_partitions(store, snapshot, table)
        folder_ids = [dict(partition)["folder"] for partition in partitions]
        if folder_ids != published.get(table):
            _register_partitions(
                store, f"{db}.{table}_files", partitions, published.get(table, [])
            )
        columns.append(
            f"array_remove(split('{' '.join(folder_ids)}', ' '), '') AS {table}"
        )
    create_or_alter_view(spark, pointer_view, f"SELECT {', '.join(columns)}")


def publish_views(
    store: Store, database: str, ensemble_size: int = ENSEMBLE_SIZE
) -> None:
    """Register the store's tables, its views and the table function `storm_impact(name)` in a catalog database.

    They reflect every later change that this process publishes to the store. With a shared metastore they outlive the
    application; a later application that writes to the store must call this again. The call is idempotent.
    """
    spark, db = store.spark, sql_name(database)
    create_database(spark, db, store.root / "catalog")
    for table in CATALOG_TABLES:
        columns_ddl = StructType(
            [field for field in STORED_TABLE_SCHEMAS[table] if field.name != "basetime"]
        ).toDDL()
        storage_ddl = f"USING parquet PARTITIONED BY ({_PARTITION_SCHEMA}) LOCATION {string_literal(store.root / f'catalog/{table}')}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{table}_files ({columns_ddl}) {storage_ddl}"
        )
    _update_version_pointer(store, db)
    for name, query in _view_queries(db, ensemble_size).items():
        create_or_alter_view(spark, f"{db}.{name}", query)
    storm_query = f"SELECT {', '.join(_IMPACT_COLUMNS)}, map_cell FROM {db}.storm_impacts WHERE storm_name = name"
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS {db}.storm_impact(name STRING) RETURNS TABLE RETURN {storm_query}"
    )

    def refresh_pointer(changed_tables: set[str]) -> None:
        if not changed_tables.isdisjoint(CATALOG_TABLES):
            _update_version_pointer(store, db)

    store.follow(("shared views", db), refresh_pointer)
