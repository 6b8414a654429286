"""Trial runs of the jobs that load a store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import MEMBER_ATTRIBUTES, STORM_KEY
from galecast.functions.columns import aliased_columns
from galecast.functions.times import in_runs
from galecast.operators.ensemble import is_ensemble_member
from galecast.operators.feed import get_current_tracks
from galecast.operators.hazard import compute_cell_statistics
from galecast.plans import forecast
from galecast.plans.staging import stage_vectors
from galecast.plans.track_loads import append_tracks, reload_runs, with_child_counts
from galecast.queries.feed import RESAMPLED, corridor_sql, gale_sql
from galecast.queries.sql_parts import EXPOSURES_CTE, TRACKS_CTE
from galecast.sources.store import Store
from galecast.sources.tables import (
    TableFolder,
    open_tables,
    read_tables,
    create_scratch_store,
)


def forecast_run(
    spark: SparkSession, data_dir: str, run: datetime | str | None = None
) -> DataFrame:
    """Run the full forecast job from a table folder's track files into an empty store; return each storm's outcome."""
    tables = TableFolder(spark, data_dir)
    return forecast.run_forecast(
        tables.path("track_feed"),
        create_scratch_store(tables, "grid_cells", "series_types"),
        run,
    )


FORECAST = f"""{TRACKS_CTE}, {RESAMPLED}, {corridor_sql("resampled", "tracks", "grid_cells")}, {gale_sql("resampled")},
stored_winds AS (SELECT * FROM gales JOIN tracks USING (message_id) SEMI JOIN corridor USING (basetime, sid, cell_id)),
stored_tracks AS (
    SELECT message_id, basetime, sid, is_ensemble, ensemble_no,
           (SELECT count(*) FROM resampled p WHERE p.message_id = t.message_id) AS n_points,
           (SELECT count(*) FROM stored_winds w WHERE w.message_id = t.message_id) AS n_winds,
           (SELECT max(value) FROM stored_winds w WHERE w.message_id = t.message_id) AS max_wind
    FROM tracks t SEMI JOIN corridor USING (basetime, sid))"""

FORECAST_RUN_SQL = f"""
WITH {FORECAST},
storms AS (
    SELECT basetime, sid, count(cell_id) AS n_cells
    FROM (SELECT DISTINCT basetime, sid FROM tracks) LEFT JOIN corridor USING (basetime, sid) GROUP BY ALL)
SELECT basetime, sid, if(n_cells > 0, 'done', 'no_cells') AS status, n_cells, count(message_id) AS n_tracks,
       coalesce(sum(n_points), 0)::BIGINT AS n_points, coalesce(sum(n_winds), 0)::BIGINT AS n_winds,
       max(max_wind) AS max_wind
FROM storms LEFT JOIN stored_tracks USING (basetime, sid) GROUP BY basetime, sid, n_cells
"""


def forecast_dry_run(
    spark: SparkSession, data_dir: str, run: datetime | str | None = None
) -> DataFrame:
    """Compute the winds of a feed run (the latest by default) end to end, without writing anything."""
    return forecast.dry_run(
        *read_tables(spark, data_dir, "track_feed", "grid_cells"), run
    )


FORECAST_DRY_RUN_SQL = f"""
WITH {FORECAST}
SELECT message_id, valid_time, cell_id, basetime, sid, is_ensemble, ensemble_no, 1::BIGINT AS type_id, value
FROM stored_winds WHERE basetime = (SELECT max(basetime) FROM track_feed)
"""


def forecast_impact_preview(
    spark: SparkSession, data_dir: str, run: datetime | str | None = None
) -> DataFrame:
    """Preview the ensemble wind, probability and exposure of a feed run (the latest by default) before loading it."""
    feed, cells, exposure = read_tables(
        spark, data_dir, "track_feed", "grid_cells", "cell_exposure"
    )
    return compute_cell_statistics(
        forecast.dry_run(feed, cells, run).filter(is_ensemble_member()), exposure
    )


FORECAST_IMPACT_PREVIEW_SQL = f"""
WITH {EXPOSURES_CTE}
SELECT basetime, sid, cell_id, valid_time, count(*) AS n_members, avg(value) AS intensity,
       count(*) / 50 AS probability, count(*) // 50 AS density, exposure
FROM ({FORECAST_DRY_RUN_SQL}) JOIN exposures USING (cell_id) WHERE is_ensemble AND ensemble_no <= 50 GROUP BY ALL
"""


def forecast_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop before the latest run is published, record what readers see, then rerun the job."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "grid_cells", "series_types")
    feed = tables.read("track_feed")
    latest_run = dict(list(forecast.run_editions(feed).items())[-1:])
    forecast.process_feed(store, feed.filter(f"NOT {in_runs(latest_run)}"))
    forecast.prepare_runs(store, feed, latest_run)

    visible_counts = (
        store.read("storm_members")
        .groupBy(*STORM_KEY)
        .agg(*aliased_columns(visible_at_stop="count(*)"))
    )

    reopened_store = Store(spark, store.root.location)
    forecast.process_feed(reopened_store, feed)
    return (
        forecast.storm_outcomes(reopened_store.snapshot())
        .filter("status = 'done'")
        .join(visible_counts, STORM_KEY, "left")
        .fillna(0, ["visible_at_stop"])
        .select(
            *STORM_KEY, "visible_at_stop", "n_tracks", "n_points", "n_winds", "max_wind"
        )
    )


FORECAST_RUN_RESTART_SQL = f"""
SELECT basetime, sid, if(basetime = (SELECT max(basetime) FROM track_feed), 0, n_tracks) AS visible_at_stop,
       n_tracks, n_points, n_winds, max_wind
FROM ({FORECAST_RUN_SQL}) WHERE status = 'done'
"""


def store_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's tracks to a scratch store; return the added points with new track ids and member attributes."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "storm_members", "track_points")
    members, points = append_tracks(
        store, get_current_tracks(tables.read("track_feed"))
    )
    return points.drop("basetime").join(
        members.select("track_id", *MEMBER_ATTRIBUTES), "track_id"
    )


STORE_TRACKS_SQL = f"""
WITH {TRACKS_CTE},
numbered AS (
    SELECT *, (SELECT coalesce(max(track_id), 0) FROM storm_members)
              + row_number() OVER (ORDER BY basetime, sid, is_ensemble NULLS FIRST, ensemble_no NULLS FIRST) AS track_id
    FROM tracks)
SELECT track_id, valid_time, lon, lat, basetime, sid, storm_name, ensemble_no, is_ensemble, basin, category
FROM numbered JOIN usable USING (message_id)
"""


def run_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the feed's runs, overwriting earlier loads to avoid duplicates, and return the action taken per member."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "storm_members", "track_points", "wind_series")
    actions = reload_runs(store, get_current_tracks(tables.read("track_feed")))
    return with_child_counts(actions, store.snapshot())


RUN_RELOAD_SQL = f"""
WITH {TRACKS_CTE},
matched AS (
    SELECT *, (SELECT count(*) FROM usable u WHERE u.message_id = t.message_id) AS n_points,
           (SELECT min(track_id) FROM storm_members m
            WHERE m.basetime = t.basetime AND m.sid = t.sid AND m.is_ensemble IS NOT DISTINCT FROM t.is_ensemble
              AND m.ensemble_no IS NOT DISTINCT FROM t.ensemble_no) AS old_id
    FROM tracks t),
loaded AS (
    SELECT coalesce(old_id, (SELECT coalesce(max(track_id), 0) FROM storm_members)
                            + row_number() OVER (PARTITION BY old_id ORDER BY message_id)) AS track_id,
           basetime, sid, if(old_id IS NULL, 'added', 'replaced') AS action, n_points, 0::BIGINT AS n_series
    FROM matched)
SELECT * FROM loaded
UNION ALL
SELECT track_id, basetime, sid, 'removed', 0, 0
FROM storm_members SEMI JOIN tracks USING (basetime) ANTI JOIN loaded USING (track_id)
UNION ALL
SELECT track_id, basetime, sid, 'kept', (SELECT count(*) FROM track_points p WHERE p.track_id = m.track_id),
       (SELECT count(*) FROM wind_series w WHERE w.track_id = m.track_id)
FROM storm_members m ANTI JOIN tracks USING (basetime)
"""


def stage_wind_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the model's wind vectors to speeds, stage those above the threshold and return the staging table."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables, "storm_members")
    stage_vectors(store, tables.read("wind_vectors"))
    return store.read("series_staging")


STAGE_WIND_VECTORS_SQL = """
WITH unpacked AS (
    SELECT track_id, valid_time, unnest(cell_ids) AS cell_id, unnest(u) AS east, unnest(v) AS north
    FROM wind_vectors WHERE len(u) = len(cell_ids) AND len(v) = len(cell_ids))
SELECT cell_id, track_id, 1::BIGINT AS type_id, sqrt(east * east + north * north) AS value, valid_time, basetime, sid
FROM unpacked JOIN storm_members USING (track_id) WHERE isfinite(value) AND value > 17.5
"""
