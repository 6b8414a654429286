"""The command line: `python -m galecast <command> --help` describes each job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from galecast.domain import HEX_RESOLUTION
from galecast.operators.feed import get_current_tracks
from galecast.operators.wind import WindModel
from galecast.plans import (
    archive,
    catalog,
    exports,
    forecast,
    geography,
    migration,
    operations,
    staging,
    track_loads,
)
from galecast.plans.integrity import KEY_OF, guarded_change, load_parent
from galecast.plans.series_index import (
    LOOKUP_KEYS,
    index_series,
    lookup_series,
    series_near,
)
from galecast.plans.series_types import register_types
from galecast.plans.shared_views import publish_views
from galecast.plans.snapshots import refresh_store
from galecast.plans.takeover import export_dumps, import_dumps
from galecast.queries.index import REPORTS
from galecast.schemas import STORED_TABLE_SCHEMAS, TABLE_SCHEMAS
from galecast.session import build_session
from galecast.sources.formats import FORMATS, read_files, write_files
from galecast.sources.hex_lists import read_hex_list
from galecast.sources.store import Store
from galecast.sources.tables import import_tables, open_tables
from galecast.sources.track_files import read_feed
from galecast.sources.workspace import Workspace
from galecast.streaming import ingest, monitors, releases


def _after_load(store: Store) -> None:
    index_series(store)
    refresh_store(store)


STREAMS = {
    "forecasts": partial(ingest.ingest_forecasts, afterwards=_after_load),
    "series": ingest.load_series,
    "latest-run": ingest.follow_latest_run,
    "run-progress": monitors.watch_run_progress,
    "country-peaks": monitors.watch_country_peaks,
    "gale-alerts": monitors.raise_gale_alerts,
}
EXPORTS = {"csv": exports.export_csv, "geojson": exports.export_geojson}
MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_WIDTH = 80

Arguments = argparse.Namespace


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    """Write the whole result if a folder was named, and otherwise show its first rows."""
    if args.output:
        write_files(rows, args.output, args.output_format)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_WIDTH)


def _read_pixels(store: Store, args: Arguments) -> DataFrame:
    return read_files(
        store.spark, args.pixels, "parquet", TABLE_SCHEMAS["raster_pixels"]
    )


def import_command(store: Store, args: Arguments) -> None:
    """Copy tables from a folder of Parquet tables, or from another store."""
    import_tables(
        open_tables(store.spark, args.source),
        store,
        *(args.tables or catalog.CATALOG_TABLES),
    )


def countries_command(store: Store, args: Arguments) -> None:
    """Load the countries from GeoJSON, and with --pixels bring every cell's country and coast distance up to date."""
    if args.pixels:
        geography.update_geography(store, args.features, _read_pixels(store, args))
    else:
        geography.import_countries(store, args.features)


def grid_command(store: Store, args: Arguments) -> None:
    """Build the grid and its exposure from raster pixels: square by default, or hexagonal with country covers."""
    delivery = (
        read_hex_list(store.spark, args.hex_list, with_centres=True)
        if args.hex_list
        else None
    )
    with guarded_change(store, "grid_cells") as change:
        geography.write_geography(
            change, _read_pixels(store, args), delivery, args.world_resolution
        )


def _publish_geometry(store: Store, args: Arguments, replace: bool) -> None:
    offer = load_parent(
        store,
        args.table,
        read_files(store.spark, args.rows, "parquet", TABLE_SCHEMAS[args.table]),
        replace,
    )
    if not offer.published:
        flawed = exports.export_csv(
            store, "key_violations", offer.violations.drop("polygons", "cover")
        )
        blocking = exports.export_csv(store, "blocking_ids", offer.blocking)
        raise SystemExit(
            f"Refused, because of the rows in {flawed} or the ids in {blocking}"
        )


def append_command(store: Store, args: Arguments) -> None:
    """Add Parquet rows to the grid, countries, members or series types, unless they break that table's keys."""
    _publish_geometry(store, args, replace=False)


def replace_command(store: Store, args: Arguments) -> None:
    """Replace one of those tables, unless the rows break its keys or stored rows would lose their parent."""
    _publish_geometry(store, args, replace=True)


def restore_command(store: Store, args: Arguments) -> None:
    """Load a relational archive's text dumps of members, points and series into a store that has its grid and types."""
    import_dumps(args.dumps, store)


def dump_command(store: Store, args: Arguments) -> None:
    """Write members, points and series as text dumps for a relational database."""
    export_dumps(store.snapshot(), args.dumps)


def covers_command(store: Store, args: Arguments) -> None:
    """Fill every country with the global hexagons of any resolution, from its borders alone."""
    geography.fill_covers(store, args.resolution)


def mask_command(store: Store, args: Arguments) -> None:
    """Rasterise the countries over the whole world into the run-length table country_mask."""
    geography.build_country_mask(store, args.per_degree)


def exposure_command(store: Store, args: Arguments) -> None:
    """Share the asset raster among the global hexagons by area, as the table hexagon_exposure."""
    geography.build_hexagon_exposure(store, _read_pixels(store, args), args.resolution)


def migrate_command(store: Store, args: Arguments) -> None:
    """Move the store, with its exposure and all its series, to the global hexagons."""
    migration.migrate_to_hexagons(store)
    _after_load(store)


def bootstrap_command(store: Store, args: Arguments) -> None:
    """Set up a store from a folder of delivered tables, and forecast the newest landed run."""
    operations.bootstrap_store(store, open_tables(store.spark, args.source), args.run)


def cycle_command(store: Store, args: Arguments) -> None:
    """Forecast each landed run, and after each one renew the snapshots and the impact export."""
    for run in operations.run_cycle(args.landing, store, args.exports):
        print(run.isoformat())


def forecast_command(store: Store, args: Arguments) -> None:
    """Turn landed tracks into stored members, points and winds."""
    model = WindModel(max_coast_km=args.max_coast_km)
    if args.dry_run:
        feed = read_feed(store.spark, args.landing, args.run, args.flat)
        result = forecast.dry_run(feed, store.read("grid_cells"), args.run, model)
    else:
        result = forecast.run_forecast(
            args.landing, store, args.run, model, args.flat, args.again, _after_load
        )
    _write_or_show(result, args)


def tracks_command(store: Store, args: Arguments) -> None:
    """Store landed tracks without computing winds, in place of their runs' earlier loads."""
    tracks = get_current_tracks(
        read_feed(store.spark, args.landing, args.run, args.flat)
    )
    if args.append:
        track_loads.append_tracks(store, tracks)
    else:
        track_loads.reload_runs(store, tracks).groupBy("action").count().show()


def stage_command(store: Store, args: Arguments) -> None:
    """Stage the wind vectors of an outside model for the stored tracks."""
    staging.stage_vectors(
        store,
        read_files(store.spark, args.vectors, "parquet", TABLE_SCHEMAS["wind_vectors"]),
    )


def promote_command(store: Store, args: Arguments) -> None:
    """Move staged rows into the series table."""
    if args.merge:
        _write_or_show(staging.merge_staging(store), args)
        if not args.index_later:
            index_series(store)
    elif blocked := staging.promote(store, catch_up=not args.index_later).blocked:
        raise SystemExit(
            f"Blocked by the rows in staging_orphans: {', '.join(map(str, blocked))}"
        )


def register_command(store: Store, args: Arguments) -> None:
    """Register a series type and show its id."""
    request = store.spark.createDataFrame(
        [(1, args.kind, args.description)], ["request_no", "kind", "description"]
    )
    register_types(store, request).show()


def impacts_command(store: Store, args: Arguments) -> None:
    """Store the asset value under gale as a series beside the wind."""
    staging.derive_impacts(store)


def repair_command(store: Store, args: Arguments) -> None:
    """Delete the older loads of members that were loaded twice."""
    _write_or_show(track_loads.remove_double_loads(store), args)


def refresh_command(store: Store, args: Arguments) -> None:
    """Bring the snapshots of the latest run up to date, and show what that meant for each storm."""
    for basetime, sid, action in refresh_store(store):
        print(basetime.isoformat(), sid, action)


def index_command(store: Store, args: Arguments) -> None:
    """Cluster the runs of the series table that have changed, so that lookups skip most of them."""
    index_series(store)


def lookup_command(store: Store, args: Arguments) -> None:
    """Fetch the whole series of some cells or tracks."""
    _write_or_show(lookup_series(store.snapshot(), args.key, args.ids, args.runs), args)


def near_command(store: Store, args: Arguments) -> None:
    """Fetch the whole series of all cells within some kilometres of a position."""
    place = store.spark.createDataFrame(
        [(f"{args.lon} {args.lat}", args.lon, args.lat)], ["place", "lon", "lat"]
    )
    _write_or_show(series_near(store.snapshot(), place, args.km, args.runs), args)


def archive_command(store: Store, args: Arguments) -> None:
    """Copy the series table, or one run of it, into folders by run and storm."""
    runs = [args.run] if args.run else None
    archive.archive_series(store, store.read("wind_series", runs), runs)


def unused_command(store: Store, args: Arguments) -> None:
    """List the folders that the store no longer uses."""
    for folder in store.unused_folders():
        print(folder)


def stream_command(store: Store, args: Arguments) -> None:
    """Follow a landing folder."""
    STREAMS[args.job](args.landing, store, args.every).awaitTermination()


def release_command(store: Store, args: Arguments) -> None:
    """Follow landing tracks, and forecast each storm once its ensemble is complete or its wait has run out."""
    if args.complete_until:
        releases.mark_feed_complete(store, args.complete_until)
    wait = timedelta(hours=args.wait_hours)
    releases.forecast_on_release(
        args.landing, store, args.every, wait, afterwards=_after_load
    ).awaitTermination()


def sql_command(store: Store, args: Arguments) -> None:
    """Run a SQL statement on the tables, the views and the tables saved in a workspace."""
    opened = catalog.open_catalog(open_tables(store.spark, args.store), args.storm_name)
    tables = store.snapshot()
    for name in filter(tables.has, STORED_TABLE_SCHEMAS.keys() - opened.keys()):
        tables.read(name).createOrReplaceTempView(name)
    workspace = Workspace(store.spark, args.workspace or store.root / "workspace")
    rows = store.spark.sql(args.statement)
    if args.save_as:
        workspace.save(rows, args.save_as, replace=args.replace, join_key=args.join_key)
    else:
        _write_or_show(rows, args)


def report_command(store: Store, args: Arguments) -> None:
    """Show or export a report on a store or on a folder of Parquet tables."""
    rows = REPORTS[args.name](store.spark, args.store, **args.parameters)
    if args.export_to:
        print(EXPORTS[args.format](Store(store.spark, args.export_to), args.name, rows))
    else:
        _write_or_show(rows, args)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. The first argument of each is the store."""
    parser = argparse.ArgumentParser(
        prog="galecast", description="Ensemble forecasts of tropical-cyclone wind risk."
    )
    parser.add_argument(
        "--share-as",
        metavar="DATABASE",
        help="keep the store's views in this database of the catalog",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Store, Arguments], None], *paths: str, **options
    ) -> argparse.ArgumentParser:
        name = action.__name__.removesuffix("_command")
        sub = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        sub.set_defaults(action=action)
        for argument in ("store", *paths):
            sub.add_argument(argument)
        return sub

    command(import_command, "source").add_argument(
        "--tables", nargs="+", choices=TABLE_SCHEMAS
    )
    command(countries_command, "features").add_argument(
        "--pixels", help="update the cells too, with this coast raster"
    )
    for action in (append_command, replace_command):
        command(action, "rows").add_argument("table", choices=KEY_OF)
    for action in (restore_command, dump_command):
        command(action, "dumps")
    for sub in (command(covers_command), command(exposure_command, "pixels")):
        sub.add_argument("--resolution", type=int, default=HEX_RESOLUTION)
    command(mask_command).add_argument(
        "per_degree", type=int, help="pixels to a degree, such as 24"
    )
    command(cycle_command, "landing", "exports")
    kind = command(grid_command, "pixels").add_mutually_exclusive_group()
    kind.add_argument("--hex-list", help="CSV files of hexagon ids with their centres")
    kind.add_argument(
        "--world-resolution",
        type=int,
        help="use every hexagon of the world at this resolution",
    )

    forecasting = command(forecast_command, "landing")
    loading = command(tracks_command, "landing")
    for sub in (
        forecasting,
        loading,
        command(archive_command),
        command(bootstrap_command, "source"),
    ):
        sub.add_argument("--run", help="only this basetime, such as 2023-10-04T00")
    for sub in (forecasting, loading):
        sub.add_argument(
            "--flat",
            choices=FORMATS,
            help="the files have one row per fix, in this format",
        )
    forecasting.add_argument(
        "--dry-run",
        action="store_true",
        help="show the winds of one run and write nothing",
    )
    forecasting.add_argument(
        "--again", action="store_true", help="compute unchanged runs too"
    )
    forecasting.add_argument(
        "--max-coast-km", type=float, help="leave out cells further from the coast"
    )
    loading.add_argument("--append", action="store_true", help="keep the earlier loads")

    command(register_command, "kind", "description")
    command(stage_command, "vectors")
    promoting = command(promote_command)
    promoting.add_argument(
        "--merge", action="store_true", help="replace stored rows of the same key"
    )
    promoting.add_argument(
        "--index-later",
        action="store_true",
        help="leave unclustered runs to the index command",
    )
    for action in (
        impacts_command,
        index_command,
        migrate_command,
        refresh_command,
        unused_command,
    ):
        command(action)

    streaming = command(stream_command, "landing")
    streaming.add_argument("job", choices=STREAMS)
    releasing = command(release_command, "landing")
    releasing.add_argument(
        "--wait-hours", type=float, default=releases.DEFAULT_WAIT / timedelta(hours=1)
    )
    releasing.add_argument(
        "--complete-until", help="every message received up to this time has landed"
    )
    for sub in (streaming, releasing):
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    looking_up = command(lookup_command)
    looking_up.add_argument("key", choices=LOOKUP_KEYS)
    looking_up.add_argument("ids", type=int, nargs="+")
    searching = command(near_command)
    for number in ("lon", "lat", "km"):
        searching.add_argument(number, type=float)
    for sub in (looking_up, searching):
        sub.add_argument("--runs", nargs="+", help="only these basetimes")
    querying = command(sql_command, "statement")
    querying.add_argument("--storm-name", default="", help="the storm of storm_impact")
    querying.add_argument(
        "--workspace",
        help="the folder of saved tables, by default one within the store",
    )
    querying.add_argument(
        "--save-as",
        metavar="NAME",
        help="save the result as a table for later statements",
    )
    querying.add_argument(
        "--replace",
        action="store_true",
        help="let it replace a saved table of that name",
    )
    querying.add_argument("--join-key", help="lay it out for joins on this column")

    summaries = "\n".join(
        f"  {name}: {inspect.getdoc(report).splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    reporting = command(
        report_command,
        epilog=f"reports:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    reporting.add_argument("name", choices=REPORTS, metavar="name")
    reporting.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help='as JSON, such as {"storm_name": "ana"}',
    )
    reporting.add_argument("--export-to", help="the store that receives the files")
    reporting.add_argument("--format", choices=EXPORTS, default="csv")

    for sub in (
        forecasting,
        promoting,
        command(repair_command),
        looking_up,
        searching,
        querying,
        reporting,
    ):
        sub.add_argument(
            "--output",
            help=f"write all rows to this new folder instead of showing {MAX_DISPLAY_ROWS}",
        )
        sub.add_argument("--output-format", choices=FORMATS, default="parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    store = Store(spark, args.store)
    if args.share_as:
        publish_views(store, args.share_as)
    args.action(store, args)
