"""The forecast store: Parquet tables partitioned by run, with atomic multi-table commits.

Plain Parquet has no multi-table transactions, but members, points and winds must become visible together. Every
write therefore goes to a new folder, and readers only see the folders listed in the latest manifest:

    <root>/data/load=<table>-<id>/basetime=<run>/part-*.parquet
    <root>/manifests/<version>.json
    <root>/exports/<name>/

A job that fails before writing its manifest has no visible effect. Files are never modified or deleted, so a running
query keeps a consistent snapshot; `Store.unused_folders` lists superseded folders for a retention job to clean up.

The manifest also records the track id range of each folder of members, points and series. Lookups by track use these
ranges to skip the rest of the archive, regardless of which run partition holds the rows.
"""

import copy
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from galecast.functions.columns import derived_columns, aliased_columns
from galecast.functions.times import RunTime, parse_run_time, in_runs
from galecast.schemas import COLUMN_DEFAULTS, TRACK_INDEXED_TABLES, STORED_TABLE_SCHEMAS
from galecast.session import configure_listing_parallelism, open_files_per_task
from galecast.sources.folders import Folder

_NO_RUN = "none"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of run partitions a task writes concurrently before Spark falls back to sorting the remaining rows.
_MAX_OPEN_RUNS = 16
# Each open file buffers a row group, so split Parquet's default of 128 MB per file across the open files.
_ROW_GROUP_BYTES = (128 << 20) // _MAX_OPEN_RUNS
# Observing a run's track id range during a write adds per-row overhead. Above this many runs, read the ranges back.
_MAX_OBSERVED_RUNS = 8

# This process's post-commit listeners, by store root and then by listener key.
_LISTENERS: dict[str, dict[object, Callable[[set[str]], None]]] = {}


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table that this transaction used. Nothing was committed; retry the job."""


def distinct_runs(df: DataFrame) -> list[RunTime]:
    """Return the distinct runs, oldest first. Collecting them is safe because there are at most two per day."""
    return sorted(
        (row.basetime for row in df.select("basetime").distinct().collect()),
        key=_run_key,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a schema by name. Missing columns get their default or null; unknown columns raise an error."""
    input_cols = set(df.columns)
    if unknown_cols := input_cols - set(schema.names):
        raise ValueError(f"Columns {sorted(unknown_cols)} are not among {schema.names}")
    exprs = {
        name: f"`{name}`" if name in input_cols else COLUMN_DEFAULTS.get(name, "NULL")
        for name in schema.names
    }
    return df.selectExpr(
        *(
            f"cast({exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def remove_listener(key: object) -> None:
    """Unregister the listener added under `key` by `Store.follow`."""
    for listeners in _LISTENERS.values():
        listeners.pop(key, None)


def _run_key(run: RunTime | str) -> str:
    return _NO_RUN if run is None else parse_run_time(run).isoformat()


def _track_id_range_expr(run: RunTime | str) -> str:
    """Build a SQL aggregate for a run's [min, max] track id, or an empty array if the run has no ids."""
    id_expr = f"if({in_runs([run])}, track_id, NULL)"
    return f"if(min({id_expr}) IS NULL, array(), array(min({id_expr}), max({id_expr})))"


class Snapshot:
    """A view of a store's tables as of one manifest version."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        self.spark = spark
        self._root = root
        self._manifest = manifest

    def _entry(self, name: str) -> dict:
        return self._manifest.get(name, {})

    def folders(
        self, table: str, runs: Iterable[RunTime | str] | None = None
    ) -> list[str]:
        folders_by_run = self._entry(table).get("runs", {})
        run_keys = folders_by_run if runs is None else {_run_key(run) for run in runs}
        return [
            folder
            for run_key in sorted(run_keys)
            for folder in folders_by_run.get(run_key, [])
        ]

    def edition(self, table: str, runs: Iterable[RunTime | str] | None = None) -> str:
        """Return a fingerprint that changes whenever the files of the table, or of the given runs, change."""
        return sha256(
            str(
                self.folders(table, runs) + self._entry(table).get("attached", [])
            ).encode()
        ).hexdigest()[:16]

    def has(self, table: str) -> bool:
        """Return whether a table has any files. If not, it is known to be empty without running a Spark job."""
        return bool(self.folders(table) or self._entry(table).get("attached"))

    def read(
        self, table: str, runs: Iterable[RunTime | str] | None = None
    ) -> DataFrame:
        """Read a whole table or only the given runs, pruning other partitions without listing their files."""
        return self._read_folders(table, self.folders(table, runs))

    def read_tracks(self, table: str, tracks_df: DataFrame) -> DataFrame:
        """Read the rows within the min/max `track_id` of `tracks_df`. Folders outside that range are not listed."""
        min_id, max_id = tracks_df.selectExpr("min(track_id)", "max(track_id)").first()
        if min_id is None:
            return self._read_folders(table, [])
        ranges = self.track_ranges(table)
        folders = [
            name
            for name, (lower, upper) in ranges.items()
            if lower <= max_id and min_id <= upper
        ]
        return self._read_folders(table, folders).filter(
            f"track_id BETWEEN {min_id}L AND {max_id}L"
        )

    def last_track_id(self, table: str) -> int:
        """Return the maximum `track_id` in a table, or 0 if it has none."""
        return max(
            (max_id for _, max_id in self.track_ranges(table).values()), default=0
        )

    def _measure_tracks(
        self, table: str, folder_by_run: dict[RunTime, str]
    ) -> dict[str, list[int]]:
        """Compute the [min, max] track id of each run folder in one load. Folders without ids get an empty list."""
        df = self._read_folders(table, list(folder_by_run.values())).filter(
            "track_id IS NOT NULL"
        )
        ranges = dict(
            df.groupBy("basetime")
            .agg(*aliased_columns(ends="array(min(track_id), max(track_id))"))
            .collect()
        )
        return {folder: ranges.get(run, []) for run, folder in folder_by_run.items()}

    def track_ranges(self, table: str) -> dict[str, list[int]]:
        """Return the non-empty track id ranges by folder, backfilling older folders that have no recorded range."""
        ranges = dict(self._entry(table).get("track_ids", {}))
        for run in self.runs(table):
            for folder in set(self.folders(table, [run])) - ranges.keys():
                ranges |= self._measure_tracks(table, {run: folder})
                self._entry(table)["track_ids"] = ranges
        return {folder: bounds for folder, bounds in ranges.items() if bounds}

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = STORED_TABLE_SCHEMAS[table]
        paths = [self._root / folder for folder in folders] + self._entry(table).get(
            "attached", []
        )
        if not paths:
            return conform_to_schema(
                self.spark.range(0).filter("false").select(), schema
            )
        reader = self.spark.read.schema(schema)
        if "basetime" in schema.names:
            reader = reader.option("basePath", self._root / "data")
        return reader.parquet(*paths).selectExpr(*schema.names)

    def runs(self, table: str) -> list[RunTime]:
        """Return the runs that have rows in a table, oldest first."""
        run_keys = sorted(self._entry(table).get("runs", {}))
        return [
            None if run_key == _NO_RUN else datetime.fromisoformat(run_key)
            for run_key in run_keys
        ]

    def notes(self, topic: str) -> dict:
        """Return the progress metadata that a job committed along with its data."""
        return self._entry(topic).get("notes", {})


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads include its uncommitted writes; reads through `before` do not."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        super().__init__(spark, root, manifest)
        self.before = Snapshot(spark, root, manifest)
        self.entries: dict[str, dict] = {}

    def _entry(self, name: str) -> dict:
        if name not in self.entries:
            self.entries.setdefault(name, copy.deepcopy(self._manifest.get(name, {})))
        return self.entries[name]

    def append(
        self,
        table: str,
        df: DataFrame,
        subfolders: Mapping[str, str] | None = None,
        order: Sequence[str] = (),
        rebalance: bool = True,
        options: Mapping[str, object] | None = None,
        expected_runs: Sequence[RunTime | str] = (),
    ) -> list[RunTime]:
        """Append rows, matching columns by name, and return the runs that were written.

        Output is partitioned by run and then by the SQL expressions in `subfolders`. Files are sorted by `order` and
        written with the Parquet `options`. Rebalancing coalesces small partitions and splits large ones across tasks;
        disable it to avoid a shuffle when rows are already evenly distributed.

        Each task sees few runs, so it writes their files concurrently instead of buffering rows for a sort. With
        `subfolders` there are too many partitions to keep a file open in each, so rows are sorted first.

        Track id ranges for a small number of `expected_runs` are observed during the write. Other runs are read back
        to compute their ranges.
        """
        schema = STORED_TABLE_SCHEMAS[table]
        subfolders = subfolders or {}
        options = dict(options or {})
        partition_cols = ["basetime", *subfolders] if "basetime" in schema.names else []
        df = conform_to_schema(df, schema).withColumns(derived_columns(**subfolders))
        if rebalance and partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if order or subfolders:
            df = df.sortWithinPartitions(*partition_cols, *order)
        elif partition_cols:
            options.setdefault("parquet.block.size", _ROW_GROUP_BYTES)
        observation, range_exprs = Observation(), {}
        if (
            table in TRACK_INDEXED_TABLES
            and 0 < len(expected_runs) <= _MAX_OBSERVED_RUNS
        ):
            range_exprs = {
                _run_key(run): _track_id_range_expr(run) for run in expected_runs
            }
            df = df.observe(observation, *aliased_columns(**range_exprs))
        load_folder = f"data/load={table}-{uuid4().hex}"
        df.write.options(**options).partitionBy(partition_cols).parquet(
            self._root / load_folder
        )

        new_folders = (
            {None: load_folder}
            if not partition_cols
            else self._run_folders(load_folder)
        )
        folders_by_run = self._entry(table).setdefault("runs", {})
        for run, folder in new_folders.items():
            folders_by_run.setdefault(_run_key(run), []).append(folder)
        if new_folders and table in TRACK_INDEXED_TABLES:
            metrics = observation.get if range_exprs else {}
            ranges = {
                folder: list(metrics[_run_key(run)])
                for run, folder in new_folders.items()
                if _run_key(run) in metrics
            }
            if unobserved_folders := {
                run: folder
                for run, folder in new_folders.items()
                if folder not in ranges
            }:
                ranges |= self._measure_tracks(table, unobserved_folders)
            self._entry(table).setdefault("track_ids", {}).update(ranges)
        return list(new_folders)

    def _run_folders(self, load_folder: str) -> dict[RunTime, str]:
        names = [
            name
            for name in self._root.children(load_folder)
            if name.startswith("basetime=")
        ]
        values = {name: unquote(name.removeprefix("basetime=")) for name in names}
        return {
            (
                None if value == _NULL_PARTITION else parse_run_time(value)
            ): f"{load_folder}/{name}"
            for name, value in values.items()
        }

    def replace(
        self, table: str, df: DataFrame, runs: Iterable[RunTime] | None = None, **kwargs
    ) -> list[RunTime]:
        """Overwrite a whole table or only the given runs. `df` may safely read from the data being overwritten."""
        if runs is None:
            self._entry(table).clear()
        runs = list(runs or ())
        self.drop_runs(table, runs)
        return self.append(table, df, expected_runs=runs, **kwargs)

    def _take_run(
        self, table: str, run_key: str
    ) -> tuple[list[str], dict[str, list[int]]]:
        """Remove a run from a table, and return its folders and their recorded track id ranges."""
        folders = self._entry(table).get("runs", {}).pop(run_key, [])
        ranges = self._entry(table).get("track_ids", {})
        return folders, {
            folder: ranges.pop(folder) for folder in folders if folder in ranges
        }

    def drop_runs(self, table: str, runs: Iterable[RunTime]) -> None:
        for run_key in map(_run_key, runs):
            self._take_run(table, run_key)

    def keep_subfolders(self, table: str, names: set[str]) -> None:
        """Retain only the named partition subfolders of a table, without copying data."""
        for run_key in list(self._entry(table).get("runs", {})):
            folders, _ = self._take_run(table, run_key)
            folders_to_list = [
                folder
                for folder in folders
                if names and folder.rpartition("/")[2] not in names
            ]
            subfolders = [
                f"{folder}/{name}"
                for folder in folders_to_list
                for name in self._root.children(folder)
            ]
            if retained_folders := [
                folder
                for folder in folders + subfolders
                if folder.rpartition("/")[2] in names
            ]:
                self._entry(table)["runs"][run_key] = retained_folders

    def move_runs(self, source: str, target: str, runs: Iterable[RunTime]) -> None:
        """Append runs to `target` and drop them from `source`, without copying data. The schemas must match."""
        if STORED_TABLE_SCHEMAS[source] != STORED_TABLE_SCHEMAS[target]:
            raise ValueError(f"{source} and {target} have different columns")
        for run_key in map(_run_key, runs):
            folders, ranges = self._take_run(source, run_key)
            if folders:
                self._entry(target).setdefault("runs", {}).setdefault(
                    run_key, []
                ).extend(folders)
                self._entry(target).setdefault("track_ids", {}).update(ranges)

    def attach(self, table: str, location: str) -> None:
        """Register external Parquet files, such as a shared grid, as the data of an unpartitioned table."""
        if "basetime" in STORED_TABLE_SCHEMAS[table].names:
            raise ValueError(f"{table} is laid out by run and has to be copied")
        self.entries[table] = {"attached": [Folder(self.spark, location).location]}

    def note(self, topic: str, metadata: dict) -> None:
        self._entry(topic)["notes"] = metadata


class Store:
    """The tables under one root folder. A missing folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._known_version = 0
        configure_listing_parallelism(spark)

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"manifests/{version:010d}.json"

    def version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so an exponential search finds it quickly."""
        stride = 1
        while stride:
            if self.root.has(
                self._manifest_name(candidate := self._known_version + stride)
            ):
                self._known_version, stride = candidate, 2 * stride
            else:
                stride //= 2
        return self._known_version

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self.root.read_text(self._manifest_name(version)))
            if version
            else {}
        )

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables at the latest version."""
        return Snapshot(self.spark, self.root, self._manifest(self.version()))

    def read(
        self, table: str, runs: Iterable[RunTime | str] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, runs)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits. Nothing is committed if the block raises."""
        base_manifest = self._manifest(self.version())
        txn = Transaction(self.spark, self.root, base_manifest)
        with open_files_per_task(self.spark, _MAX_OPEN_RUNS):
            yield txn
        changed_entries = {
            name: entry
            for name, entry in txn.entries.items()
            if entry != base_manifest.get(name, {})
        }
        while changed_entries:
            version = self.version()
            current_manifest = self._manifest(version)
            if conflicts := [
                name
                for name in txn.entries
                if current_manifest.get(name) != base_manifest.get(name)
            ]:
                raise ConcurrentModificationError(
                    f"Changed by another job: {', '.join(conflicts)}"
                )
            if self.root.publish_text(
                self._manifest_name(version + 1),
                json.dumps(current_manifest | changed_entries),
            ):
                break
        for listener in list(_LISTENERS.get(self.root.location, {}).values()):
            listener(set(changed_entries))

    def follow(self, key: object, listener: Callable[[set[str]], None]) -> None:
        """Register a listener that receives the changed table names whenever this process commits to this store.

        It replaces any listener previously registered under the same key, on any store.
        """
        remove_listener(key)
        _LISTENERS.setdefault(self.root.location, {})[key] = listener

    def export_folder(self, name: str) -> str:
        """Return the stable path of an export, which contains only its latest version."""
        return self.root / f"exports/{name}"

    @contextmanager
    def new_export(self, name: str) -> Iterator[str]:
        """Yield a staging folder for an export, and move it to `export_folder` if the `with` block succeeds.

        The previous version is archived under `editions`, where `unused_folders` lists it.
        """
        staging_folder = f"editions/{name}-{uuid4().hex}"
        target_folder = f"exports/{name}"
        yield self.root / staging_folder
        if self.root.has(target_folder):
            self.root.move(target_folder, f"editions/{name}-{uuid4().hex}")
        self.root.move(staging_folder, target_folder)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest manifest. This includes uncommitted output of running jobs."""
        entries = self._manifest(self.version()).values()
        referenced = {
            folder
            for entry in entries
            for folders in entry.get("runs", {}).values()
            for folder in folders
        }
        candidates = [f"editions/{name}" for name in self.root.children("editions")]
        for load_folder in (f"data/{name}" for name in self.root.children("data")):
            candidates += [
                f"{load_folder}/{name}"
                for name in self.root.children(load_folder)
                if name.startswith("basetime=")
            ] or [load_folder]
        partly_referenced = set(candidates) & {
            folder.rpartition("/")[0] for folder in referenced
        }
        candidates += [
            f"{folder}/{name}"
            for folder in sorted(partly_referenced)
            for name in self.root.children(folder)
        ]
        return [
            self.root / folder
            for folder in candidates
            if folder not in referenced and folder not in partly_referenced
        ]
