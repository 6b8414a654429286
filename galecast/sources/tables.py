"""Helpers for opening a set of tables and importing it into a store."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from galecast.functions.times import RunTime, in_runs
from galecast.schemas import STORED_TABLE_SCHEMAS, TABLE_SCHEMAS
from galecast.session import run_in_parallel
from galecast.sources.scratch import scratch_folder
from galecast.sources.store import Transaction, Snapshot, Store


class TableFolder:
    """A read-only folder with one `<table>.parquet` file or subfolder per table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def path(self, table: str) -> str:
        return f"{self.location}/{table}.parquet"

    def read(
        self, table: str, runs: Iterable[RunTime | str] | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        return df if runs is None else df.filter(in_runs(runs))

    def read_tracks(self, table: str, tracks_df: DataFrame) -> DataFrame:
        """Read the whole table. Unlike a store, a plain folder has no track id ranges to use for pruning."""
        return self.read(table)


Tables = TableFolder | Snapshot


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a location as a store snapshot if it has a manifest, otherwise as a plain table folder."""
    store = Store(spark, location)
    return store.snapshot() if store.version() else TableFolder(spark, location)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    tables = open_tables(spark, location)
    return [tables.read(name) for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return open_tables(spark, location).read(name)


def _import_table(source: Tables, change: Transaction, table: str, share: bool) -> None:
    if (
        share
        and isinstance(source, TableFolder)
        and "basetime" not in STORED_TABLE_SCHEMAS[table].names
    ):
        change.attach(table, source.path(table))
        return
    df = source.read(table)
    if table == "track_points" and "basetime" not in df.columns:
        df = df.join(
            source.read("storm_members").select("track_id", "basetime"),
            "track_id",
            "left",
        )
    change.replace(table, df)


def import_tables(
    source: Tables, store: Store, *names: str, share: bool = False
) -> None:
    """Copy tables unchanged into a store, partitioning them by run and overwriting existing data.

    With `share`, unpartitioned tables from a plain table folder are referenced in place until they are overwritten.
    """
    with store.change() as txn:
        run_in_parallel(
            store.spark,
            *(partial(_import_table, source, txn, name, share) for name in names),
        )


def create_scratch_store(source: Tables, *names: str) -> Store:
    """Create a temporary store for a trial run, seeded with the named tables and deleted on application exit."""
    store = Store(source.spark, scratch_folder(source.spark, "store"))
    import_tables(source, store, *names, share=True)
    return store
