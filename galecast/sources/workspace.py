"""Named result tables that later SQL steps and other sessions can query.

Each write of a persistent table creates an external backing table (an "edition" in the metadata) in a new directory,
and the table name is a catalog view over it. Replacing a table is therefore atomic across sessions, and a failed write
leaves the old rows in place. A metadata file per version lets a new application recover the tables without a metastore:

    <folder>/<name>/<edition>/part-*.parquet
    <folder>/<name>/<number>.json

Each append creates another backing table, which the view unions with the earlier ones, up to `MAX_TABLE_VERSIONS`.

As in the store, the files of superseded and dropped versions are left for a retention job; `unused_folders` lists the
directories to delete. Those versions can be restored until their files are deleted.
"""

import json
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from galecast.functions.columns import quoted_name, string_literal
from galecast.sources.folders import Folder
from galecast.sources.scratch import materialize

MAX_TABLE_VERSIONS = 16


class NameInUseError(ValueError):
    """Raised when a table or view with the given name already exists."""


def sql_name(name: str) -> str:
    """Validate a table or database name and lowercase it to match the catalog."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a letter followed by letters, digits and underscores"
        )
    return name.lower()


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {string_literal(location)}"
    )


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a catalog view or alter it atomically. CREATE OR REPLACE would drop the existing view first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _get_table_versions(description: dict | None) -> list[str]:
    """Return the names of the backing tables listed in a table's metadata, oldest first."""
    return (
        list(map(sql_name, [*description.get("earlier", ()), description["edition"]]))
        if description
        else []
    )


class Workspace:
    """Expose the tables saved in a directory as a catalog database, registering existing ones on initialization.

    Tables with a join key are written to `buckets` buckets, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = "default",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.database = sql_name(database)
        self._root = Folder(spark, folder)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        create_database(spark, self.database, self._root.location)
        for name in self.tables():
            self._declare(name, self._newest(name))

    def _descriptions(self, name: str) -> list[str]:
        return [
            filename
            for filename in self._root.children(name)
            if filename.endswith(".json")
        ]

    def _described(self, name: str, filename: str) -> dict | None:
        return json.loads(self._root.read_text(f"{name}/{filename}"))

    def _newest(self, name: str) -> dict | None:
        """Return a persistent table's latest metadata, or None if it was never saved or has been dropped."""
        metadata_files = self._descriptions(name)
        return self._described(name, metadata_files[-1]) if metadata_files else None

    def tables(self) -> list[str]:
        """Return the names of the persistent tables."""
        return [name for name in self._root.children("") if self._newest(name)]

    def version(self, name: str) -> int:
        """Return a persistent table's version number, which each save, append, drop and restore increments."""
        return len(self._descriptions(sql_name(name)))

    def _is_foreign(self, name: str) -> bool:
        return self.spark.catalog.tableExists(
            f"{self.database}.{name}"
        ) and not self._newest(name)

    def _declare(self, name: str, description: dict) -> None:
        bucket_clause, selects = "", []
        if join_key := description["join_key"]:
            columns = f"({quoted_name(join_key)})"
            bucket_clause = f"CLUSTERED BY {columns} SORTED BY {columns} INTO {description['buckets']} BUCKETS"
        for backing_table in _get_table_versions(description):
            storage_clause = f"USING parquet {bucket_clause} LOCATION {string_literal(self._root / f'{name}/{backing_table}')}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{backing_table} ({description['columns']}) {storage_clause}"
            )
            selects.append(f"SELECT * FROM {self.database}.{backing_table}")
        create_or_alter_view(
            self.spark, f"{self.database}.{name}", " UNION ALL ".join(selects)
        )

    def _write(
        self, df: DataFrame, name: str, join_key: str | None, buckets: int
    ) -> dict:
        backing_table = f"{name}_{uuid4().hex[:12]}"
        writer = df.write
        if join_key:
            # Rebalancing and bucketing use the same hash, so each bucket is one file unless Spark splits it due to skew.
            rebalanced_df = df.hint("rebalance", buckets, quoted_name(join_key))
            writer = rebalanced_df.write.bucketBy(buckets, join_key).sortBy(join_key)
        writer.saveAsTable(
            f"{self.database}.{backing_table}",
            "parquet",
            path=self._root / f"{name}/{backing_table}",
        )
        schema_ddl = df.schema.toNullable().toDDL()
        return {
            "edition": backing_table,
            "columns": schema_ddl,
            "join_key": join_key,
            "buckets": buckets,
        }

    def _switch(
        self, name: str, expected_version: int, description: dict | None
    ) -> None:
        """Commit new metadata if the table is still at `expected_version`. A `description` of None drops the table."""
        previous_metadata = self._newest(name)
        if not self._root.publish_text(
            f"{name}/{expected_version + 1:010d}.json", json.dumps(description)
        ):
            raise NameInUseError(f"{name} has just been changed by another job")
        if description:
            self._declare(name, description)
        else:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{name}")
        for backing_table in set(_get_table_versions(previous_metadata)) - set(
            _get_table_versions(description)
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{backing_table}")

    def save(
        self,
        df: DataFrame,
        name: str,
        *,
        temporary: bool = False,
        replace: bool = False,
        join_key: str | None = None,
    ) -> str:
        """Materialize a DataFrame of any schema as a table and return its SQL identifier.

        A `temporary` table is session-scoped. Persistent tables with the same `join_key` and bucket count join without
        a shuffle. An existing name raises `NameInUseError` unless `replace` is set; catalog tables created outside this
        workspace are never replaced. The DataFrame may read from the table it replaces.
        """
        name, catalog = sql_name(name), self.spark.catalog
        version = self.version(name)
        is_temporary = catalog.tableExists(name) and catalog.getTable(name).isTemporary
        if (
            self._is_foreign(name)
            or (is_temporary or self._newest(name))
            and not replace
        ):
            raise NameInUseError(name)
        if temporary:
            if join_key:
                raise ValueError("Only a lasting table can have a join key")
            materialize(df).createOrReplaceTempView(name)
            return name

        self._switch(name, version, self._write(df, name, join_key, self._buckets))
        catalog.dropTempView(name)
        return f"{self.database}.{name}"

    def append(self, df: DataFrame, name: str) -> None:
        """Atomically append rows to a persistent table. Column names and types must match, in any order.

        Only the new rows are written, using the table's existing bucketing. A table that already has
        `MAX_TABLE_VERSIONS` backing tables is compacted into one.
        """
        name, version = sql_name(name), self.version(name)
        if not (metadata := self._newest(name)):
            raise ValueError(f"{name} is no lasting table")
        # Another application may have changed the table since this one registered it.
        self._declare(name, metadata)
        existing_df = self.spark.table(f"{self.database}.{name}")
        if sorted(df.dtypes) != sorted(existing_df.dtypes):
            raise ValueError(
                f"{name} has the columns {existing_df.dtypes}, not {df.dtypes}"
            )
        df = df.select(*map(quoted_name, existing_df.columns))
        backing_tables = _get_table_versions(metadata)
        if len(backing_tables) >= MAX_TABLE_VERSIONS:
            df, backing_tables = existing_df.union(df), []
        self._switch(
            name,
            version,
            self._write(df, name, metadata["join_key"], metadata["buckets"])
            | {"earlier": backing_tables},
        )

    def drop(self, name: str) -> bool:
        """Drop the temporary table with this name, or else the persistent one. Return whether either existed."""
        name, version = sql_name(name), self.version(name)
        if self.spark.catalog.dropTempView(name):
            return True
        if existed := self._newest(name) is not None:
            self._switch(name, version, None)
        return existed

    def restore(self, name: str, version: int) -> None:
        """Restore a persistent table's rows and layout to an earlier `version` without copying data."""
        name = sql_name(name)
        metadata_files = self._descriptions(name)
        if not (
            1 <= version <= len(metadata_files)
            and (description := self._described(name, metadata_files[version - 1]))
        ):
            raise ValueError(f"{name} was no table at version {version}")
        if not self._root.has(f"{name}/{description['edition']}"):
            raise FileNotFoundError(
                f"The files of version {version} of {name} are gone"
            )
        if self._is_foreign(name):
            raise NameInUseError(name)
        self._switch(name, len(metadata_files), description)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories not referenced by each table's last `keep_versions` versions, including in-progress writes."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        unused_dirs = []
        for name in self._root.children(""):
            retained = [
                self._described(name, filename)
                for filename in self._descriptions(name)[-keep_versions:]
            ]
            data_dirs = (
                {
                    entry
                    for entry in self._root.children(name)
                    if entry.startswith(f"{name}_")
                }
                if retained
                else set()
            )
            unused_dirs += [
                self._root / f"{name}/{entry}"
                for entry in sorted(
                    data_dirs.difference(*map(_get_table_versions, retained))
                )
            ]
        return unused_dirs
