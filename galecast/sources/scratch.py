"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from galecast.functions.columns import aliased_columns
from galecast.sources.folders import Folder

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")
_MATERIALIZE_ENABLED: ContextVar[bool] = ContextVar(
    "intermediate results may be written", default=True
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when its `scratch_scope` or the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="galecast-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = Folder(spark, checkpoint_dir).make_temporary(f"galecast-{label}")
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in a `with` block on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            Folder(spark, folder).discard_temporary()


@contextmanager
def writing_nothing() -> Iterator[None]:
    """Disable materialization within a `with` block, for dry runs. Intermediate results are recomputed as needed."""
    token = _MATERIALIZE_ENABLED.set(False)
    try:
        yield
    finally:
        _MATERIALIZE_ENABLED.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and give the planner accurate size statistics."""
    if not _MATERIALIZE_ENABLED.get():
        return df
    location = f"{scratch_folder(df.sparkSession, 'rows')}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_observed(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    if not _MATERIALIZE_ENABLED.get():
        return df, df.agg(*aliased_columns(**aggregates)).first().asDict()
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *aliased_columns(**aggregates))
    )
    return materialized_df, observation.get


def materialize_counted(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same pass."""
    materialized_df, metrics = materialize_observed(df, n=f"count_if({condition})")
    return materialized_df, metrics["n"]
