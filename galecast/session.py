"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates planning time for short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One forecast generates more classes than the default codegen cache holds, so every run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("galecast").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def open_files_per_task(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily allow up to `most` concurrent file writers per task to avoid sorting rows by output partition.

    Planned writes are disabled so that Spark makes this choice at write time. Otherwise, a write on another thread
    that outlives the block would get neither the sort nor the concurrent writers. Rows that are already sorted are
    written one file at a time.
    """
    with (
        setting(spark, "spark.sql.optimizer.plannedWrite.enabled", False),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most),
    ):
        yield


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to a few tasks per core instead of one per folder, unless a limit is already set."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, 4 * spark.sparkContext.defaultParallelism)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. Errors are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_once[Result](action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action across threads: the first caller runs it, and the others block until its result is cached."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
