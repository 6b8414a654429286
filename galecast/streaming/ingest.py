"""Streaming jobs that ingest data into the store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from galecast.domain import MEMBER_KEY
from galecast.functions.columns import derived_columns, aliased_columns
from galecast.functions.times import in_runs
from galecast.operators.joins import null_safe_join
from galecast.operators.quality import with_unknown_key
from galecast.operators.wind import WindModel
from galecast.plans.forecast import process_feed, stored_tracks
from galecast.plans.staging import parents_of
from galecast.schemas import SERIES_SCHEMA
from galecast.session import run_in_parallel
from galecast.sources.store import Transaction, Snapshot, Store, distinct_runs
from galecast.streaming.sinks import read_landing_stream, write_stream

_AFFECTED_TABLE = "ingest_touched"


def ingest_forecasts(
    landing: str,
    store: Store,
    every: str | None = None,
    model: WindModel = WindModel(),
    afterwards: Callable[[Store], object] | None = None,
) -> StreamingQuery:
    """Run the forecast job on track messages as they arrive.

    A late message or a correction can change a storm's entire corridor, so messages are retained in the store's
    `track_feed` table. Each storm whose tracks have changed is recomputed from all of its messages and overwritten.
    The `afterwards` callback runs after every micro-batch, for example to refresh the snapshots.
    """

    def append_messages(txn: Transaction, messages_df: DataFrame) -> None:
        runs = txn.append("track_feed", messages_df)
        txn.note(_AFFECTED_TABLE, {"runs": [run.isoformat() for run in runs if run]})

    def recompute_forecasts() -> None:
        snapshot = store.snapshot()
        process_feed(
            store,
            snapshot.read("track_feed", snapshot.notes(_AFFECTED_TABLE)["runs"]),
            model,
            afterwards=afterwards,
        )

    return write_stream(
        read_landing_stream(store.spark, landing, "track_feed"),
        store,
        "forecasts",
        append_messages,
        every,
        recompute_forecasts,
    )


def read_ingested_tracks(snapshot: Snapshot) -> DataFrame:
    """Return each track stored by `ingest_forecasts` with its source message ID, row counts and maximum wind."""
    latest_messages_df = (
        snapshot.read("track_feed")
        .groupBy(*MEMBER_KEY)
        .agg(*aliased_columns(message_id="max(message_id)"))
    )
    tracks_df = null_safe_join(stored_tracks(snapshot), latest_messages_df, MEMBER_KEY)
    return tracks_df.select(
        "message_id", *MEMBER_KEY, "n_points", "n_winds", "max_wind"
    )


def load_series(landing: str, store: Store, every: str | None = None) -> StreamingQuery:
    """Deduplicate and append incoming series rows with valid foreign keys, and write the rest to `rejected_series`.

    Rows are deduplicated against the stored rows of the same runs and tracks, because streaming deduplication would
    have to keep the entire table in state.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checked_df = with_unknown_key(batch_df, parents_of(txn, "wind_series"))
        flagged_df = checked_df.withColumns(
            derived_columns(reason="concat('unknown_', unknown_key)")
        ).drop("unknown_key")
        valid_df = flagged_df.filter("reason IS NULL").drop("reason").distinct()
        existing_df = txn.read("wind_series", distinct_runs(batch_df))
        existing_for_tracks_df = null_safe_join(
            existing_df,
            batch_df.select("track_id").distinct(),
            ["track_id"],
            "left_semi",
        )
        new_df = null_safe_join(
            valid_df, existing_for_tracks_df, SERIES_SCHEMA.names, "left_anti"
        )
        run_in_parallel(
            store.spark,
            partial(txn.append, "wind_series", new_df),
            partial(
                txn.append, "rejected_series", flagged_df.filter("reason IS NOT NULL")
            ),
        )

    return write_stream(
        read_landing_stream(store.spark, landing, "series_staging"),
        store,
        "series",
        write_batch,
        every,
    )


def follow_latest_run(
    landing: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest run's members in `latest_run`. A newer run replaces them and older runs are ignored."""
    table = "latest_run"

    def write_batch(txn: Transaction, members_df: DataFrame) -> None:
        existing_runs = txn.runs(table)
        latest_runs = sorted(
            filter(
                None,
                [*existing_runs, members_df.selectExpr("max(basetime)").first()[0]],
            )
        )[-1:]
        txn.drop_runs(table, set(existing_runs) - set(latest_runs))
        new_members_df = (
            members_df.filter(in_runs(latest_runs))
            .distinct()
            .join(txn.read(table), "track_id", "left_anti")
        )
        txn.append(table, new_members_df, rebalance=False)

    return write_stream(
        read_landing_stream(store.spark, landing, "storm_members"),
        store,
        table,
        write_batch,
        every,
    )
