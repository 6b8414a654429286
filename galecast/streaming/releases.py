"""Forecast each storm once its ensemble is complete, instead of recomputing it on every micro-batch.

A storm's first unreleased message opens an *edition*, which is released when the last regular member arrives or a
timeout expires. Late messages and corrections open further editions. Event time comes from `received_at`, so results
depend on neither processing time nor micro-batch boundaries. When the feed is idle, markers advance the watermark.

Unreleased messages are buffered in the store's `waiting_messages` table, which no view reads. On release, one
transaction moves them to `track_feed` and logs the edition in `forecast_editions`. The forecast job then reads them.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from galecast.domain import ENSEMBLE_SIZE, MAX_SID_LENGTH, STORM_KEY
from galecast.functions.columns import aliased_columns, named_struct
from galecast.functions.times import parse_run_time
from galecast.kernels.editions import EDITION_SCHEMA, STATE_SCHEMA, release_editions
from galecast.operators.wind import WindModel
from galecast.plans.forecast import process_feed, storm_outcomes
from galecast.session import run_in_parallel
from galecast.sources.scratch import materialize
from galecast.sources.store import Transaction, Snapshot, Store
from galecast.streaming.sinks import read_landing_stream, write_stream

DEFAULT_WAIT = timedelta(hours=3)

_RELEASED_RUNS_TABLE = "released_runs"
_VALID_MESSAGE_CONDITION = f"coalesce(basetime IS NOT NULL AND received_at IS NOT NULL AND length(sid) <= {MAX_SID_LENGTH}, false)"
# Spark's watermark cannot be negative, so event time is measured from this epoch.
_EPOCH = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _timestamp_to_micros(timestamp: str) -> str:
    return f"bigint(cast({timestamp} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000)"


def _micros_to_timestamp(micros: str) -> str:
    return f"{_EPOCH} + INTERVAL '0.000001' SECOND * {micros}"


def mark_feed_complete(store: Store, until: datetime | str) -> None:
    """Write a marker that the feed is complete up to and including `until`, which releases all editions due by then."""
    store.root.publish_text(
        f"markers/{uuid4().hex}.txt", parse_run_time(until).isoformat()
    )


def _build_edition_stream(
    messages_df: DataFrame, store: Store, wait: timedelta, ensemble_size: int
) -> DataFrame:
    """Build the stream of released editions.

    Messages and markers advance the watermark through separate event-time rows. The rows that reach the stateful
    operators have a null event time, so Spark never drops them as late data.
    """
    markers_df = store.spark.readStream.text(store.root / "markers/*.txt")
    marker_times_df = markers_df.selectExpr(
        "cast(value AS TIMESTAMP_NTZ) + INTERVAL '0.001' SECOND AS received_at"
    )
    event_times_df = (
        messages_df.select("received_at")
        .union(marker_times_df)
        .selectExpr(f"timestamp_micros({_timestamp_to_micros('received_at')}) AS now")
    )
    member_expr = "coalesce(if(is_ensemble, int(ensemble_no), 0), 0)"
    arrivals_df = messages_df.where(_VALID_MESSAGE_CONDITION).select(
        "message_id",
        "sid",
        *aliased_columns(
            run=_timestamp_to_micros("basetime"),
            received=_timestamp_to_micros("received_at"),
            member=member_expr,
        ),
    )
    release_fn = partial(
        release_editions,
        wait=wait // timedelta(microseconds=1),
        ensemble_size=ensemble_size,
    )
    edition_struct = named_struct(
        basetime=_micros_to_timestamp("run"),
        sid="sid",
        edition_no="edition_no",
        released_at=_micros_to_timestamp("released"),
        reason="reason",
        n_messages="n_messages",
    )
    return (
        arrivals_df.unionByName(event_times_df, allowMissingColumns=True)
        .withWatermark("now", "0 seconds")
        .where("now IS NULL")
        .dropDuplicates(["message_id"])
        .groupBy("run", "sid")
        .applyInPandasWithState(
            lambda storm_key, batches, state: release_fn(storm_key, batches, state),
            EDITION_SCHEMA,
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(*aliased_columns(edition=edition_struct))
    )


def _buffer_and_release_messages(change: Transaction, batch: DataFrame) -> None:
    """Buffer the batch's messages, log its editions, and move the released messages to `track_feed`."""
    batch = materialize(batch)
    grouped_by_run = batch.groupBy(
        *aliased_columns(run="coalesce(message.basetime, edition.basetime)")
    )
    edition_counts = dict(
        grouped_by_run.agg(*aliased_columns(n="count(edition)")).collect()
    )
    messages_df, editions_df = (
        batch.where(f"{column} IS NOT NULL").select(f"{column}.*")
        for column in ("message", "edition")
    )
    released_runs = [run for run, count in edition_counts.items() if count]
    change.note(
        _RELEASED_RUNS_TABLE, {"runs": [run.isoformat() for run in released_runs]}
    )
    if not (runs := list(edition_counts)):
        return

    new_messages_df = messages_df.join(
        change.read("track_feed", runs), "message_id", "left_anti"
    )
    cutoffs_df = editions_df.groupBy(*STORM_KEY).agg(
        *aliased_columns(released_at="max(released_at)")
    )
    buffered_df = (
        change.read("waiting_messages", runs)
        .unionByName(new_messages_df)
        .join(cutoffs_df, STORM_KEY, "left")
    )
    # Invalid messages, such as those without a storm, skip the buffer. The forecast job rejects them with a reason.
    release_condition = (
        f"NOT {_VALID_MESSAGE_CONDITION} OR coalesce(received_at <= released_at, false)"
    )
    run_in_parallel(
        change.spark,
        partial(
            change.append,
            "track_feed",
            buffered_df.where(release_condition).drop("released_at"),
        ),
        partial(
            change.replace,
            "waiting_messages",
            buffered_df.where(f"NOT ({release_condition})").drop("released_at"),
            runs,
        ),
        partial(change.append, "forecast_editions", editions_df),
    )


def forecast_on_release(
    landing: str,
    store: Store,
    every: str | None = None,
    wait: timedelta = DEFAULT_WAIT,
    ensemble_size: int = ENSEMBLE_SIZE,
    model: WindModel = WindModel(),
    afterwards: Callable[[Store], object] | None = None,
) -> StreamingQuery:
    """Stream from a landing directory and forecast a storm from all its released messages on each new edition.

    An ensemble is complete once members 1 to `ensemble_size` have arrived. Messages are deduplicated. An out-of-order
    message is not dropped; its timeout starts at the current watermark. The `afterwards` callback runs after every
    micro-batch that releases an edition.
    """
    messages_df = read_landing_stream(store.spark, landing, "track_feed")
    events_df = messages_df.selectExpr("struct(*) AS message").unionByName(
        _build_edition_stream(messages_df, store, wait, ensemble_size),
        allowMissingColumns=True,
    )

    def forecast_released_runs() -> None:
        snapshot = store.snapshot()
        if runs := snapshot.notes(_RELEASED_RUNS_TABLE)["runs"]:
            process_feed(
                store, snapshot.read("track_feed", runs), model, afterwards=afterwards
            )

    return write_stream(
        events_df,
        store,
        "releases",
        _buffer_and_release_messages,
        every,
        forecast_released_runs,
    )


def read_edition_log(snapshot: Snapshot) -> DataFrame:
    """Return all released editions, with the current `n_tracks`, `n_winds` and `max_wind` on each storm's latest one."""
    editions_df = snapshot.read("forecast_editions")
    stats_df = storm_outcomes(snapshot).select(
        *STORM_KEY, "n_tracks", "n_winds", "max_wind"
    )
    latest_df = (
        editions_df.groupBy(*STORM_KEY)
        .agg(*aliased_columns(edition_no="max(edition_no)"))
        .join(stats_df, STORM_KEY, "left")
    )
    return editions_df.join(
        latest_df.fillna(0, ["n_tracks", "n_winds"]), [*STORM_KEY, "edition_no"], "left"
    )
