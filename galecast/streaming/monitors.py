"""Streaming jobs that maintain running aggregates and publish the groups updated by each micro-batch.

Every aggregate is a set, a maximum or a count of deduplicated rows, so duplicates and arrival order have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from galecast.domain import ENSEMBLE_SIZE, STORM_KEY
from galecast.functions.columns import derived_columns, aliased_columns
from galecast.functions.times import add_hours
from galecast.operators.ensemble import (
    MEMBER_BITMASK,
    MEMBER_WORD_INDEX,
    filter_gale_winds,
    get_member_winds,
)
from galecast.operators.hazard import STORM_CELL_KEY
from galecast.sources.store import Transaction, Store, distinct_runs
from galecast.streaming.sinks import (
    upsert_aggregates,
    read_landing_stream,
    write_stream,
)

LATE_AFTER_HOURS = 12


def watch_run_progress(
    landing: str, store: Store, every: str | None = None, size: int = ENSEMBLE_SIZE
) -> StreamingQuery:
    """Maintain each storm's message count, member count and ensemble completion time in `run_progress`.

    Previously seen messages are partitioned by run, so a micro-batch processes only the runs it affects.
    """
    table = "run_progress"
    first_arrival_exprs = (
        f"min(if(member = {member_no}, received_at, NULL))"
        for member_no in range(1, size + 1)
    )
    agg_exprs = aliased_columns(
        n_messages="count(*)",
        n_late=f"count_if(received_at > {add_hours('basetime', LATE_AFTER_HOURS)})",
        last_received="max(received_at)",
        arrived=f"array_compact(array({', '.join(first_arrival_exprs)}))",
    )
    completion_columns = derived_columns(
        n_members="size(arrived)",
        complete_at=f"if(size(arrived) = {size}, array_max(arrived), NULL)",
    )

    def write_batch(txn: Transaction, messages_df: DataFrame) -> None:
        runs = distinct_runs(messages_df)
        merged_df = upsert_aggregates(
            txn, "run_progress_messages", runs, messages_df, received_at="min"
        )
        txn.replace(
            table,
            merged_df.groupBy(*STORM_KEY)
            .agg(*agg_exprs)
            .withColumns(completion_columns)
            .drop("arrived"),
            runs,
        )

    stream_df = (
        read_landing_stream(store.spark, landing, "track_feed")
        .filter("sid IS NOT NULL")
        .selectExpr(
            "message_id",
            "received_at",
            *STORM_KEY,
            "if(is_ensemble, ensemble_no, NULL) AS member",
        )
    )
    return write_stream(stream_df, store, table, write_batch, every)


def watch_country_peaks(
    landing: str, store: Store, every: str | None = None, window_hours: int = 6
) -> StreamingQuery:
    """Maintain each storm's peak wind and gale cell count per country and time window in `country_peaks`.

    Previously seen cells are stored as bitmaps of 64 IDs each, so row size does not depend on the size of a country.
    """
    table = "country_peaks"
    group_keys = [*STORM_KEY, "country_id", "window_start"]

    def write_batch(txn: Transaction, winds_df: DataFrame) -> None:
        land_cells_df = (
            store.read("grid_cells")
            .filter("country_id IS NOT NULL")
            .select("cell_id", "country_id")
        )
        bitmap_columns = aliased_columns(
            word="shiftright(cell_id, 6)", cells="shiftleft(1L, int(cell_id & 63))"
        )
        updates_df = winds_df.join(land_cells_df, "cell_id").select(
            *group_keys, *bitmap_columns, "value"
        )
        runs = distinct_runs(winds_df)
        merged_df = upsert_aggregates(
            txn, "country_peak_cells", runs, updates_df, cells="bit_or", value="max"
        )
        peaks_df = merged_df.groupBy(*group_keys).agg(
            *aliased_columns(peak_wind="max(value)", n_cells="sum(bit_count(cells))")
        )
        txn.replace(table, peaks_df, runs)

    window_start = window("valid_time", f"{window_hours} hours").start
    stream_df = filter_gale_winds(
        read_landing_stream(store.spark, landing, "wind_series")
    ).withColumn("window_start", window_start)
    return write_stream(stream_df, store, table, write_batch, every)


def raise_gale_alerts(
    landing: str, store: Store, every: str | None = None, size: int = ENSEMBLE_SIZE
) -> StreamingQuery:
    """Append one row per storm and cell to `gale_alerts` as soon as at least half the ensemble forecasts a gale there.

    Each micro-batch is joined with the currently stored members, so the job picks up new runs.
    """
    table = "gale_alerts"

    def write_batch(txn: Transaction, series_df: DataFrame) -> None:
        winds_df = get_member_winds(series_df, store.read("storm_members"), size)
        updates_df = winds_df.select(
            *STORM_CELL_KEY,
            *aliased_columns(word=MEMBER_WORD_INDEX, members=MEMBER_BITMASK),
        )
        runs = distinct_runs(series_df)
        alerts_df = (
            upsert_aggregates(
                txn, "gale_alert_members", runs, updates_df, members="bit_or"
            )
            .groupBy(*STORM_CELL_KEY)
            .agg(*aliased_columns(n_members="sum(bit_count(members))"))
            .filter(f"2 * n_members >= {size}")
            .select(*STORM_CELL_KEY)
        )
        txn.append(
            table, alerts_df.join(txn.read(table, runs), STORM_CELL_KEY, "left_anti")
        )

    return write_stream(
        read_landing_stream(store.spark, landing, "wind_series"),
        store,
        table,
        write_batch,
        every,
    )
