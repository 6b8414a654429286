"""Shared streaming helpers: the file source, checkpointing, and exactly-once writes to a store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from galecast.functions.columns import aliased_columns
from galecast.functions.times import RunTime
from galecast.schemas import TABLE_SCHEMAS
from galecast.sources.scratch import scratch_scope
from galecast.sources.store import Transaction, Store

BatchWriter = Callable[[Transaction, DataFrame], None]


def read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(landing))


def _apply_batch_once(
    store: Store,
    job_name: str,
    write_batch: BatchWriter,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Commit a micro-batch's writes atomically with its batch ID, which is used to detect replays.

    A replayed batch is still evaluated, because Spark commits a batch's state only after its rows have been consumed.
    """
    progress_key = f"stream_{job_name}"
    progress = {
        "query_id": store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        "batch_id": batch_id,
    }
    with scratch_scope(store.spark), store.change() as txn:
        if txn.notes(progress_key) == progress:
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(txn, batch_df)
            txn.note(progress_key, progress)


def write_stream(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    write_batch: BatchWriter,
    trigger_interval: str | None,
    afterwards: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Write each micro-batch of new or updated rows exactly once, resuming from the job's checkpoint in the store.

    With a `trigger_interval` such as '1 minute', the query keeps running. Otherwise it processes the available data
    and stops. The `afterwards` callback runs after every micro-batch, including replays, and must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _apply_batch_once(store, job_name, write_batch, batch_df, batch_id)
        if afterwards:
            afterwards()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", store.root / f"checkpoints/{job_name}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def upsert_aggregates(
    txn: Transaction,
    table: str,
    runs: Sequence[RunTime],
    updates_df: DataFrame,
    **agg_funcs: str,
) -> DataFrame:
    """Upsert rows for the given runs into an aggregate table and return those runs' updated aggregates.

    `agg_funcs` maps each value column to its aggregate function; the other columns form the grouping key. Unlike
    streaming state without a watermark, the table adds no overhead for runs that a micro-batch does not affect.
    """
    group_keys = [column for column in updates_df.columns if column not in agg_funcs]
    agg_exprs = aliased_columns(
        **{column: f"{agg_func}({column})" for column, agg_func in agg_funcs.items()}
    )
    txn.replace(
        table,
        updates_df.unionByName(txn.read(table, runs))
        .groupBy(*group_keys)
        .agg(*agg_exprs),
        runs,
    )
    return txn.read(table, runs)
