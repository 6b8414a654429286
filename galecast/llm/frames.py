"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from galecast.llm.kernels.blocks import BLOCK_SCHEMA, add_blocks, from_blocks

HOT_KEYS = 4096
BATCH_BYTES = 4 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`. This does not affect results.

    Spark's default suits narrow rows. With long texts, each task would hold several default-sized batches off-heap.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def make_arrow_udf(
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps a task's Arrow arrays to one value per row."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(batches)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns of the same names.

    The struct goes through `explode` so that a downstream filter reuses it instead of evaluating it a second time.
    """
    name = unique_column_name(df, "_record")
    nested = df.withColumn(name, explode(array(struct)))
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def skew_safe_left_join(
    df: DataFrame, key: Column, table: DataFrame, salt: Column
) -> DataFrame:
    """Left-join a lookup table on a 64-bit key that may be heavily skewed.

    `table` has one row per `key`, with its frequency in `uses` and the columns to add. It is read twice, so it should
    be materialised. Its `HOT_KEYS` most frequent keys are broadcast. Rows that match them are salted for the shuffle
    with a hash of `salt` and their source partition id, which distributes even identical rows and is deterministic
    across task retries. No key left to the shuffle join can account for more than 1 / `HOT_KEYS` of the rows.
    """
    key_col, hot_col, cold_col = (
        unique_column_name(df, base_name) for base_name in ("_key", "_hot", "_cold")
    )
    payload = F.struct(*table.drop("key", "uses").columns)
    hot_rows = table.orderBy(desc("uses"), "key").limit(HOT_KEYS)
    salted_key = xxhash64(key_col, salt, spark_partition_id())
    joined = (
        df.withColumn(key_col, key)
        .join(
            broadcast(
                hot_rows.select(col("key").alias(key_col), payload.alias(hot_col))
            ),
            key_col,
            "left",
        )
        .withColumn(
            key_col, when(col(hot_col).isNull(), col(key_col)).otherwise(salted_key)
        )
        .join(
            table.select(col("key").alias(key_col), payload.alias(cold_col)),
            key_col,
            "left",
        )
    )
    return with_struct_fields(joined, coalesce(hot_col, cold_col)).drop(
        key_col, hot_col, cold_col
    )


def sum_array_blocks(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the arrays that tasks emitted with `as_blocks`. The sum runs on executors; only the result is collected."""
    return from_blocks(
        blocks.repartition("block").mapInArrow(add_blocks, BLOCK_SCHEMA).collect(),
        shape,
    )
