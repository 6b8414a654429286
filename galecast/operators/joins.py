"""Join strategies, mainly for joins with a large fan-out.

Spark estimates an exploded DataFrame at the size of its source and sizes tasks by their input. By default it may
broadcast the exploded side and run the whole expansion in one task. These helpers use measured sizes instead.
"""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from galecast.functions.columns import derived_columns, aliased_columns
from galecast.sources.scratch import materialize_observed

TARGET_TASK_BYTES = 128 << 20
ROWS_PER_SALT = 5_000
SALTS_PER_TASK = 16
# Salt count for a key, from its lookup row count. The square root balances replication against the work per salt.
BALANCED_SALT_COUNT = "int(ceil(sqrt(count(*)) / 2))"

# Spark compares its broadcast threshold with compressed sizes. Uncompressed rows may be this many times larger.
_DECOMPRESSION_FACTOR = 4


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, skipping those of unknown size."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in Spark's row format: one word plus any variable-length data."""
    if isinstance(data_type, StructType):
        return f"16 + {row_size_expr(data_type, f'{value_expr}.')}"
    if isinstance(data_type, ArrayType):
        item_size = _value_size_expr("item", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (total, item) -> total + {item_size}), 8)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    return "8"


def row_size_expr(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for the in-memory size of a row with this schema."""
    return " + ".join(
        [
            "8L",
            *(
                _value_size_expr(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _within_broadcast_limit(spark: SparkSession, n_bytes: float | None) -> bool:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return (n_bytes or 0) <= _DECOMPRESSION_FACTOR * threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast. This evaluates it, so it should be cheap to compute."""
    return _within_broadcast_limit(
        df.sparkSession, df.selectExpr(f"sum({row_size_expr(df.schema)})").first()[0]
    )


def _materialize_join_side(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    materialized, metrics = materialize_observed(
        df, n_bytes=f"sum({row_size_expr(df.schema)})", **metric_exprs
    )
    return (
        broadcast(materialized)
        if _within_broadcast_limit(df.sparkSession, metrics["n_bytes"])
        else materialized.hint("merge")
    ), metrics


def broadcast_if_small(df: DataFrame, max_bytes: float = inf) -> DataFrame:
    """Hint a join side for broadcast if it is small, and for a sort-merge join otherwise.

    Unless the known upper bound `max_bytes` is within the broadcast limit, the side is materialized to measure it.
    """
    return (
        broadcast(df)
        if _within_broadcast_limit(df.sparkSession, max_bytes)
        else _materialize_join_side(df)[0]
    )


def _round_up_to_cores(spark: SparkSession, n_tasks: float) -> int:
    """Round a task count up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(n_tasks / cores), 1)


def estimate_task_count(df: DataFrame, growth: float = 1) -> int:
    """Estimate one task per `TARGET_TASK_BYTES` of source size times `growth`, rounded up to use every core."""
    return _round_up_to_cores(
        df.sparkSession, estimate_source_bytes(df) * growth / TARGET_TASK_BYTES
    )


def repartition_by_key(df: DataFrame, *keys: str, growth: float = 1) -> DataFrame:
    """Repartition by key before a step that does far more work than its input size suggests.

    The partition count avoids `spark.sql.shuffle.partitions`: Spark would optimize away such a repartition after a
    shuffle on the same keys, and then coalesce that shuffle's small partitions into one task.
    """
    n_partitions = estimate_task_count(df, growth)
    if n_partitions == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        n_partitions = max(n_partitions - 1, 1)
    return df.repartition(n_partitions, *keys)


def bounded_salt_count_expr(spark: SparkSession) -> str:
    """Cap `BALANCED_SALT_COUNT` at enough salts to use every core, so replication stays linear in the row count."""
    return f"least({BALANCED_SALT_COUNT}, {max(spark.sparkContext.defaultParallelism, SALTS_PER_TASK)})"


def salt_join_sides(
    probes: DataFrame, lookup: DataFrame, keys: Sequence[str], n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both join sides and co-partition them by the join keys and the salt column `lane`.

    Both need each key's salt count in `lanes`. Probe rows are hashed to one salt; lookup rows are replicated to all.
    """

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.withColumns(derived_columns(lane=salt_expr))
            .drop("lanes")
            .repartition(n_tasks, *keys, "lane")
        )

    salted_probes = with_salt(probes, f"pmod(hash({', '.join(probes.columns)}), lanes)")
    return salted_probes, with_salt(lookup, "explode(sequence(0, lanes - 1))")


def salted_semi_join(
    probes: DataFrame, lookup: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Run a salted left semi join on the keys and an expensive condition. Each probe row stops at its first match."""
    salted_probes, replicated_lookup = salt_join_sides(
        probes, lookup, keys, estimate_task_count(probes, growth=100)
    )
    keys_match = " AND ".join(f"probe.{key} = partner.{key}" for key in [*keys, "lane"])
    join_condition = expr(f"{keys_match} AND ({condition})")
    return (
        salted_probes.alias("probe")
        .join(
            replicated_lookup.alias("partner").hint("merge"),
            join_condition,
            "left_semi",
        )
        .drop("lane")
    )


def salted_join(
    probes: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Run an inner shuffle join that salts skewed keys into buckets of about `rows_per_salt` probe rows.

    Probe rows are counted per key first, which sets the task count and filters out unmatched lookup rows.
    """
    key_counts = probes.groupBy(key).agg(
        *aliased_columns(
            _rows="count(*)", lanes=f"int(ceil(count(*) / {rows_per_salt}))"
        )
    )
    salt_counts, metrics = _materialize_join_side(key_counts, n_rows="sum(_rows)")
    n_tasks = _round_up_to_cores(
        probes.sparkSession, (metrics["n_rows"] or 0) / (rows_per_salt * SALTS_PER_TASK)
    )
    salted_probes, replicated_lookup = salt_join_sides(
        *(side.join(salt_counts, key).drop("_rows") for side in (probes, lookup)),
        [key],
        n_tasks,
    )
    return salted_probes.join(replicated_lookup.hint("merge"), [key, "lane"]).drop(
        "lane"
    )


def broadcast_or_salted_join(
    probes: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Run a high fan-out inner join: a broadcast join if the lookup is small, and a salted join otherwise."""
    return (
        probes.join(broadcast(lookup), key)
        if fits_broadcast(lookup)
        else salted_join(probes, lookup, key)
    )


def filter_to_key_range(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the range of join keys in `wanted`, ahead of a join.

    The filter is pushed down to the scan to skip row groups. For files of a few megabytes it is not worth computing.
    """
    if _within_broadcast_limit(
        df.sparkSession, _DECOMPRESSION_FACTOR * estimate_source_bytes(df)
    ):
        return df
    return df.filter(
        col(key).between(
            *(
                wanted.selectExpr(f"{agg_func}({key})").scalar()
                for agg_func in ("min", "max")
            )
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the key columns with null-safe equality. The result keeps the left side's keys."""
    renames = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in renames.items())
    )
    return left.join(right.withColumnsRenamed(renames), join_condition, how).drop(
        *renames.values()
    )


def left_join_nullable_key(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable id, spreading rows with a null key across partitions to avoid skew."""
    salted_key = (
        f"coalesce({key}, xxhash64({', '.join(df.columns)}, spark_partition_id()))"
    )
    join_condition = expr(f"_dealt = _parent AND {key} IS NOT NULL")
    joined = df.withColumns(derived_columns(_dealt=salted_key)).join(
        parents.withColumnRenamed(key, "_parent"), join_condition, "left"
    )
    return joined.drop("_dealt", "_parent")
