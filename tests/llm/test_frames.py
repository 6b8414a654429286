import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from galecast.llm import frames
from galecast.llm.kernels.blocks import as_blocks
from galecast.session import setting
from tests.llm.texts import collect_multiset


def test_skew_safe_join_matches_left_join_and_distributes_hot_key(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    left_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr(
        "id AS key", "if(id = 0, 4500, 1) AS uses", "id + 1 AS next"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = frames.skew_safe_left_join(
            left_df, col("key"), lookup_df, col("id")
        )
        partition_sizes = collect_multiset(
            joined_df.withColumn("task", spark_partition_id()), "task"
        )
    assert collect_multiset(joined_df, "id", "next") == collect_multiset(
        left_df.join(lookup_df, "key", "left"), "id", "next"
    )
    assert max(partition_sizes.values()) < 1.3 * 9000 / len(partition_sizes)


def test_sums_array_blocks_across_tasks(spark):
    arrays = np.random.default_rng(0).integers(-9, 9, (5, 3, 4000)).astype(np.float32)
    arrays[:, 1:, :3500] = 0
    blocks_df = spark.createDataFrame(pa.Table.from_batches(map(as_blocks, arrays)))
    np.testing.assert_array_equal(
        frames.sum_array_blocks(blocks_df, (3, 4000)), arrays.sum(axis=0)
    )


def test_skew_safe_join_distributes_identical_rows(spark, no_broadcasts):
    left_df = spark.range(6400, numPartitions=64).selectExpr("id DIV 6400 AS key")
    lookup_df = spark.range(5).selectExpr(
        "id AS key", "if(id = 0, 6400, 0) AS uses", "id + 1 AS next"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = frames.skew_safe_left_join(
            left_df, col("key"), lookup_df, col("key")
        )
        partition_sizes = collect_multiset(
            joined_df.withColumn("task", spark_partition_id()), "task", "next"
        )
    assert partition_sizes.total() == 6400 and {
        lookup_value for _, lookup_value in partition_sizes
    } == {1}
    assert max(partition_sizes.values()) < 6400 / 3
