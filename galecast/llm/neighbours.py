"""Approximate nearest neighbour search by cosine similarity, using a robust-pruned directed graph per shard.

Rows are sharded by a hash of id and vector, which avoids skew when many rows share either. Rows are excluded if the id
is null or the vector is null, empty, all zeros, or has a null or non-finite component.
Vectors are only compared with those of the same dimension. Other columns are ignored.

Each shard is one row of the index, so it is searched without being shuffled. Queries are broadcast in size-limited
blocks, and only each task's top matches are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from galecast.functions.columns import is_finite, aliased_columns
from galecast.llm.frames import limit_arrow_batch_size
from galecast.llm.kernels.graph import (
    MATCH_SCHEMA,
    SHARD_SCHEMA,
    GraphConfig,
    index_shard,
    search_shards,
)
from galecast.sources.scratch import (
    materialize,
    materialize_observed,
    scratch_folder,
    scratch_scope,
)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Groups are hash-partitioned across tasks. Over-partitioning by this factor means few groups share a task.
_TASKS_PER_GROUP = 4
_SIZE_AGGREGATES = {
    "n_rows": "count(*)",
    "n_bytes": "coalesce(sum(16 + 8L * size(vector)), 0)",
}


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_valid = f"forall(vector, x -> {is_finite('x')}) AND exists(vector, x -> x != 0)"
    return vectors.filter(f"id IS NOT NULL AND {is_valid}").distinct()


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(n_buckets))


def _num_partitions(stats: dict[str, int], target_rows: int, target_bytes: int) -> int:
    return max(
        ceil(stats["n_rows"] / target_rows), ceil(stats["n_bytes"] / target_bytes)
    )


def _iter_query_blocks(
    queries: DataFrame, block_queries: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield all queries in blocks verified to fit `block_bytes`. An oversized query gets its own block."""
    staged, stats = materialize_observed(queries, **_SIZE_AGGREGATES)
    n_blocks = _num_partitions(stats, block_queries, block_bytes)
    oversized = f"n_rows > 1 AND n_bytes > {block_bytes}"
    while (
        n_blocks > 1
        and not staged.groupBy(_hash_bucket(n_blocks))
        .agg(*aliased_columns(**_SIZE_AGGREGATES))
        .filter(oversized)
        .isEmpty()
    ):
        n_blocks = ceil(1.25 * n_blocks)
    for block_id in range(n_blocks):
        if (
            block := staged.filter(_hash_bucket(n_blocks) == block_id).toArrow()
        ).num_rows:
            yield block


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    best_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class GraphIndex:
    """A graph index backed by a DataFrame with one row per shard, which can be saved and loaded like any other."""

    shards: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """One row per graph node, with the `ids` that share its vector."""
        return self.shards.select(
            "dims", "shard", posexplode("ids").alias("node", "ids")
        )

    def _matches(self, broadcast_block: Broadcast, **options) -> DataFrame:
        search = partial(search_shards, **options)
        return self.shards.mapInArrow(
            lambda shards: search(shards, broadcast_block.value), MATCH_SCHEMA
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int = 96,
        block_queries: int = 65_536,
        block_bytes: int = 32 << 20,
        exhaustive: bool = False,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the `k` nearest neighbours found for each query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Each block of about `block_queries` queries, capped at `block_bytes`, costs one pass over the shards; block size
        does not affect the results. The score is the exact cosine similarity in double precision, ties go to the
        smaller id, and a query never matches its own id. A duplicate id on either side appears once with its best
        score. If there are fewer than `k` candidates, all are returned; with no queries or candidates, none are.
        An `exhaustive` search uses brute force instead of graph traversal, and provides the ground truth for `recall`.
        """
        spark = self.shards.sparkSession
        limit_arrow_batch_size(spark)
        output_path = scratch_folder(spark, "neighbours")
        with scratch_scope(spark):
            for block in _iter_query_blocks(
                _select_valid_vectors(queries, id_col, vector_col),
                block_queries,
                block_bytes,
            ):
                broadcast_block = spark.sparkContext.broadcast(block)
                matches = self._matches(
                    broadcast_block, k=k, beam=beam, exhaustive=exhaustive
                )
                _rank_top_k(matches, k).write.parquet(output_path, mode="append")
                broadcast_block.destroy()
        # Rank again, since vectors that share a query id may have been in different blocks.
        return _rank_top_k(spark.read.schema(RESULT_SCHEMA).parquet(output_path), k)

    def recall(self, queries: DataFrame, k: int, **options) -> float:
        """Return the recall@k of `search` with these options, or 1 if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search(queries, k, exhaustive=True, **options).select(
            *join_keys
        )
        joined = ground_truth.join(
            self.search(queries, k, **options), join_keys, "left"
        )
        return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def build_index(
    df: DataFrame,
    config: GraphConfig = GraphConfig(),
    *,
    shard_rows: int = 8192,
    shard_bytes: int = 32 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> GraphIndex:
    """Index all valid rows in shards of about `shard_rows` rows, or fewer if their vectors would exceed `shard_bytes`.

    Rows are deduplicated, and every graph node is reachable.
    """
    stats = (
        df.select(col(vector_col).alias("vector"))
        .agg(*aliased_columns(**_SIZE_AGGREGATES))
        .first()
        .asDict()
    )
    n_shards = max(_num_partitions(stats, shard_rows, shard_bytes), 1)
    vectors = _select_valid_vectors(df, id_col, vector_col).withColumns(
        {"dims": size("vector"), "shard": _hash_bucket(n_shards)}
    )
    shards = vectors.repartition(_TASKS_PER_GROUP * n_shards, "dims", "shard").groupBy(
        "dims", "shard"
    )
    return GraphIndex(
        materialize(
            shards.applyInArrow(lambda shard: index_shard(shard, config), SHARD_SCHEMA)
        )
    )
