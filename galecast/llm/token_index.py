"""A tokenised corpus stored as wavelet matrices, one compressed file per shard, searchable without decoding the corpus.

Each file is a single-row Parquet file wrapping a shard in the binary format of `kernels.shards`. Writes therefore use
Spark's commit protocol, which works on any file system and tolerates executor loss, and reads can prune shards using
Parquet footer statistics.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from galecast.llm.frames import limit_arrow_batch_size, text_or_empty
from galecast.llm.kernels.shards import (
    SHARD_SCHEMA,
    Shard,
    count_tokens,
    find_token,
    load_shards,
    read_documents,
    read_stretch,
    write_range,
)
from galecast.llm.tokenizing import make_document_encoder
from galecast.operators.joins import estimate_task_count

# Text decompressed for sorting is about twice its size on disk.
_DECOMPRESSION_FACTOR = 2


class TokenIndex:
    """A directory of shards read as one token sequence. Offsets are computed by collecting one token count per write task."""

    def __init__(self, spark: SparkSession, location: str):
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(location)
        self._sizes = dict(
            sorted(self._shards.groupBy("range_no").sum("n_tokens").collect())
        )
        self._starts = dict(
            zip(self._sizes, accumulate(self._sizes.values(), initial=0))
        )
        self.n_tokens = sum(self._sizes.values())

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        range_offsets = self._starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, offset in load_shards(batches, range_offsets):
                yield from map(pa.record_batch, query_fn(shard, offset))

        return shards.mapInArrow(query_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset, `n_tokens` and `ids` (little-endian 32-bit integers)."""
        return self._ask(
            self._shards,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the `count` per `token`, using two rank queries per bit plane and shard. An empty index gives no rows."""
        shard_counts = self._ask(
            self._shards,
            partial(count_tokens, tokens=sorted(set(tokens))),
            "token long, count long",
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Find every `position` of a token using select queries, with its `doc_id` and `offset` in that document."""
        return self._ask(
            self._shards,
            partial(find_token, token=token),
            "position long, doc_id long, offset long",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in [`start`, `stop`), reading only the overlapping range partitions."""
        range_ids = [
            range_id
            for range_id, offset in self._starts.items()
            if start - self._sizes[range_id] < offset < stop
        ]
        shards = self._shards.filter(col("range_no").isin(range_ids))
        return self._ask(
            shards,
            partial(read_stretch, wanted=range(start, stop)),
            "position long, token long",
        )


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    sort_keys = ["doc_id", xxhash64("text")]
    return (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(
            estimate_task_count(texts, _DECOMPRESSION_FACTOR), *sort_keys, "origin"
        )
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )


def write_token_index(
    docs: DataFrame,
    location: str,
    tokenizer: str | Path,
    end_id: int,
    *,
    shard_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenIndex:
    """Tokenise documents as in `with_token_ids`, write them to a new directory by ascending id, and return the index.

    Documents are range-partitioned and sorted with a single shuffle. Each task streams its partition into shards of
    about `shard_tokens` tokens; a longer document is not split and produces a larger shard. The source partition id is
    used as a tiebreaker, so duplicate rows can be spread across range partitions.

    All rows are stored, including duplicates. Null ids sort first, and rows with equal ids are ordered by text hash.
    Null or empty text is encoded as just `end_id`. Other columns are ignored, and empty input gives an empty index.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    sorted_texts = _range_partition_and_sort(texts)
    write_partition = partial(
        write_range,
        encode=make_document_encoder(tokenizer, end_id),
        shard_tokens=shard_tokens,
    )
    limit_arrow_batch_size(docs.sparkSession)
    shards = sorted_texts.mapInArrow(
        lambda batches: write_partition(batches, TaskContext.get().partitionId()),
        SHARD_SCHEMA,
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(location, compression="none")
    return TokenIndex(docs.sparkSession, location)
