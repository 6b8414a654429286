"""Reverse BM25 search: the query items are indexed, and the corpus is scanned against that index.

This suits a few thousand items against a large corpus, such as checking training data for benchmark contamination.
The corpus is neither indexed nor shuffled. The first pass counts the items' terms in each document, which gives exact
corpus statistics. The second pass reads only those counts and maintains a top-k heap per item in each task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import broadcast, col, desc, explode, expr, row_number

from galecast.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from galecast.llm.kernels.postings import (
    COUNTS_SCHEMA,
    HEAP_SCHEMA,
    Bm25,
    count_terms,
    fill_heaps,
    build_inverted_index,
)
from galecast.sources.scratch import materialize_observed, scratch_folder, scratch_scope

RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"
_HEAP_ENTRY_BYTES = 128
_HEAPS_PER_MERGE = 1024


def _iter_item_blocks(
    items: DataFrame, k: int, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield distinct items in blocks whose texts and heaps fit `block_bytes`. An oversized item gets its own block."""
    block, used_bytes = [], 0
    for item in items.distinct().toLocalIterator():
        item_bytes = len(item.text.encode()) + k * _HEAP_ENTRY_BYTES
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append(item)
        used_bytes += item_bytes
    if block:
        yield block


def _compute_term_counts(
    docs: DataFrame, vocabulary: Broadcast
) -> tuple[DataFrame, dict]:
    """Return the documents with `count_terms` output in place of text, and the corpus totals `n_docs` and `n_terms`."""
    count_udf = make_arrow_udf(
        lambda texts: count_terms(texts, vocabulary.value), COUNTS_SCHEMA
    )
    term_counts = with_struct_fields(docs, count_udf("text")).drop("text")
    return materialize_observed(
        term_counts, n_docs="count_if(length > 0)", n_terms="sum(length)"
    )


def _document_frequencies(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the documents that contain each indexed term."""
    docs_per_term = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return doc_freqs


def _merge_heaps(entries: DataFrame, k: int) -> DataFrame:
    """Rank each item's top `k` entries. Groups of partitions merge first, so no step sees all of an item's heaps."""
    merged = entries.withColumn(
        "group", expr(f"spark_partition_id() DIV {_HEAPS_PER_MERGE}")
    )
    for keys in (["item", "group"], ["item"]):
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("score"), "doc_id")
        )
        merged = merged.withColumn("rank", rank).filter(col("rank") <= k)
    return merged


def _search_block(
    docs: DataFrame, block: list[Row], k: int, ranking: Bm25, output_path: str
) -> None:
    spark, (item_ids, texts) = docs.sparkSession, zip(*block)
    terms, postings = build_inverted_index(pa.array(texts, pa.string()))
    vocabulary = spark.sparkContext.broadcast(terms)
    term_counts, corpus_stats = _compute_term_counts(docs, vocabulary)

    index = spark.sparkContext.broadcast(
        (postings, _document_frequencies(term_counts, len(terms)))
    )
    kernel = partial(
        fill_heaps, ranking=ranking, n_items=len(block), k=k, **corpus_stats
    )
    candidates = term_counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
    entries = candidates.mapInArrow(
        lambda batches: kernel(batches, *index.value), HEAP_SCHEMA
    )

    id_lookup = spark.createDataFrame(
        pa.table({"item": range(len(block)), "item_id": pa.array(item_ids, pa.int64())})
    )
    ranked = _merge_heaps(entries, k).join(broadcast(id_lookup), "item")
    ranked.select("item_id", "rank", "doc_id", "score").write.parquet(
        output_path, mode="append"
    )
    for broadcast_var in (vocabulary, index):
        broadcast_var.unpersist()


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    *,
    block_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return each item's top `k` documents with a positive score, as `item_id`, 1-based `rank`, `doc_id` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item's terms are
    deduplicated, and ties go to the smaller id. Items are indexed and broadcast in blocks of `block_bytes`; each
    additional block costs another pass over the corpus but does not affect the results.

    Texts are not truncated, and null or empty text has no terms. Every row of `docs` is a separate document, including
    duplicates; those with a null id count in the statistics but are never returned. Items are deduplicated, and those
    with a null or shared id are ranked independently. Other columns are ignored. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    spark = docs.sparkSession
    output_path = scratch_folder(docs.sparkSession, "matches")
    corpus = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    queries = items.select(
        col(item_id_col).cast("long").alias("item_id"),
        text_or_empty(item_text_col).alias("text"),
    )
    for block in _iter_item_blocks(queries, k, block_bytes):
        with scratch_scope(spark):
            _search_block(corpus, block, k, ranking, output_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)
