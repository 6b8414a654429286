"""Text scoring with a hashed maximum-entropy language model. See `kernels.maxent` for the model itself.

Word counts are exact and stay in a DataFrame regardless of vocabulary size. Tasks hold only the weights and the tree
of the most frequent words, both with configurable size limits. Counts for the other words are looked up with a join.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from galecast.functions.columns import double_literal, aliased_columns
from galecast.llm.frames import (
    make_arrow_udf,
    limit_arrow_batch_size,
    sum_array_blocks,
    text_or_empty,
    with_struct_fields,
)
from galecast.llm.kernels import maxent
from galecast.llm.kernels.blocks import BLOCK_SCHEMA
from galecast.llm.kernels.maxent import NUM_SHARED_SLOTS, Slots, Weights
from galecast.operators.joins import estimate_task_count
from galecast.sources.scratch import materialize, scratch_folder, scratch_scope

_VOCAB_ENTRY_BYTES = 64
# A single word may use at most 1 / _LARGEST_SHARE of the vocabulary budget.
_LARGEST_SHARE = 16
# Words that account for more than 1 / _NUM_SALT_BUCKETS of all lookups are salted across this many buckets.
_NUM_SALT_BUCKETS = 256
# Each task's update is as large as the weights, so training tasks process several times the usual amount of text.
_TRAINING_GROWTH = 1 / 8


def _join_word_counts(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each (`row`, `word`) to the word's count, salting the skewed keys found by a frequent-items sketch."""
    (hot_hashes,) = (
        words.select(xxhash64("word").alias("hash"))
        .stat.freqItems(["hash"], 1 / _NUM_SALT_BUCKETS)
        .first()
    )
    n_salts = when(xxhash64("word").isin(hot_hashes), _NUM_SALT_BUCKETS).otherwise(1)
    salted_counts = counts.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
    return words.withColumn("lane", pmod(F.hash("row"), n_salts)).join(
        salted_counts.hint("merge"), ["word", "lane"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the `counts` of all `n_types` distinct words among its `n_tokens` training tokens."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    slots: Slots
    weights: np.ndarray

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` (seen in training) and full-text log10 probabilities.

        `score` comes from the model, and `base_score` from an add-one-smoothed unigram baseline. Null or empty text
        is scored as just the end token. Rows are scored independently, including duplicate rows and those with null
        or duplicate ids. Other columns are ignored, and empty input produces empty output.
        """
        kernel = partial(maxent.score_texts, slots=self.slots, weights=self.weights)
        texts = docs.select(
            col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        partial_scores = with_struct_fields(
            texts, make_arrow_udf(kernel, maxent.SCORE_SCHEMA)("text")
        ).drop("text")
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_word_stats = (
            _join_word_counts(
                partial_scores.select("row", explode("rare_words").alias("word")),
                self.counts,
            )
            .groupBy("row")
            .agg(*aliased_columns(n_rare="count(*)", log_rare="sum(log10(count + 1))"))
        )
        log_counts = "log_counts + coalesce(log_rare, 0)"
        score_cols = aliased_columns(
            n_known="n_known + coalesce(n_rare, 0)",
            base_score=f"{log_counts} - n_tokens * {double_literal(log10(self.n_tokens + self.n_types + 1))}",
            score=f"{log_counts} + log_shares",
        )
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id", "n_tokens", *score_cols
        )


def _collect_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top words that fit in `limit` entries, most frequent first. A small histogram sets the cutoff."""
    count_bin = floor(8 * log2("count"))
    n_entries = expr(f"octet_length(word) DIV {_VOCAB_ENTRY_BYTES} + 1")
    counts = counts.filter(n_entries <= max(limit // _LARGEST_SHARE, 1))
    histogram = dict(
        sorted(counts.groupBy(count_bin).agg(F.sum(n_entries)).collect(), reverse=True)
    )
    top_bins = [
        bin_id
        for bin_id, cumulative in zip(histogram, accumulate(histogram.values()))
        if cumulative <= limit
    ]
    frequent = counts.filter(count_bin.isin(top_bins)).toArrow()
    return frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _assign_slots(frequent: pa.Table, totals: pa.Table) -> Slots:
    """Assign each frequent word its own slot. Each shared slot covers its remaining words plus one unseen word."""
    word_counts = frequent["count"].to_numpy() + 1
    shared_counts = np.ones(NUM_SHARED_SLOTS)
    shared_counts[totals["shared_slot"].to_numpy()] += (
        totals["tokens"].to_numpy() + totals["types"].to_numpy()
    )
    shared_counts -= np.bincount(
        frequent["shared_slot"].to_numpy(), word_counts, NUM_SHARED_SLOTS
    )
    return Slots.arrange(
        frequent["word"].combine_chunks(), np.append(shared_counts, word_counts)
    )


def _train_weights(
    texts: DataFrame,
    slots: Slots,
    weights: Weights,
    steps: int,
    rate: float,
    prior: float,
) -> Weights:
    """Hash-partition the texts once into `steps` mini-batches on disk, then take one gradient step per batch."""
    spark = texts.sparkSession
    with scratch_scope(spark):
        path = f"{scratch_folder(spark, 'shares')}/texts"
        texts.withColumn("step", pmod(F.hash("text"), lit(steps))).write.partitionBy(
            "step"
        ).parquet(path)
        batches = spark.read.schema("text string, step int").parquet(path)
        n_tasks = estimate_task_count(batches, _TRAINING_GROWTH / steps)
        for step in range(steps):
            kernel = partial(maxent.learn_texts, slots=slots, weights=weights.values)
            updates = (
                batches.filter(col("step") == step)
                .coalesce(n_tasks)
                .mapInArrow(kernel, BLOCK_SCHEMA)
            )
            weights = weights.after(
                sum_array_blocks(updates, weights.update_shape), rate, prior
            )
    return weights


def train_language_model(
    docs: DataFrame,
    *,
    bits: int = 14,
    steps: int = 4,
    rate: float = 0.5,
    prior: float = 6,
    frequent_words: int = 1 << 18,
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on all tokens: words split on ASCII whitespace, with A-Z lowercased, plus an end token per text.

    Each of the four features has 2**`bits` weight buckets. The texts are split into `steps` mini-batches, whose
    gradients are summed on the executors. Each weight is updated by `rate` times its own Newton step, damped by `prior`
    pseudo-counts. Tasks hold up to `frequent_words` words, with long words using one entry per 64 bytes, and the model
    distinguishes all of these by context. Counts for the remaining words are looked up with a join.

    Null text is treated as empty, and duplicate rows count every time. Frequency ties are broken alphabetically.
    Empty input produces an empty vocabulary. Counts are exact, and the weights do not depend on the partitioning.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(maxent.count_words, maxent.COUNT_SCHEMA)
    counts = materialize(
        partial_counts.groupBy("word", "shared_slot").agg(
            *aliased_columns(count="sum(count)")
        )
    )
    slot_totals = (
        counts.groupBy("shared_slot")
        .agg(*aliased_columns(tokens="sum(count)", types="count(*)"))
        .toArrow()
    )
    slots = _assign_slots(_collect_frequent_words(counts, frequent_words), slot_totals)
    weights = Weights.zeros(bits)
    if steps:
        weights = _train_weights(texts, slots, weights, steps, rate, prior)
    n_tokens, n_types = (
        sum(slot_totals[col_name].to_pylist()) for col_name in ("tokens", "types")
    )
    return LanguageModel(counts, n_tokens, n_types, slots, weights.values)
