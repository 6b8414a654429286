"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader (FTRL)."""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from galecast.llm.frames import (
    make_arrow_udf,
    sum_array_blocks,
    text_or_empty,
    with_struct_fields,
)
from galecast.llm.kernels.blocks import BLOCK_SCHEMA
from galecast.llm.kernels.ftrl import FtrlConfig, train_on_shard, score_texts
from galecast.sources.scratch import materialize_observed, scratch_scope

_SHARD_BYTES = 32 << 20


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model. The number of weights is set by `learner` and is independent of corpus size."""

    weights: np.ndarray
    learner: FtrlConfig

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`) without a shuffle.

        The score depends only on the full text, so duplicate rows get the same score. Null or empty text is scored by
        the intercept alone. Existing columns with these names are replaced, and empty input gives empty output.
        """
        score_udf = make_arrow_udf(
            partial(score_texts, weights=self.weights, learner=self.learner), "double"
        )
        scored = with_struct_fields(
            docs, struct(score_udf(text_or_empty(text_col)).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` (id, label) pairs in hash order and join one text to each.

    Sampling shuffles only ids, and the sample is broadcast for the join.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .join(texts.select("id"), "id", "left_semi")
        .distinct()
    )
    sampled = valid_labels.orderBy(xxhash64("id"), "id", "label").limit(max_examples)
    examples = (
        texts.join(broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return examples.select(
        xxhash64("id", "text", "label").alias("draw"), "text", "label"
    )


def _train_epoch(
    shards: DataFrame, state: np.ndarray, learner: FtrlConfig
) -> np.ndarray:
    deltas = shards.groupBy("shard").applyInArrow(
        lambda shard: train_on_shard(shard, state, learner), BLOCK_SCHEMA
    )
    return sum_array_blocks(deltas, state.shape)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    *,
    max_examples: int = 32_768,
    shard_examples: int = 2048,
    epochs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityClassifier:
    """Fit a classifier on at most `max_examples` documents labelled 0 or 1 in `labels`, sampled by id hash.

    Examples are split into shards of about `shard_examples` rows, or fewer for long texts. In each epoch, the shards
    run online FTRL updates in parallel from the same state, and their accumulators are averaged. The result does not
    depend on the input partitioning.

    Other labels, null ids and labels with no matching document are ignored. Rows are deduplicated, an id with several
    texts uses the lexicographically smallest, and null text is treated as empty. With no training examples, every
    text scores 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
    )
    state = np.zeros((2, learner.size), np.float32)
    with scratch_scope(docs.sparkSession):
        n_shards_expr = f"greatest(count(*) / {shard_examples}, sum(octet_length(text)) / {_SHARD_BYTES})"
        examples, metrics = materialize_observed(
            _sample_examples(texts, doc_labels, max_examples), loads=n_shards_expr
        )
        if n_shards := ceil(metrics["loads"]):
            shards = examples.withColumn(
                "shard", pmod("draw", lit(n_shards))
            ).repartition(n_shards, "shard")
            for _ in range(epochs):
                state = state + _train_epoch(shards, state, learner) / n_shards
    return QualityClassifier(learner.weights(*state), learner)
