import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from galecast.llm.kernels import maxent
from galecast.llm.kernels.text import combine_hashes
from galecast.llm.language_model import _join_word_counts, train_language_model
from galecast.session import setting
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower_ascii,
    generate_prose,
    split_words,
)


def tokens_of(text: str | None) -> list[str | None]:
    return [*split_words(lower_ascii(text)), None]


def reference_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and add-one smoothed unigram score."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(t in counts for t in tokens),
            sum(log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


def generate_strided_text(seed: int, stride: int) -> str:
    """Generate synthetic text in which each word is determined by the word `stride` positions earlier."""
    starts = random.Random(seed).choices(range(50), k=stride)
    return " ".join(f"w{(starts[n % stride] + n // stride) % 50}" for n in range(60))


@pytest.mark.parametrize("frequent_words", [5, 100_000])
def test_counts_are_exact_and_zero_weights_match_unigram_model(spark, frequent_words):
    training_rows = (
        [(n, generate_prose(n)) for n in range(30)]
        + EDGE_CASE_ROWS[:6]
        + EDGE_CASE_ROWS[8:]
    )
    model = train_language_model(
        documents(spark, training_rows), steps=0, frequent_words=frequent_words
    )
    actual = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = reference_unigram_scores(
        [text for _, text in training_rows], [text for _, text in EDGE_CASE_ROWS]
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    np.testing.assert_allclose(
        sorted(row[1:4] for row in actual), sorted(expected), rtol=1e-10
    )

    # The model reserves one out-of-vocabulary word per shared slot; the unigram model reserves one in total.
    smoothed_total = model.n_tokens + model.n_types
    shift = log10((smoothed_total + 1) / (smoothed_total + maxent.NUM_SHARED_SLOTS))
    assert all(
        row.score == pytest.approx(row.base_score + row.n_tokens * shift, rel=1e-5)
        for row in actual
    )


@pytest.mark.parametrize("stride", [1, 3])
def test_ngram_and_skip_gram_features_predict_held_out_text(spark, stride):
    model = train_language_model(
        documents(spark, [(n, generate_strided_text(n, stride)) for n in range(3000)])
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_strided_text(-1, stride).split(), 60)
    )
    ordered_row, shuffled_row = sorted(
        model.score(
            documents(
                spark, [(1, generate_strided_text(9999, stride)), (2, shuffled_text)]
            )
        ).collect()
    )
    assert (
        ordered_row.score > 0.5 * ordered_row.base_score
        and shuffled_row.score < shuffled_row.base_score
    )

    slots = np.flatnonzero(model.slots.mass)
    contexts = np.full((maxent.NUM_FEATURES, len(slots)), 7, np.uint64)
    probabilities = np.ones(len(slots))
    for batch, _, exp_logits, targets in maxent._iter_class_predictions(
        contexts, slots, model.weights, model.slots
    ):
        probabilities[batch] *= exp_logits[
            np.arange(len(exp_logits)), targets
        ] / exp_logits.sum(axis=1)
    assert probabilities.sum() == pytest.approx(1, rel=1e-5)


def reference_model_score(model, text: str) -> float:
    """Compute the log10 probability one token and class at a time. The text must contain only frequent words."""
    slots = model.slots
    region_size = len(model.weights) // maxent.NUM_FEATURES
    history = [0, 0, 0]
    log_prob = 0.0
    for token in tokens_of(text):
        node = maxent.NUM_SHARED_SLOTS + slots.words.to_pylist().index(token or "")
        features = np.array(
            [history[-1], history[-1] << 32 | history[-2], history[-2], history[-3]],
            np.uint64,
        )
        history.append(node + 1)
        while node < len(slots.seats):
            class_id, child_index = divmod(slots.seats[node], maxent.BRANCHING_FACTOR)
            offset = region_size // 2 if class_id < slots.n_in_branches else 0
            buckets = [
                hashed * (region_size // 2) >> 64
                for hashed in combine_hashes(features, np.uint64(class_id)).tolist()
            ]
            weight_indices = [
                n * region_size + offset + bucket for n, bucket in enumerate(buckets)
            ]
            exp_logits = np.exp(
                slots.biases[class_id]
                + model.weights[weight_indices].sum(axis=0, dtype=float)
            )
            log_prob = log_prob + log10(exp_logits[child_index] / exp_logits.sum())
            node = len(slots.mass) + class_id
    return log_prob


def test_training_is_invariant_to_partitioning_and_scores_match_reference(spark):
    rows = [(n, generate_strided_text(n, 2)) for n in range(400)]
    model, repartitioned_model = (
        train_language_model(documents(spark, rows, partitions))
        for partitions in (1, 32)
    )
    assert model.weights.any() and np.array_equal(
        model.weights, repartitioned_model.weights
    )
    texts = [generate_strided_text(-1, 2), generate_strided_text(-2, 3), ""]
    actual = [
        row.score
        for row in sorted(
            model.score(documents(spark, list(enumerate(texts)))).collect()
        )
    ]
    assert actual == pytest.approx(
        [reference_model_score(model, text) for text in texts], rel=1e-4
    )


def test_context_distinguishes_rare_words_with_similar_spelling(spark):
    common_text = " ".join(f"common{n}" for n in range(3000))
    rows = [(n, f"{n} {common_text}") for n in range(150)] + [
        (n, f"{n} red zzaa. green zzbb.") for n in range(120)
    ]
    bigrams = ["red zzaa.", "red zzbb.", "green zzaa.", "green zzbb."]
    scored_df = train_language_model(documents(spark, rows)).score(
        documents(spark, list(enumerate(bigrams)))
    )
    red_a, red_b, green_a, green_b = (row.score for row in sorted(scored_df.collect()))
    assert (red_a - red_b) - (green_a - green_b) > 1


def test_hot_word_only_in_scoring_data_does_not_skew_partitions(spark):
    words_df = spark.range(40_000).selectExpr(
        "id AS row", "if(id % 2 = 0, 'hot', string(id)) AS word"
    )
    counts_df = (
        words_df.select("word").distinct().selectExpr("word", "length(word) AS count")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = collect_multiset(
            _join_word_counts(words_df, counts_df).selectExpr(
                "spark_partition_id() AS task"
            ),
            "task",
        )
    assert partition_sizes.total() == 40_000 and max(
        partition_sizes.values()
    ) < 1.5 * 40_000 / len(partition_sizes)


def test_scores_are_finite_for_highly_repetitive_text(spark):
    docs_df = documents(
        spark, [(1, "la " * 300_000), (2, "la di " * 1000), (3, "di la la da")]
    )
    assert all(
        -np.inf < row.score <= 0
        for row in train_language_model(docs_df).score(docs_df).collect()
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "never seen")])).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == (0, 3, 0, 0)
    assert row.score == pytest.approx(-3 * log10(maxent.NUM_SHARED_SLOTS))
    assert model.score(documents(spark, [])).isEmpty()


def test_in_memory_vocabulary_includes_long_frequent_word_within_budget(spark):
    long_word = "=" * 200
    rows = [(n, f"{long_word} {generate_prose(n, 20)} {long_word}") for n in range(60)]
    model = train_language_model(documents(spark, rows), steps=0, frequent_words=64)
    vocabulary = model.slots.words.to_pylist()
    assert (
        long_word in vocabulary
        and sum(len(word.encode()) // 64 + 1 for word in vocabulary) <= 64
    )
    texts = [text for _, text in rows]
    actual = sorted(row[1:4] for row in model.score(documents(spark, rows)).collect())
    np.testing.assert_allclose(
        actual, sorted(reference_unigram_scores(texts, texts)), rtol=1e-10
    )


def test_categorical_sampling_is_proportional_to_weights():
    weights = np.tile(np.float32([0, 1, 0, 5, 2, 0]), (8, 1))
    uniform_samples = np.arange(8, dtype=np.float32) / 8
    assert maxent.sample_categorical(weights, uniform_samples).tolist() == [
        1,
        3,
        3,
        3,
        3,
        3,
        4,
        4,
    ]
