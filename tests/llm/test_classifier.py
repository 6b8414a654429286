import math
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from galecast.llm.classifier import train_classifier
from galecast.llm.kernels.blocks import from_blocks
from galecast.llm.kernels.ftrl import FtrlConfig, train_on_shard, score_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

# Inject an ordinary-looking word into every third text to mark it as low quality.
ROWS = [
    (n, generate_prose(n) if n % 3 else generate_prose(n).replace("a ", "a jackpot "))
    for n in range(600)
]


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def marks(spark):
    return make_labels_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(400)]
        + [(None, 1), (401, None), (402, 7), (5000, 0)],
    )


def test_sharded_training_on_capped_sample_classifies_held_out_texts(spark, marks):
    docs_df = documents(spark, ROWS)
    model = train_classifier(
        docs_df, marks, max_examples=300, shard_examples=150, epochs=8
    )
    assert (
        model.score(docs_df)
        .filter("doc_id >= 400 AND predicted != int(doc_id % 3 > 0)")
        .count()
        <= 10
    )


def test_training_is_invariant_to_partitioning_and_duplicates(spark, marks):
    baseline_model = train_classifier(documents(spark, ROWS, 1), marks, epochs=1)
    model_with_duplicates = train_classifier(
        documents(spark, ROWS + ROWS[:50], 5), marks.union(marks), epochs=1
    )
    np.testing.assert_array_equal(baseline_model.weights, model_with_duplicates.weights)


def test_updates_match_reference_ftrl():
    config, z, n = FtrlConfig(bits=4), 0.0, 0.0
    for label in (1, 1, 0, 1):
        denominator = (config.beta + math.sqrt(n)) / config.alpha + config.l2
        weight = (
            0
            if abs(z) <= config.l1
            else (math.copysign(config.l1, z) - z) / denominator
        )
        gradient = 1 / (1 + math.exp(-weight)) - label
        z = (
            z
            + gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / config.alpha * weight
        )
        n = n + gradient**2
    examples = pa.table({"draw": [4, 3, 2, 1], "text": [""] * 4, "label": [1, 0, 1, 1]})
    state_delta = train_on_shard(
        examples, np.zeros((2, config.size)), config
    ).to_pydict()
    assert from_blocks(zip(*state_delta.values()), (2, config.size))[
        :, -1
    ] == pytest.approx([z, n], rel=1e-6)


def test_edge_case_scores_depend_only_on_text(spark, marks):
    scored_df = train_classifier(
        documents(spark, ROWS + EDGE_CASE_ROWS), marks, epochs=1
    ).score(documents(spark, EDGE_CASE_ROWS))
    rows = scored_df.select("text", "score", "predicted").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_empty_training_set_yields_scores_of_one_half(spark, marks):
    model = train_classifier(documents(spark, []), marks)
    assert collect_multiset(
        model.score(documents(spark, ROWS[:3]), threshold=0.5), "score", "predicted"
    ) == {(0.5, 1): 3}
    assert model.score(documents(spark, [])).isEmpty()


def test_training_examples_are_deduplicated_by_id(spark, marks):
    duplicate_id_rows = [(1, f"{ROWS[1][1]} {generate_prose(n)}") for n in range(300)]
    baseline_model = train_classifier(documents(spark, ROWS), marks, epochs=1)
    model_with_duplicates = train_classifier(
        documents(spark, ROWS + duplicate_id_rows), marks, epochs=1
    )
    np.testing.assert_array_equal(baseline_model.weights, model_with_duplicates.weights)


def reference_score(text: str, weights: np.ndarray, hash_bits: int) -> float:
    """Return sigmoid(intercept + sum of unigram and bigram weights / word count)."""

    def combine_hash(acc: int, feature: int) -> int:
        return (
            ((acc ^ acc >> 29) * 0x9E3779B97F4A7C15 + feature)
            * 0x9E3779B97F4A7C15
            % 2**64
        )

    def encode_word_shape(word: str, previous_word: str | None) -> int:
        stripped = word.strip(punctuation)
        shape_bits = "".join(
            "01"[flag]
            for flag in (
                stripped.islower(),
                stripped.isupper(),
                stripped.isalpha(),
                stripped.isdigit(),
            )
        )
        return (
            32 * min(len(word) - len(stripped), 2)
            + 2 * int(shape_bits, 2)
            + (word == previous_word)
            + 1
        )

    words, total = split_words(text), 0.0
    for features in (
        [xxh64_intdigest(word.encode()) for word in words],
        list(map(encode_word_shape, words, [None, *words])),
    ):
        unigrams = [combine_hash(0, feature) for feature in features]
        total += sum(
            weights[ngram >> 64 - hash_bits]
            for ngram in [*unigrams, *map(combine_hash, [0, *unigrams], features)]
        )
    return 1 / (1 + math.exp(-weights[-1] - total / max(len(words), 1)))


def test_scores_match_reference_ngram_sum():
    config = FtrlConfig(bits=10)
    texts = [
        generate_prose(1),
        "",
        "one",
        "So so so (BIG) 42, 42, ... a1 é!",
        generate_prose(2, 7),
    ]
    weights = np.random.default_rng(0).standard_normal(config.size)
    actual = pa.concat_arrays(
        list(score_texts([pa.array(texts)], weights=weights, learner=config))
    )
    assert actual.to_pylist() == pytest.approx(
        [reference_score(text, weights, config.bits) for text in texts]
    )
