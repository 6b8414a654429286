from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from galecast.kernels.labels import label_connected_components
from galecast.llm.kernels.fingerprints import find_hamming_pairs
from galecast.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower_ascii,
    generate_prose,
    split_words,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return label_connected_components(
        len(fingerprints),
        *np.nonzero(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


def generate_clustered_keys() -> np.ndarray:
    """Generate random fingerprints, chains that flip up to five bits per step, and one dense cluster."""
    rng = np.random.default_rng(0)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *rng.integers(2**64, size=300, dtype=np.uint64).tolist(),
    ]
    for source_index in [*range(3, 600), *[5] * 300]:
        flipped_bits = set(rng.integers(64, size=rng.integers(1, 6)).tolist())
        fingerprints.append(
            fingerprints[source_index] ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_yields_each_pair_within_hamming_distance_once(budget):
    fingerprints = generate_clustered_keys()
    pairwise_xor = fingerprints[:, None] ^ fingerprints
    within_distance = (np.bitwise_count(pairwise_xor) <= budget) & (
        np.bitwise_count(pairwise_xor >> np.uint64(32)) <= budget // 2
    )
    actual = [
        sorted(pair)
        for pairs in find_hamming_pairs(fingerprints, budget, across_root=False)
        for pair in pairs.T.tolist()
    ]
    assert sorted(actual) == np.argwhere(np.triu(within_distance, 1)).tolist()


@pytest.mark.parametrize(
    ("budget", "task_fingerprints"), [(3, 10_000), (4, 10_000), (3, 70)]
)
def test_connected_components_match_brute_force_at_any_split_depth(
    spark, budget, task_fingerprints
):
    fingerprints = generate_clustered_keys()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))
    edges = build_fingerprint_edges(df, budget, task_fingerprints).toArrow()
    endpoints = (
        np.searchsorted(fingerprints, edges[column].to_numpy().view(np.uint64))
        for column in "ab"
    )
    np.testing.assert_array_equal(
        label_connected_components(len(fingerprints), *endpoints),
        reference_groups(fingerprints, budget),
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        (n, generate_prose(n % 10, 1500) + f" Ending {n}.") for n in range(60)
    ]
    rows = (
        near_duplicates
        + [
            (100 + n, generate_prose(77).upper() if n % 2 else generate_prose(77))
            for n in range(50)
        ]
        + EDGE_CASE_ROWS
    )
    fingerprints = np.array([plain_fingerprint(text) for _, text in rows], np.uint64)
    groups = reference_groups(fingerprints, 3)
    doc_ids = [doc_id for doc_id, _ in rows]
    min_id_by_group = {
        g: min(
            (i for i, label in zip(doc_ids, groups) if label == g and i is not None),
            default=None,
        )
        for g in groups
    }
    assert len(min_id_by_group) < len(set(fingerprints))

    docs_df = documents(spark, rows)
    actual = collect_multiset(
        near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == Counter(
        zip(
            doc_ids,
            fingerprints.view(np.int64).tolist(),
            map(min_id_by_group.get, groups),
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_multiset(
        deduplicated_df, "doc_id"
    ) == Counter(zip(min_id_by_group.values()))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
