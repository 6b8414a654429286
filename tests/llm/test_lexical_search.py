import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from galecast.llm import lexical_search
from galecast.llm.kernels.postings import Bm25, TopKHeaps
from galecast.llm.lexical_search import search_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower_ascii,
    generate_prose,
)

RANKING = Bm25(k1_tenths=8, b_percent=90)


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
    )


def reference_search(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    """Return the top-k documents for each query item using brute-force BM25 scoring."""
    doc_term_counts = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(terms.total() for _, terms in doc_term_counts)
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 10 + 90 * doc_terms.total() * n_docs // n_terms
        idf_weights = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms & doc_terms
        }
        return sum(
            idf * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + 8 * length_norm))
            for t, idf in idf_weights.items()
        )

    results = Counter()
    for item_id, text in set(items):
        query_terms = count_terms(text)
        ranked = sorted(
            (-score(query_terms, terms), doc_id)
            for doc_id, terms in doc_term_counts
            if doc_id is not None
        )
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], start=1)
            if neg_score
        )
    return results


def search(spark, docs: list[tuple], items: list[tuple], k: int, **options) -> Counter:
    queries_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    results_df = search_documents(
        documents(spark, docs, partitions=5), queries_df, k, RANKING, **options
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    return collect_multiset(results_df, "*")


@pytest.mark.parametrize("block_bytes", [6000, 32 << 20])
def test_results_match_brute_force_search(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "_HEAPS_PER_MERGE", 2)
    docs = (
        EDGE_CASE_ROWS
        + [(n, generate_prose(n, 5 * n)) for n in range(60)]
        + [(100 - n, generate_prose(7, 35)) for n in range(30)]
    )
    items = (
        [(n, generate_prose(n, 12)) for n in range(10)]
        + [row for row in EDGE_CASE_ROWS if row[0] != 907]
        + [(50, "absent")]
    )
    assert search(spark, docs, items, 4, block_bytes=block_bytes) == reference_search(
        docs, items, 4
    )


def test_score_matches_hand_computed_value(spark):
    # Two documents have 4 and 2 terms. The IDF of "cat" is floor(1000 ln 2) = 693, and document 1's length norm is 130.
    docs = [(1, "Cat, cat's dog"), (2, "dog-dog"), (3, "?!")]
    assert search(spark, docs, [(9, "CAT cat")], 5) == Counter(
        [(9, 1, 1, 693 * (2 * 10**9 // (2000 + 8 * 130)))]
    )


def test_long_query_is_not_truncated(spark):
    docs = [(1, "last"), (2, generate_prose(1)), (3, "other")]
    items = [(0, f"{generate_prose(2, 200_000)} last")]
    assert search(spark, docs, items, 10, block_bytes=1000) == reference_search(
        docs, items, 10
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    assert not search(spark, [(n, "the") for n in range(600)], [(0, "the")], 3)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, items):
    assert not search(spark, docs, items, 3)


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 3)), min_size=1
        )
    )
)
def test_heap_keeps_top_k_regardless_of_insertion_order(batches):
    heaps = TopKHeaps(1, 3)
    for batch in map(np.array, batches):
        heaps.offer(batch[:, 0], batch[:, 1:])
    expected = sorted(
        (-score, doc_id) for batch in batches for doc_id, score in batch if score
    )[:3]
    assert (
        sorted((-row["score"], row["doc_id"]) for row in heaps.rows().to_pylist())
        == expected
    )


def test_length_ratios_do_not_overflow_in_a_huge_corpus():
    assert RANKING.damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (10 + 90 * 10**5)
    ]
