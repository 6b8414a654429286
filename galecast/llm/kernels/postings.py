"""Score documents by streaming them through an inverted index of query items.

Indexes and weights are plain Arrow and NumPy data, so that they can be broadcast to executors without this package.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.text import (
    sizes_to_offsets,
    from_byte_buffer,
    dictionary_encode,
    to_byte_buffer,
    make_struct_array,
    chunk_by_size,
    split_words,
    iter_text_slices,
)

COUNTS_SCHEMA = "length long, terms array<int>, counts array<int>"
HEAP_SCHEMA = "item long, doc_id long, score long"

# Number of postings and scores processed at a time.
_ENTRIES_PER_BATCH = 1 << 19
_TERM_BYTES = [*(ascii_letters + digits).encode(), *range(0x80, 0x100)]
_CASE_FOLD_TABLE = np.full(256, ord(" "), np.uint8)
_CASE_FOLD_TABLE[_TERM_BYTES] = list(bytes(_TERM_BYTES).lower())


@dataclass(frozen=True)
class Bm25:
    """BM25 (Robertson and Zaragoza 2009) in fixed-point arithmetic, so scores do not depend on summation order.

    `k1_tenths` controls term frequency saturation, and `b_percent` controls document length normalisation.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    @staticmethod
    def weights(holders: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's IDF, scaled by 1,000, given the document frequencies in `holders`."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(
            np.int64
        )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the half-saturation term frequency for each document length, scaled by 1,000."""
        length_penalty = (
            self.b_percent * n_docs * lengths.astype(object) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + length_penalty)

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 1,000,000."""
        return 1_000_000_000 * counts // (1000 * counts + damping)


def _extract_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    return split_words(from_byte_buffer(_CASE_FOLD_TABLE[data], offsets, pa.string()))


def _count_values_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each group's distinct values and their counts."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=n_groups))
    return tuple(
        pa.ListArray.from_arrays(offsets, array.astype(np.int32))
        for array in (pairs, counts)
    )


def build_inverted_index(texts: pa.StringArray) -> tuple[pa.StringArray, pa.ListArray]:
    """Return the vocabulary of the query texts and a posting list of item indices for each term."""
    terms, item_indices = _extract_terms(texts)
    vocabulary, codes = dictionary_encode(terms)
    return vocabulary, _count_values_by_group(codes, item_indices, len(vocabulary))[0]


def count_terms(
    batches: Iterable[pa.Array], vocabulary: pa.StringArray
) -> Iterator[pa.StructArray]:
    """Yield each text's `length` in terms, its matching `terms` as vocabulary indices, and their `counts`."""
    for texts in iter_text_slices(batches, max(vocabulary.nbytes, 1 << 20)):
        terms, text_indices = _extract_terms(texts)
        codes = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        term_ids, counts = _count_values_by_group(
            text_indices[codes >= 0], codes[codes >= 0], len(texts)
        )
        yield make_struct_array(
            length=np.bincount(text_indices, minlength=len(texts)),
            terms=term_ids,
            counts=counts,
        )


class TopKHeaps:
    """The top `k` documents per query item, by descending score and then ascending id. Scores must be positive."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._heaps = [[] for _ in range(n_items)]
        # Each full heap's worst entry is a threshold that filters out nearly all documents before the Python loop.
        self._bar_score = np.zeros(n_items, np.int64)
        self._bar_id = np.full(n_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a score matrix with one row per document and one column per item."""
        is_candidate = (scores > self._bar_score) | (
            (scores == self._bar_score) & (doc_ids[:, None] < self._bar_id)
        )
        docs, items = np.nonzero(is_candidate)
        for item, score, doc_id in zip(
            items.tolist(), scores[docs, items].tolist(), doc_ids[docs].tolist()
        ):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
        for item in np.unique(items).tolist():
            if len(heap := self._heaps[item]) == self._k:
                self._bar_score[item], self._bar_id[item] = heap[0][0], -heap[0][1]

    def rows(self) -> pa.RecordBatch:
        entries = [
            (item, -negated_id, score)
            for item, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        return pa.record_batch(
            list(np.array(entries, np.int64).reshape(-1, 3).T),
            ["item", "doc_id", "score"],
        )


def fill_heaps(
    batches: Iterable[pa.RecordBatch],
    postings: pa.ListArray,
    holders: np.ndarray,
    *,
    ranking: Bm25,
    n_docs: int,
    n_terms: int,
    n_items: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Score a partition of `doc_id` and `count_terms` rows, and yield the top `k` matching documents per item."""
    heaps = TopKHeaps(n_items, k)
    idf = ranking.weights(holders, n_docs)
    posting_lengths = postings.value_lengths().to_numpy()
    for batch in batches:
        doc_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
        terms = batch["terms"].flatten().to_numpy()
        damping = ranking.damping(batch["length"].to_numpy(), n_docs, n_terms)
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        doc_ids = batch["doc_id"].to_numpy()
        term_scores = idf[terms] * ranking.saturation(counts, damping[doc_indices])
        for chunk in chunk_by_size(
            np.bincount(doc_indices, posting_lengths[terms], len(batch)) + n_items,
            _ENTRIES_PER_BATCH,
        ):
            term_slice = slice(*np.searchsorted(doc_indices, [chunk.start, chunk.stop]))
            fan_out = posting_lengths[terms[term_slice]]
            scores = np.zeros((chunk.stop - chunk.start, n_items), np.int64)
            items = postings.take(terms[term_slice]).flatten().to_numpy()
            flat_indices = (
                np.repeat((doc_indices[term_slice] - chunk.start) * n_items, fan_out)
                + items
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(term_scores[term_slice], fan_out),
            )
            heaps.offer(doc_ids[chunk], scores)
    yield heaps.rows()
