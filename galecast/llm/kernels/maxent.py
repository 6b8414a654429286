"""A hashed maximum-entropy language model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

Words map to *slots*, the leaves of a class tree that grows with the vocabulary. Frequent words sit near the root, and
the rest are grouped into branches by spelling. A token's probability is the product of the softmaxes on its path, whose
logits are log counts plus context feature weights. Words too rare for the tasks' in-memory vocabulary share one slot
per branch, whose probability is split by word count. With zero weights this reduces to an add-one unigram model.

The end-of-text token is the empty string, which cannot collide with any other token.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.blocks import as_blocks
from galecast.llm.kernels.text import (
    sizes_to_offsets,
    combine_hashes,
    dictionary_encode,
    hash_texts,
    indices_within_groups,
    to_byte_buffer,
    make_struct_array,
    split_words,
    iter_text_slices,
    sum_by_group,
)

BRANCHING_FACTOR = 32
NUM_SHARED_SLOTS = 256
NUM_FEATURES = 4
COUNT_SCHEMA = "word string, shared_slot long, count long"
SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, log_shares double, rare_words array<string>"

_SLICE_BYTES = 2 << 20
_SLICES_PER_AGGREGATION = 12
_BATCH_TOKENS = 4096
_COMMON_WORD_FRACTION = 1 / 16_384
# Below this count, a word's spelling is a more informative context feature than its identity.
_MIN_RELIABLE_COUNT = 64
# Clipping weights to this bound keeps the exponential of their sum from overflowing float32.
_MAX_WEIGHT = 8.0


def _build_huffman_classes(
    heap: list[tuple[float, int]], classes: list[list], n_slots: int
) -> tuple[float, int]:
    """Huffman-merge (mass, node id) pairs to minimise path lengths, appending to `classes`, and return the root."""
    heapq.heapify(heap)
    while len(heap) > 1:
        children = [
            heapq.heappop(heap)
            for _ in range((len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2)
        ]
        heapq.heappush(
            heap, (sum(mass for mass, _ in children), n_slots + len(classes))
        )
        classes.append(children)
    return heap[0]


@dataclass(frozen=True)
class Slots:
    """The class tree. Node order: shared slots, `words` slots, `n_in_branches` branch classes, trunk classes, root.

    `mass` is each slot's count, with add-one smoothing per word. `seats` maps each non-root node to one of its parent's
    `BRANCHING_FACTOR` child positions, and `biases` holds the log relative frequencies of each class's children.
    """

    words: pa.StringArray
    mass: np.ndarray
    seats: np.ndarray
    biases: np.ndarray
    n_in_branches: int

    @classmethod
    def arrange(cls, words: pa.StringArray, mass: np.ndarray) -> "Slots":
        branches = [[] for _ in range(NUM_SHARED_SLOTS)]
        trunk = []
        classes = []
        branch_ids = np.append(np.arange(NUM_SHARED_SLOTS), _assign_shared_slots(words))
        min_trunk_mass = _COMMON_WORD_FRACTION * mass.sum()
        for slot, (slot_mass, branch_id) in enumerate(
            zip(mass.tolist(), branch_ids.tolist())
        ):
            (
                trunk
                if slot >= NUM_SHARED_SLOTS and slot_mass >= min_trunk_mass
                else branches[branch_id]
            ).append((slot_mass, slot))
        trunk += [
            _build_huffman_classes(branch, classes, len(mass)) for branch in branches
        ]
        n_in_branches, (_, root) = len(classes), _build_huffman_classes(
            trunk, classes, len(mass)
        )

        child_positions = np.empty(root, np.int64)
        child_mass = np.zeros((len(classes), BRANCHING_FACTOR))
        for class_id, children in enumerate(classes):
            child_mass[class_id, : len(children)], node_ids = zip(*children)
            child_positions[list(node_ids)] = BRANCHING_FACTOR * class_id + np.arange(
                len(children)
            )
        with np.errstate(divide="ignore"):
            biases = np.log(child_mass / child_mass.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
        return cls(words, mass, child_positions, biases, n_in_branches)

    def of(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's target slot and context slot."""
        word_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        shared_slots = _assign_shared_slots(words)
        slots = np.where(
            word_indices >= 0, NUM_SHARED_SLOTS + word_indices, shared_slots
        )
        return slots, np.where(
            self.mass[slots] > _MIN_RELIABLE_COUNT, slots, shared_slots
        )


@dataclass(frozen=True)
class Weights:
    """One weight per hash bucket and child position, with its accumulated likelihood curvature."""

    values: np.ndarray
    curvature: np.ndarray

    @classmethod
    def zeros(cls, bits: int) -> "Weights":
        return cls(*np.zeros((2, NUM_FEATURES << bits, BRANCHING_FACTOR), np.float32))

    def after(
        self, gradient_counts: np.ndarray, rate: float, prior: float
    ) -> "Weights":
        """Take one ascent step on the gradient summed over tasks, divided by the accumulated plus prior curvature."""
        positive, negative = gradient_counts
        curvature = self.curvature + (positive + negative) / 2
        values = self.values + rate * (positive - negative) / (prior + curvature)
        return Weights(values.clip(-_MAX_WEIGHT, _MAX_WEIGHT), rate * curvature)

    @property
    def update_shape(self) -> tuple[int, ...]:
        return 2, *self.values.shape


def _assign_shared_slots(words: pa.StringArray) -> np.ndarray:
    """Hash each word's first two bytes to a slot, grouped by trailing punctuation: sentence, clause, other or none."""
    data, offsets = to_byte_buffer(words)
    data = np.pad(data, (0, 1))
    starts = offsets[:-1]
    stops = offsets[1:]
    positions = [starts, np.minimum(starts + 1, stops - 1), stops - 1]
    first, second, last = (data[positions] * (starts < stops)).astype(np.uint64)
    ending = np.select(
        [np.isin(last, list(b".!?")), np.isin(last, list(b",;:")), last < ord("A")],
        [1, 2, 3],
    )
    slots_per_ending = NUM_SHARED_SLOTS // 4
    return (
        slots_per_ending * ending
        + (combine_hashes(first, second) >> np.uint64(32)).astype(np.int64)
        % slots_per_ending
    )


def _tokenise(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the dictionary-encoded tokens and each text's token count, including end-of-text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocabulary, codes = dictionary_encode(words)
    n_words = np.bincount(text_indices, minlength=len(texts))
    terminated_codes = np.insert(codes, np.cumsum(n_words), len(vocabulary))
    return pa.concat_arrays([vocabulary, pa.array([""])]), terminated_codes, n_words + 1


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts for a task's texts, pre-aggregated over several slices."""
    tokenised = map(
        _tokenise, iter_text_slices((batch["text"] for batch in batches), _SLICE_BYTES)
    )
    for slice_counts in batched(
        ((words, np.bincount(codes)) for words, codes, _ in tokenised),
        _SLICES_PER_AGGREGATION,
    ):
        vocabularies, counts = zip(*slice_counts)
        words, word_indices = dictionary_encode(pa.concat_arrays(vocabularies))
        totals = sum_by_group(word_indices, np.concatenate(counts), len(words))
        yield pa.record_batch(
            {"word": words, "shared_slot": _assign_shared_slots(words), "count": totals}
        )


def _context_features(slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's features: the previous word, the previous bigram, and the words at lags two and three."""
    positions = indices_within_groups(lengths)
    context_ids = slots.astype(np.uint64) + 1
    lag1, lag2, lag3 = (
        np.roll(context_ids, lag) * (positions >= lag) for lag in (1, 2, 3)
    )
    return np.stack([lag1, lag1 << np.uint64(32) | lag2, lag2, lag3])


def _iter_class_predictions(
    contexts: np.ndarray, targets: np.ndarray, weights: np.ndarray, slots: Slots
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Walk mini-batches from leaf to root, yielding token indices, buckets, unnormalised probabilities and labels."""
    # Trunk and branches use separate buckets, so the many rare classes cannot collide with the few frequent ones.
    region_size = len(weights) // (2 * NUM_FEATURES)
    feature_offsets = 2 * region_size * np.arange(NUM_FEATURES)[:, None]
    shift = np.uint64(65 - region_size.bit_length())
    for start in range(0, len(targets), _BATCH_TOKENS):
        nodes = targets[start : start + _BATCH_TOKENS]
        token_indices = start + np.arange(len(nodes))
        while len(token_indices):
            classes, labels = np.divmod(slots.seats[nodes], BRANCHING_FACTOR)
            hashes = (
                combine_hashes(
                    contexts.take(token_indices, axis=1), classes.view(np.uint64)
                )
                >> shift
            )
            buckets = (
                feature_offsets
                + region_size * (classes < slots.n_in_branches)
                + hashes.view(np.int64)
            )
            logits = slots.biases.take(classes, axis=0)
            for rows in buckets:
                logits += weights.take(rows, axis=0)
            yield token_indices, buckets, np.exp(logits, out=logits), labels
            has_parent = classes < len(slots.biases) - 1
            token_indices = token_indices[has_parent]
            nodes = len(slots.mass) + classes[has_parent]


def sample_categorical(
    unnormalised_probs: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Draw one column index per row by inverse CDF sampling, given a uniform variate for each row."""
    cumulative = unnormalised_probs.T.copy()
    for previous, column in pairwise(cumulative):
        column += previous
    return (
        (cumulative[:-1] <= uniforms * cumulative[-1])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def learn_texts(
    batches: Iterator[pa.RecordBatch], slots: Slots, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the gradient over a task's texts as blocks of positive and negative counts per weight.

    Expected counts are estimated from one softmax sample, which is unbiased and touches two weights per feature.
    Sampling is seeded by the text, so the sums do not depend on partitioning.
    """
    gradient_counts = np.zeros((2, weights.size), np.int32)
    increment = np.int32(1)
    for texts in iter_text_slices((batch["text"] for batch in batches), _SLICE_BYTES):
        vocabulary, codes, lengths = _tokenise(texts)
        targets, context_slots = (slot_ids[codes] for slot_ids in slots.of(vocabulary))
        seeds = combine_hashes(
            np.repeat(hash_texts(texts), lengths),
            indices_within_groups(lengths).view(np.uint64),
        )
        for token_indices, buckets, exp_logits, labels in _iter_class_predictions(
            _context_features(context_slots, lengths), targets, weights, slots
        ):
            random_values = (
                combine_hashes(seeds[token_indices], buckets[0].view(np.uint64))
                >> np.uint64(41)
            ).astype(np.float32)
            samples = sample_categorical(exp_logits, random_values / 2**23)
            mismatches = np.flatnonzero(samples != labels)
            row_offsets = BRANCHING_FACTOR * buckets.take(mismatches, axis=1)
            for counts, child_indices in zip(gradient_counts, (labels, samples)):
                np.add.at(
                    counts, (row_offsets + child_indices[mismatches]).ravel(), increment
                )
    yield as_blocks(gradient_counts)


def score_texts(
    batches: Iterator[pa.Array], slots: Slots, weights: np.ndarray
) -> Iterator[pa.StructArray]:
    """Yield each text's score components, excluding the counts of its `rare_words` (those with no dedicated slot).

    `log_counts` sums log10(count + 1) over the remaining tokens, and `log_shares` sums
    log10(slot probability / slot mass) over all tokens.
    """
    log_mass = np.log10(slots.mass)
    for texts in iter_text_slices(batches, _SLICE_BYTES):
        vocabulary, codes, lengths = _tokenise(texts)
        targets, context_slots = (slot_ids[codes] for slot_ids in slots.of(vocabulary))
        prob_per_count = 1 / slots.mass[targets]
        for token_indices, _, exp_logits, labels in _iter_class_predictions(
            _context_features(context_slots, lengths), targets, weights, slots
        ):
            prob_per_count[token_indices] *= exp_logits[
                np.arange(len(exp_logits)), labels
            ] / np.einsum("ij->i", exp_logits)

        text_indices = np.repeat(np.arange(len(texts)), lengths)
        is_known = targets >= NUM_SHARED_SLOTS
        n_known = sum_by_group(text_indices, is_known, len(texts))
        yield make_struct_array(
            n_tokens=lengths,
            n_known=n_known,
            log_counts=np.bincount(text_indices, log_mass[targets] * is_known),
            log_shares=np.bincount(text_indices, np.log10(prob_per_count)),
            rare_words=pa.ListArray.from_arrays(
                sizes_to_offsets(lengths - n_known), vocabulary.take(codes[~is_known])
            ),
        )
