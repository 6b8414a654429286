"""Hashed n-gram features and FTRL-Proximal updates (McMahan et al. 2013, "Ad click prediction")."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.blocks import as_blocks
from galecast.llm.kernels.text import (
    sizes_to_offsets,
    combine_hashes,
    dictionary_encode,
    hash_texts,
    split_words,
    iter_text_slices,
)

_PUNCTUATION_CHARS = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


@dataclass(frozen=True)
class FtrlConfig:
    """Feature hashing and FTRL hyperparameters.

    N-grams of up to `order` words are hashed into 2**`bits` buckets. `alpha` and `beta` control the learning rate,
    and `l1` and `l2` are the regularisation strengths.
    """

    order: int = 2
    bits: int = 18
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 1e-4
    l2: float = 1e-3

    @property
    def size(self) -> int:
        """Number of weights: one per bucket, followed by the intercept."""
        return (1 << self.bits) + 1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums `z` and the squared gradient sums `n`."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape (case, letters or digits, and surrounding punctuation) as a small integer."""
    stripped = pc.ascii_trim(words, _PUNCTUATION_CHARS)
    shapes = np.minimum(
        pc.subtract(pc.binary_length(words), pc.binary_length(stripped)).to_numpy(), 2
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(stripped).to_numpy(zero_copy_only=False)
    return shapes.astype(np.uint64)


def hashed_features(
    texts: pa.Array, learner: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each word (one column per word) and each word's text index.

    N-grams are built from both the words and their shapes, which generalise to words not seen in training.
    The shape feature also encodes whether a word repeats the previous one.
    """
    words, text_idx = split_words(texts)
    vocabulary, codes = dictionary_encode(words)
    has_previous = np.diff(text_idx, prepend=-1) == 0
    is_repeat = has_previous & (np.diff(codes, prepend=-1) == 0)
    buckets = []
    for unigrams in (
        hash_texts(vocabulary)[codes],
        2 * _word_shapes(vocabulary)[codes] + is_repeat + 1,
    ):
        ngram_hashes = np.zeros_like(unigrams)
        for _ in range(learner.order):
            ngram_hashes = combine_hashes(
                np.roll(ngram_hashes, 1) * has_previous, unigrams
            )
            buckets.append(
                (ngram_hashes >> np.uint64(64 - learner.bits)).astype(np.int32)
            )
    return np.stack(buckets), text_idx


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))


def _iter_sparse_features(
    texts: pa.ChunkedArray, learner: FtrlConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's bucket indices and their counts divided by its word count, with the intercept last."""
    for text_slice in iter_text_slices(texts.chunks):
        buckets, text_idx = hashed_features(text_slice, learner)
        for start, stop in pairwise(
            sizes_to_offsets(np.bincount(text_idx, minlength=len(text_slice)))
        ):
            indices, counts = np.unique(buckets[:, start:stop], return_counts=True)
            yield np.append(indices, learner.size - 1), np.append(
                counts / max(stop - start, 1), 1.0
            )


def train_on_shard(
    examples: pa.Table, state: np.ndarray, learner: FtrlConfig
) -> pa.Table:
    """Run one online training pass over a shard's `text` and `label`, ordered by `draw`. Return the (z, n) delta."""
    examples = examples.sort_by("draw")
    z, n = new_state = state.astype(np.float64)
    for (indices, values), label in zip(
        _iter_sparse_features(examples["text"], learner), examples["label"].to_pylist()
    ):
        old_n = n[indices]
        weights = learner.weights(z[indices], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / learner.alpha * weights
        )
    return pa.Table.from_batches([as_blocks(new_state - state)])


def score_texts(
    batches: Iterator[pa.Array], weights: np.ndarray, learner: FtrlConfig
) -> Iterator[pa.Array]:
    """Score each text as the sigmoid of the dot product of its sparse features and the weights."""
    for texts in iter_text_slices(batches):
        buckets, text_idx = hashed_features(texts, learner)
        sums = np.bincount(text_idx, weights[buckets].sum(axis=0), len(texts))
        yield pa.array(
            _sigmoid(
                weights[-1]
                + sums / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
            )
        )
