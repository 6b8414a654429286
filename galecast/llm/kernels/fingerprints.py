"""SimHash fingerprints (Charikar 2002) and a Hamming-distance self-join over a binary trie of fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.kernels.labels import label_connected_components
from galecast.llm.kernels.text import (
    sizes_to_offsets,
    hash_texts,
    indices_within_groups,
    split_words,
    iter_text_slices,
)

SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_PAIR_BATCH_SIZE = 1 << 16


def _shingles(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all `size`-word shingles and the text index of each. A shorter text with any words gives one shingle."""
    words, word_text_idx = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(word_text_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    offsets = sizes_to_offsets(n_words)
    starts = offsets[text_idx] + indices_within_groups(n_shingles)
    stops = offsets[text_idx + 1]
    columns = [
        words.take(pa.array(starts + step, mask=starts + step >= stops))
        for step in range(size)
    ]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip"), text_idx


def fingerprint_texts(
    batches: Iterator[pa.Array], shingle_words: int
) -> Iterator[pa.Array]:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the text's shingle hashes."""
    for texts in iter_text_slices(batches):
        shingles, text_idx = _shingles(texts, shingle_words)
        hash_bytes = (
            hash_texts(shingles, SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
        )
        byte_counts = (
            np.bincount(256 * text_idx + column, minlength=256 * len(texts))
            for column in hash_bytes.T
        )
        bit_counts = np.hstack(
            [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
        )
        majority_bits = (
            2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
        )
        yield pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )


class _Trie(NamedTuple):
    """A path-compressed binary trie. Node 0 is the root.

    For each node, `first` is the index of its first key and `mask` selects the common prefix of its keys. Internal
    nodes have children at `child` and `child + 1`.
    """

    first: np.ndarray
    mask: np.ndarray
    child: np.ndarray


def _build_trie(keys: np.ndarray) -> _Trie:
    """Build a trie from sorted, distinct keys, one level at a time."""
    starts = np.array([0])
    stops = np.array([len(keys)])
    levels = []
    n_nodes = 0
    while len(starts):
        suffix_mask = keys[starts] ^ keys[stops - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        is_internal = suffix_mask > 0
        n_nodes = n_nodes + len(starts)
        levels.append(
            (
                starts,
                ~suffix_mask,
                np.where(is_internal, n_nodes + 2 * np.cumsum(is_internal) - 2, 0),
            )
        )
        splits = np.searchsorted(
            keys, (keys[starts] | suffix_mask >> np.uint64(1))[is_internal], "right"
        )
        starts = np.ravel([starts[is_internal], splits], "F")
        stops = np.ravel([splits, stops[is_internal]], "F")
    return _Trie(*map(np.concatenate, zip(*levels)))


def find_hamming_pairs(
    keys: np.ndarray, max_distance: int, across_root: bool
) -> Iterator[np.ndarray]:
    """Yield index pairs of sorted keys within Hamming distance `max_distance`, and half that in the upper 32 bits.

    Node pairs are traversed together and pruned as soon as their prefixes exceed either limit. With `across_root`,
    only keys from different subtrees of the root are paired.
    """
    first, mask, child = _build_trie(keys)
    prefix = keys[first]
    left_children = child[child > 0][: 1 if across_root else None]
    stack = [np.stack([left_children, left_children + 1])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a, b = pairs
        diff = (prefix[a] ^ prefix[b]) & mask[a] & mask[b]
        in_range = (np.bitwise_count(diff) <= max_distance) & (
            np.bitwise_count(diff >> np.uint64(32)) <= max_distance // 2
        )
        a, b = a[in_range], b[in_range]
        shallower, other = np.where(mask[a] < mask[b], [a, b], [b, a])
        is_leaf = child[shallower] == 0
        if is_leaf.any():
            yield first[[shallower[is_leaf], other[is_leaf]]]
        if not is_leaf.all():
            left = child[shallower[~is_leaf]]
            other = other[~is_leaf]
            stack.append(np.hstack([[left, other], [left + 1, other]]))


def link_subtrees(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return edges (`a`, `b`) connecting near-duplicate fingerprints in a subtree pair, at most one per fingerprint."""
    order = np.argsort(keys := rows["path"].to_numpy().view(np.uint64))
    fingerprints = rows["fingerprint"].to_numpy()[order]
    roots = np.arange(len(keys))
    for a, b in find_hamming_pairs(
        keys[order], max_distance, across_root=rows["a"][0] != rows["b"][0]
    ):
        roots = label_connected_components(len(keys), roots[a], roots[b])[roots]
    is_non_root = roots != np.arange(len(keys))
    return pa.table(
        {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
    )
