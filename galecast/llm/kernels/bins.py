"""Best-fit-decreasing bin packing within a single partition."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from galecast.llm.kernels.text import indices_within_groups, make_struct_array
from galecast.llm.kernels.tokens import DocumentEncoder, pack_ids, unpacked_ids

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "bin long, shift long, open_fill long"
_ITEM_BITS = 33
_WINDOW_ITEMS = 1 << 18
_WINDOW_BYTES = 16 << 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin they fit in.

    Return each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r free space, so the best fit is the lowest set bit at or above `size`.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def place_items(items: pa.Table, capacity: int, full: int) -> pa.Table:
    """Pack rows with an `item` id and a `size` into bins, and append the `PLACEMENT_SCHEMA` columns.

    A bin takes the id of its first item. Bins with a total size below `full` stay open. `open_fill` holds that total
    for open bins and is null otherwise.
    """
    sizes = items["size"].to_numpy()
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Lengths must lie between 0 and the capacity of {capacity}")
    bins, offsets = best_fit_decreasing(sizes, capacity)
    bin_totals = np.bincount(bins, sizes, len(sizes)).astype(np.int64)[bins]
    return (
        items.append_column("bin", items["item"].take(bins))
        .append_column("shift", pa.array(offsets))
        .append_column("open_fill", pa.array(bin_totals, mask=bin_totals >= full))
    )


def cut_documents(
    batches: Iterator[pa.RecordBatch], encode: DocumentEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise (`doc_id`, `text`) rows and split them into `PIECE_SCHEMA` rows of `capacity` tokens.

    Only a document's first piece can be shorter.
    """
    pending_doc_ids = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for encoded in encode(iter_texts()):
        ids, n_tokens = unpacked_ids(encoded.field("ids"))
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(encoded)), n_pieces)
        piece_idx = indices_within_groups(n_pieces)
        stop = n_tokens[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
        start = np.maximum(stop - capacity, 0)
        doc_ids = pa.array(
            [pending_doc_ids.popleft() for _ in range(len(encoded))], pa.int64()
        )
        columns = dict(
            doc_id=doc_ids.take(doc_idx),
            piece=piece_idx.astype(np.int32),
            start=start,
            length=stop - start,
        )
        yield pa.record_batch(
            {
                "size": stop - start,
                "row": make_struct_array(**columns, ids=pack_ids(ids, stop - start)),
            }
        )


def _iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer a partition's batches into windows large enough to pack well and small enough to fit in memory."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= _WINDOW_ITEMS or n_bytes >= _WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_leaf(
    batches: Iterator[pa.RecordBatch], place_fn: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Add `node` (the partition id) and a unique `item` id to rows with a `size`, then pack one window at a time."""
    partition_id = TaskContext.get().partitionId()
    next_id = partition_id << _ITEM_BITS
    for window in _iter_windows(batches):
        with_node = window.append_column("node", pa.repeat(partition_id, len(window)))
        yield from place_fn(
            with_node.append_column("item", pa.array(next_id + np.arange(len(window))))
        ).to_batches()
        next_id += len(window)
