"""Serialise model-sized arrays as one row per block, so that updates from many tasks can be summed in a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "block long, numbers binary"
_BLOCK_LENGTH = 4096


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    payloads = [values.astype("<f4").tobytes() for values in blocks.values()]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int64()),
            "numbers": pa.array(payloads, pa.binary()),
        }
    )


def as_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Split an array into blocks keyed by start offset, omitting all-zero blocks."""
    flat = array.ravel()
    blocks = {
        start: flat[start : start + _BLOCK_LENGTH]
        for start in range(0, flat.size, _BLOCK_LENGTH)
    }
    return _blocks_to_batch(
        {start: values for start, values in blocks.items() if values.any()}
    )


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a stream of blocks by start offset, keeping one running total per offset in memory."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, payload in zip(batch["block"].to_pylist(), batch["numbers"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(
                payload.as_buffer(), "<f4"
            ).astype(np.float64)
    yield _blocks_to_batch(totals)


def from_blocks(
    blocks: Iterable[tuple[int, bytes]], shape: tuple[int, ...]
) -> np.ndarray:
    array = np.zeros(shape, np.float32)
    for start, payload in blocks:
        array.ravel()[start : start + _BLOCK_LENGTH] = np.frombuffer(payload, "<f4")
    return array
