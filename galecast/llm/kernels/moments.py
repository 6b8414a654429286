"""Aggregations over vectors, stored as blocks of little-endian doubles to avoid decoding on each pass."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

DOUBLES_SCHEMA = "doubles binary"


def _array_to_batch(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"doubles": pa.array([np.asarray(array, "<f8").tobytes()], pa.binary())}
    )


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_dims)


def pack_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's `vector` column into one block."""
    for batch in batches:
        yield _array_to_batch(batch["vector"].flatten().to_numpy())


def add_up(
    batches: Iterable[pa.RecordBatch],
    term: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of `term(block)` over a partition as one block, or nothing if the partition is empty."""
    terms = (
        term(np.frombuffer(block.as_buffer(), "<f8"))
        for batch in batches
        for block in batch["doubles"]
    )
    if (first := next(terms, None)) is not None:
        yield _array_to_batch(sum(terms, first))


def deviation_sums(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return a block's per-dimension sums of deviations and squared deviations from `centre`."""
    centred = block.reshape(-1, len(centre)) - centre
    return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])


def centred_product(
    block: np.ndarray, centre: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Multiply a block's scatter matrix about `centre` by `columns`, without materialising the scatter matrix."""
    centred = block.reshape(-1, len(centre)) - centre
    return centred.T @ (centred @ columns)


def project(
    batches: Iterable[pa.ListArray], centre: np.ndarray, columns: np.ndarray
) -> Iterator[pa.ListArray]:
    """Subtract `centre` from each vector and project it onto `columns`, preserving nulls."""
    for vectors in batches:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        offsets = columns.shape[1] * np.append(0, np.cumsum(is_valid))
        projections = (_to_matrix(vectors, len(centre)) - centre) @ columns
        yield pa.ListArray.from_arrays(
            offsets, projections.ravel(), mask=vectors.is_null()
        )
