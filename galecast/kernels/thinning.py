"""Minimum-vertex line simplification (Imai and Iri 1988; Chan and Chin 1996), vectorised across tracks.

The result is a shortest path over the shortcuts that stay within tolerance of every point they skip. It is found by
breadth-first search, with shortcuts computed lazily, so memory grows only linearly with track length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 18
_INITIAL_LOOK_AHEAD = 16
_ROUNDING_MARGIN = 1e-9


def _find_ray_shortcuts(
    points: np.ndarray,
    last: np.ndarray,
    starts: np.ndarray,
    tolerance: float,
    look_ahead: int = _INITIAL_LOOK_AHEAD,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) whose ray passes within tolerance of every point between them.

    Each pair has a flag that is true if none of those points lies beyond j. Each point further than the tolerance
    from i narrows the wedge of feasible ray directions. Starts whose wedge is still non-empty after `look_ahead`
    points are searched again with a larger look-ahead.
    """
    batch_size = max(_PAIR_BATCH_SIZE // look_ahead, 1)
    for batch in (
        starts[offset : offset + batch_size, None]
        for offset in range(0, len(starts), batch_size)
    ):
        ends = batch + np.arange(1, look_ahead + 1)
        deltas = points[np.minimum(ends, last[batch])] - points[batch]
        lengths = np.abs(deltas)
        is_far = lengths > tolerance
        angles = np.angle(
            deltas
            * np.take_along_axis(
                deltas, is_far.argmax(axis=1, keepdims=True), axis=1
            ).conj()
        )
        margin = np.where(
            is_far, np.arcsin(tolerance / np.where(is_far, lengths, np.inf)), np.inf
        )
        low = np.maximum.accumulate(angles - margin, axis=1)
        high = np.minimum.accumulate(angles + margin, axis=1)
        is_valid = (
            (ends <= last[batch])
            & (low <= angles)
            & (angles <= high)
            & ((lengths > 0) | np.isinf(low))
        )
        is_furthest = lengths >= np.maximum.accumulate(lengths * is_far, axis=1)
        yield np.broadcast_to(batch, is_valid.shape)[is_valid], ends[
            is_valid
        ], is_furthest[is_valid]

        can_extend = (low <= high)[:, -1] & (ends < last[batch])[:, -1]
        yield from _find_ray_shortcuts(
            points, last, batch[can_extend, 0], tolerance, 4 * look_ahead
        )


def _segments_within_tolerance(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Check which ray shortcuts are valid segments: skipped points beyond the end must be within tolerance of it."""
    valid = np.ones(len(starts), bool)
    active = np.arange(len(starts))
    lag = 1
    while len(active := active[valid[active] & (ends[active] - lag > starts[active])]):
        end = points[ends[active]]
        offsets = points[ends[active] - lag] - end
        valid[active] = (np.abs(offsets) <= tolerance) | (
            (offsets * (end - points[starts[active]]).conj()).real <= 0
        )
        lag += 1
    return valid


def compute_simplification_mask(
    points: np.ndarray, is_first: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. `points` must hold complete tracks, stored contiguously."""
    track_ends = np.flatnonzero(np.roll(is_first, -1))
    last = track_ends[is_first.cumsum() - 1]
    predecessors = np.where(is_first, np.arange(len(points)), -1)
    frontier = np.flatnonzero(is_first)
    is_visited = is_first.copy()
    while len(frontier := frontier[~is_visited[last[frontier]]]):
        next_frontier = []
        for starts, ends, is_valid in _find_ray_shortcuts(
            points, last, frontier, tolerance
        ):
            starts, ends, is_valid = (
                column[~is_visited[ends]] for column in (starts, ends, is_valid)
            )
            is_valid[~is_valid] = _segments_within_tolerance(
                points, starts[~is_valid], ends[~is_valid], tolerance
            )
            next_frontier.append(np.unique(ends[is_valid & (predecessors[ends] < 0)]))
            np.maximum.at(predecessors, ends[is_valid], starts[is_valid])
        frontier = np.concatenate(next_frontier)
        is_visited[frontier] = True

    keep = np.zeros(len(points), dtype=bool)
    cursor = track_ends
    while not keep[cursor].all():
        keep[cursor] = True
        cursor = predecessors[cursor]
    return keep


def _track_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    track_ids = rows["track_id"].to_numpy()
    return np.append(True, track_ids[1:] != track_ids[:-1])


def _simplify_batch(rows: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    lon = rows["lon"].to_numpy()
    is_first = _track_start_mask(rows)
    lon_wraps = np.rint(np.diff(lon, prepend=lon[0]) / 360).cumsum()
    lon_wraps -= lon_wraps[is_first][is_first.cumsum() - 1]
    points = lon - 360 * lon_wraps + 1j * rows["lat"].to_numpy()
    return rows.filter(
        pa.array(
            compute_simplification_mask(
                points, is_first, max(tolerance - _ROUNDING_MARGIN, 0)
            )
        )
    )


def thin_tracks(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify tracks whose points are sorted by track and time.

    The last track of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_track_start = int(np.flatnonzero(_track_start_mask(rows))[-1])
        pending = [rows.slice(last_track_start)]
        if last_track_start:
            yield _simplify_batch(rows.slice(0, last_track_start), tolerance)
    for rows in pending:
        yield _simplify_batch(rows, tolerance)
