"""Boundary tracing that converts the selected cells of a grid into polygon rings."""

import numpy as np
import pyarrow as pa

from galecast.kernels.pixels import label_connected_pixels

# (row, column) offsets, anticlockwise from east. Index `heading - 1` points to the right of `heading`.
_DIRECTIONS = [(0, 1), (1, 0), (0, -1), (-1, 0)]
# Where two cells share only a corner, inset each by this fraction of a cell so that rings never touch.
_PINCH_OFFSET = 1e-6
_MULTIPOLYGON_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])))
)


def _rasterise_spans(spans: pa.Table, columns: int) -> tuple[np.ndarray, int, int]:
    """Return a zero-padded mask of the selected cells, and the grid row and column of its origin.

    The mask starts at an empty column if the shape crosses the antimeridian, so only shapes that cover every
    longitude are split.
    """
    rows, first, last = (spans[name].to_numpy() for name in ("row", "first", "last"))
    south, start = rows.min(), first % columns
    deltas = np.zeros((rows.max() - south + 1, 2 * columns), dtype=np.int32)
    np.add.at(deltas, (rows - south, start), 1)
    np.add.at(deltas, (rows - south, start + np.minimum(last - first + 1, columns)), -1)
    mask = deltas.cumsum(axis=1).reshape(-1, 2, columns).any(axis=1)
    is_occupied = mask.any(axis=0)
    west = int(is_occupied.argmin()) if is_occupied[0] and is_occupied[-1] else 0
    return np.pad(np.roll(mask, -west, axis=1), 1), int(south) - 1, west - 1


def _trace_ring(
    mask: np.ndarray, edge: tuple[int, int, int], unvisited: set, smooth: bool
) -> list[tuple[float, float]]:
    """Trace the ring through a cell edge, keeping the selected cells on the left, and return its vertices."""
    vertices = []
    while edge in unvisited:
        unvisited.remove(edge)
        row, column, heading = edge
        (dy, dx), (right_dy, right_dx) = _DIRECTIONS[heading], _DIRECTIONS[heading - 1]
        ahead = (row + dy, column + dx)
        diagonal = (row + dy + right_dy, column + dx + right_dx)
        if not mask[ahead]:
            edge = (row, column, (heading + 1) % 4)
        else:
            edge = (
                (*diagonal, (heading - 1) % 4) if mask[diagonal] else (*ahead, heading)
            )
        if smooth:
            vertices.append((row + right_dy / 2, column + right_dx / 2))
        elif edge[2] != heading:
            offset = 0.5 - _PINCH_OFFSET if mask[diagonal] and not mask[ahead] else 0.5
            vertices.append(
                (row + offset * (dy + right_dy), column + offset * (dx + right_dx))
            )
    return vertices


def _drop_collinear_vertices(ring: np.ndarray) -> np.ndarray:
    """Remove collinear vertices and close the ring."""
    incoming = ring - np.roll(ring, 1, axis=0)
    outgoing = np.roll(ring, -1, axis=0) - ring
    corners = ring[incoming[:, 0] * outgoing[:, 1] != incoming[:, 1] * outgoing[:, 0]]
    return np.vstack([corners, corners[:1]])


def polygonise_group(
    spans: pa.Table, keys: list[str], columns: int, smooth: bool
) -> pa.Table:
    """Return one row with the group's keys and `polygons`, each an anticlockwise exterior ring followed by holes."""
    mask, south, west = _rasterise_spans(spans, columns)
    rows, cols = np.nonzero(mask)
    labels = label_connected_pixels(rows, cols, mask.shape[1])
    label_by_edge = {}
    for heading in range(4):
        right_dy, right_dx = _DIRECTIONS[heading - 1]
        boundary = ~mask[rows + right_dy, cols + right_dx]
        for row, column, label in zip(
            rows[boundary].tolist(), cols[boundary].tolist(), labels[boundary].tolist()
        ):
            label_by_edge[row, column, heading] = label

    # In sorted order, a component's first edge is the south edge of its first cell, which is on its exterior ring.
    polygons, unvisited = {}, set(label_by_edge)
    for edge in sorted(label_by_edge):
        if edge in unvisited:
            ring = _drop_collinear_vertices(
                np.array(_trace_ring(mask, edge, unvisited, smooth))
            )
            degrees = (ring + (south + 0.5, west + 0.5)) * 360 / columns - (90, 180)
            polygons.setdefault(label_by_edge[edge], []).append(
                [(lon, lat) for lat, lon in degrees.tolist()]
            )
    multipolygon = pa.array([list(polygons.values())], _MULTIPOLYGON_TYPE)
    return spans.select(keys).slice(0, 1).append_column("polygons", multipolygon)
