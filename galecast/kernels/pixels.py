"""Neighbourhood operations on the distinct pixels of a single tile."""

import numpy as np
import pyarrow as pa

from galecast.kernels.labels import label_connected_components


def find_neighbour_indices(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of each pixel's east, north, west and south neighbours, or -1 where absent.

    Pixels must be sorted by row and column.
    """
    rows = rows.astype(np.int64)
    ids = rows * width + columns
    neighbour_ids = np.stack(
        [
            rows * width + (columns + 1) % width,
            ids + width,
            rows * width + (columns - 1) % width,
            ids - width,
        ]
    )
    indices = np.searchsorted(ids, neighbour_ids).clip(max=len(ids) - 1)
    return np.where(ids[indices] == neighbour_ids, indices, -1)


def label_connected_pixels(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    """Label each pixel with the index of the first pixel in its 4-connected component.

    Pixels must be sorted by row and column.
    """
    neighbours = find_neighbour_indices(rows, columns, width)[:2]
    return label_connected_components(
        len(rows), np.nonzero(neighbours >= 0)[1], neighbours[neighbours >= 0]
    )


def _sort_tile(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    rows = tile["px_row"].to_numpy()
    columns = tile["px_col"].to_numpy()
    order = np.lexsort((columns, rows))
    return tile.take(order), rows[order], columns[order]


def label_tile(tile: pa.Table, width: int) -> pa.Table:
    """Label each pixel with `fragment`, the smallest pixel id in its connected component within the tile."""
    tile, rows, columns = _sort_tile(tile)
    roots = label_connected_pixels(rows, columns, width)
    fragment = rows[roots].astype(np.int64) * width + columns[roots]
    return pa.table(
        {
            "px_row": rows,
            "px_col": columns,
            "value": tile["value"],
            "fragment": fragment,
        }
    )


def fill_tile_gaps(
    tile: pa.Table, width: int, completed_passes: int, passes: int
) -> pa.Table:
    """Fill gaps with the mean of their neighbours, running up to `passes` more passes after `completed_passes`.

    Returns one row per input gap owned by the tile. Gaps that remain unfilled have a null `fill_round` and `value`.
    """
    tile, rows, columns = _sort_tile(tile)
    neighbours = find_neighbour_indices(rows, columns, width)
    values = np.append(tile["value"].to_numpy(), np.nan)
    fill_rounds = np.zeros(len(rows), dtype=np.int32)
    gaps = np.flatnonzero(np.isnan(values[:-1]))
    owned_gaps = gaps[tile["is_own"].to_numpy()[gaps]]
    for fill_round in range(completed_passes + 1, completed_passes + passes + 1):
        neighbour_values = values[neighbours[:, gaps]]
        is_fillable = ~np.isnan(neighbour_values).all(axis=0)
        if not is_fillable.any():
            break
        values[gaps[is_fillable]] = np.nanmean(neighbour_values[:, is_fillable], axis=0)
        fill_rounds[gaps[is_fillable]] = fill_round
        gaps = gaps[~is_fillable]
    is_unfilled = fill_rounds[owned_gaps] == 0
    return pa.table(
        {
            "px_row": rows[owned_gaps],
            "px_col": columns[owned_gaps],
            "fill_round": pa.array(fill_rounds[owned_gaps], mask=is_unfilled),
            "value": pa.array(values[owned_gaps], mask=is_unfilled),
        }
    )
