"""Weighted coresets and k-means initialisation for clustering a storm's tracks into scenarios."""

import numpy as np
import pyarrow as pa

_NUM_RESTARTS = 4


def _weighted_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `features` vectors in sorted order and the total `weight` of each."""
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    points, inverse_indices = np.unique(features, axis=0, return_inverse=True)
    return points, np.bincount(inverse_indices, table["weight"].to_numpy())


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _weighted_cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, labels = np.unique(labels, return_inverse=True)
    cluster_weights = np.bincount(labels, weights)
    return (
        np.column_stack(
            [
                np.bincount(labels, weights * feature) / cluster_weights
                for feature in points.T
            ]
        ),
        cluster_weights,
    )


def build_coreset(table: pa.Table, keys: list[str], size: int) -> pa.Table:
    """Summarise the rows as at most `size` weighted means. Farthest-point seeding gives outliers their own clusters."""
    points, weights = _weighted_points(table)
    min_distances = np.full(len(points), np.inf)
    labels = np.zeros(len(points), int)
    for label in range(min(size, len(points))):
        distances = _squared_distances(points, points[[min_distances.argmax()]])[:, 0]
        labels[distances < min_distances] = label
        min_distances = np.minimum(min_distances, distances)
    means, cluster_weights = _weighted_cluster_means(points, weights, labels)
    coreset = table.select(keys).slice(0, len(means))
    return coreset.append_column("features", pa.array(means.tolist())).append_column(
        "weight", pa.array(cluster_weights)
    )


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run Lloyd's algorithm from k-means++ seeds (Arthur and Vassilvitskii 2007) until the cost stops decreasing."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    best_cost = np.inf
    while (
        cost := weights @ (distances := _squared_distances(points, centres)).min(axis=1)
    ) < best_cost:
        best_cost, (centres, _) = cost, _weighted_cluster_means(
            points, weights, distances.argmin(axis=1)
        )
    return best_cost, centres.tolist()


def compute_initial_centres(table: pa.Table, keys: list[str], k: int) -> pa.Table:
    """Return one row with the group's keys and the lowest-cost `centres` across several restarts.

    Duplicate rows can result in fewer than `k` centres.
    """
    points, weights = _weighted_points(table)
    rng = np.random.default_rng(0)
    _, best_centres = min(
        _run_lloyd(points, weights, k, rng) for _ in range(_NUM_RESTARTS)
    )
    return (
        table.select(keys)
        .slice(0, 1)
        .append_column("centres", pa.array([best_centres]))
    )
