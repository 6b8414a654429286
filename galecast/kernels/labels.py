"""Connected-component labelling for graphs that fit in a single task's memory."""

import numpy as np
import pyarrow as pa


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def label_links(links: pa.Table) -> pa.Table:
    """Return `node` and `component` rows for one graph's edges (`a`, `b`). Other input columns must be constant."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = label_connected_components(len(nodes), *node_indices.reshape(2, -1))
    key_columns = {
        name: pa.repeat(links[name][0], len(nodes))
        for name in links.column_names
        if name not in ("a", "b")
    }
    return pa.table({**key_columns, "node": nodes, "component": nodes[labels]})
