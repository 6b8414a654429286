"""Build and search a per-shard nearest-neighbour graph with robust pruning (Subramanya et al. 2019, "DiskANN").

Points are unit vectors, so cosine similarity is a dot product. The last row of `points` is a sentinel whose index
pads node lists. Searches are batched, with each step vectorised across queries in NumPy.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.text import sizes_to_offsets, indices_within_groups

SHARD_SCHEMA = "dims int, shard long, ids array<array<long>>, vectors binary, edges binary, entries array<long>"
MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)
_SEARCH_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters: maximum out-degree, beam width for candidate search, and entry point count.

    An edge is pruned when a selected neighbour is `alpha` times closer to its target, in squared distance.
    """

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2
    entries: int = 32


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosine similarity and avoids overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _normalise_and_pad(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 1), (0, 0))
    )


def _node_similarities(
    points: np.ndarray, nodes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    products = (points.take(nodes, axis=0) @ targets[:, :, None])[:, :, 0]
    return np.where(nodes == len(points) - 1, -np.inf, products)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the k largest values in each row, unordered."""
    return np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]


def _trim_padding(nodes: np.ndarray, pad_id: int) -> np.ndarray:
    """Sort each node list and trim the padding to at most one column past the longest list."""
    sorted_nodes = np.sort(nodes, axis=1)
    return sorted_nodes[:, : np.searchsorted(sorted_nodes.min(axis=0), pad_id) + 1]


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    targets: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found for each target, and all nodes expanded during its search."""
    pad_id = len(points) - 1
    rows = np.arange(len(targets))[:, None]
    seen, expanded = np.zeros((2, len(targets), len(points)), bool)
    seen[:, entries] = seen[:, pad_id] = expanded[:, pad_id] = True
    beam = np.tile(entries, (len(targets), 1))
    scores = targets @ points[entries].T
    history = []
    while True:
        top_idx = _top_k_indices(scores, beam_width)
        beam = beam[rows, top_idx]
        scores = scores[rows, top_idx]
        frontier = beam[
            rows,
            _top_k_indices(
                np.where(expanded[rows, beam], -np.inf, scores), _EXPANSION_BATCH_SIZE
            ),
        ]
        frontier[expanded[rows, frontier]] = pad_id
        if (frontier == pad_id).all():
            return beam, np.hstack(history)
        expanded[rows, frontier] = True
        history.append(frontier)
        unseen = []
        for neighbours in edges.take(frontier.T, axis=0):
            flat_idx = neighbours + rows * len(points)
            unseen.append(
                np.maximum(neighbours, seen.take(flat_idx) * np.int32(pad_id))
            )
            seen.ravel()[flat_idx] = True
        candidates = _trim_padding(np.hstack(unseen), pad_id)
        beam = np.hstack([beam, candidates])
        scores = np.hstack([scores, _node_similarities(points, candidates, targets)])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select up to `degree` neighbours per node, nearest first, skipping candidates occluded by a selected one."""
    pad_id = len(points) - 1
    rows = np.arange(len(nodes))
    distance = 1 - _node_similarities(
        points,
        np.where(candidates == nodes[:, None], pad_id, candidates),
        points[nodes],
    )
    candidate_points = points.take(candidates, axis=0)
    occludes = (
        alpha * (1 - candidate_points @ candidate_points.transpose(0, 2, 1))
        <= distance[:, None, :]
    )
    neighbours = np.empty((len(nodes), degree), np.int32)
    for slot in range(degree):
        nearest = distance.argmin(axis=1)
        neighbours[:, slot] = np.where(
            distance[rows, nearest] < np.inf, candidates[rows, nearest], pad_id
        )
        distance[
            occludes[rows, nearest] | (candidates == neighbours[:, slot, None])
        ] = np.inf
    return neighbours


class _GraphBuilder:
    """Adjacency lists with spare capacity, so that a node is pruned only after several reverse edges are added."""

    def __init__(self, points: np.ndarray, degree: int):
        self.points = points
        self.degree = degree
        self.blank = len(points) - 1
        self.edges = np.full(
            (len(points), degree + degree // 2 + 1), self.blank, np.int32
        )

    def prune(
        self, nodes: np.ndarray, alpha: float, new_candidates: np.ndarray | None = None
    ) -> None:
        candidates = (
            self.edges[nodes]
            if new_candidates is None
            else np.hstack([self.edges[nodes], new_candidates])
        )
        self.edges[nodes] = self.blank
        for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            trimmed = _trim_padding(candidates[batch], self.blank)
            self.edges[nodes[batch], : self.degree] = robust_prune(
                self.points, nodes[batch], trimmed, alpha, self.degree
            )

    def link_back(self, nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges for the given nodes, pruning any adjacency list that reaches capacity."""
        dst = self.edges[nodes].ravel()
        src = np.repeat(nodes, self.edges.shape[1])
        pending = np.flatnonzero(
            (dst != self.blank) & (self.edges[dst] != src[:, None]).all(axis=1)
        )
        pending = pending[np.argsort(dst[pending], kind="stable")]
        while len(pending):
            unique_dst, counts = np.unique(dst[pending], return_counts=True)
            slots = np.repeat(
                (self.edges[unique_dst] != self.blank).sum(axis=1), counts
            ) + indices_within_groups(counts)
            fits = slots < self.edges.shape[1]
            self.edges[dst[pending[fits]], slots[fits]] = src[pending[fits]]
            self.prune(unique_dst[self.edges[unique_dst, -1] != self.blank], alpha)
            pending = pending[~fits]


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> list[int]:
    """Return the entry points, extended until every node is reachable."""
    visited, entries, frontier = (
        np.arange(len(edges)) == len(edges) - 1,
        entries.tolist(),
        entries,
    )
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier][~visited[edges[frontier]]])
        if visited.all():
            return entries
        entries += (frontier := [int(visited.argmin())])


def build_graph(
    points: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, list[int]]:
    """Build the graph and return its edges and entry points.

    Nodes are inserted in growing batches over two passes: first with strict pruning, then with relaxed pruning.
    """
    graph = _GraphBuilder(points, config.degree)
    order = np.random.default_rng(0).permutation(graph.blank)
    entries = order[: config.entries]
    for alpha in (1.0, config.alpha):
        n_inserted = 0
        while len(
            nodes := order[
                n_inserted : n_inserted + min(n_inserted // 4 + 8, _SEARCH_BATCH_SIZE)
            ]
        ):
            graph.prune(
                nodes,
                alpha,
                beam_search(points, graph.edges, entries, points[nodes], config.beam)[
                    1
                ],
            )
            graph.link_back(nodes, alpha)
            n_inserted += len(nodes)
    graph.prune(
        np.flatnonzero(graph.edges[:, config.degree] != graph.blank), config.alpha
    )
    edges = graph.edges[:, : config.degree]
    return edges, _ensure_reachability(edges, entries)


def index_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build a single index row from a shard's (`id`, `vector`) rows.

    Duplicate vectors share a node, which lists their ids in ascending order.
    """
    vectors, row_to_node = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    node_idx, ids = np.unique(np.stack([row_to_node, rows["id"].to_numpy()]), axis=1)
    edges, entries = build_graph(_normalise_and_pad(vectors).astype(np.float32), config)
    id_lists = pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(node_idx)), ids)
    return pa.table(
        {
            "dims": rows["dims"][:1],
            "shard": rows["shard"][:1],
            "ids": pa.ListArray.from_arrays([0, len(id_lists)], id_lists),
            "vectors": [vectors.astype("<f8").tobytes()],
            "edges": [edges.astype("<i4").tobytes()],
            "entries": [entries],
        }
    )


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=-1) / (
        np.sqrt((left**2).sum(axis=-1)) * np.sqrt((right**2).sum(axis=-1))
    )


def _top_k_matches(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top k matches per query, excluding self-matches.

    Matches are deduplicated by query and vector id, keeping the highest score. Ties go to the smaller vector id.
    """
    matches = matches[
        np.lexsort((-matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    keep_mask = matches["query_id"] != matches["vec_id"]
    keep_mask[1:] &= (
        matches[["query_id", "vec_id"]][1:] != matches[["query_id", "vec_id"]][:-1]
    )
    matches = matches[keep_mask]
    matches = matches[np.lexsort((-matches["score"], matches["query_id"]))]
    ranks = np.arange(len(matches)) - np.searchsorted(
        matches["query_id"], matches["query_id"]
    )
    return matches[ranks < k]


def _search_shard(
    shard: pa.StructScalar, queries: pa.Table, k: int, beam: int, exhaustive: bool
) -> Iterator[np.ndarray]:
    """Find each query's k nearest neighbours in one shard by beam search, reranked by exact cosine similarity."""
    dims = shard["dims"].as_py()
    id_lists = shard["ids"].values
    beam_width = max(beam, k + 1)
    queries = queries.filter(pc.equal(pc.list_value_length(queries["vector"]), dims))
    if not queries.num_rows:
        return
    vectors = _rescale_vectors(
        np.frombuffer(shard["vectors"].as_buffer(), "<f8").reshape(-1, dims)
    )
    edges = np.frombuffer(shard["edges"].as_buffer(), "<i4").reshape(
        len(vectors) + 1, -1
    )
    ids = id_lists.flatten().to_numpy()
    n_ids = id_lists.value_lengths().to_numpy()
    points = _normalise_and_pad(vectors)
    entries = shard["entries"].values.to_numpy()
    id_offsets = sizes_to_offsets(n_ids)
    for start in range(0, queries.num_rows, _SEARCH_BATCH_SIZE):
        query_batch = queries.slice(start, _SEARCH_BATCH_SIZE)
        query_vectors = _rescale_vectors(_to_matrix(query_batch["vector"]))
        targets = _normalise_and_pad(query_vectors)[:-1]
        if exhaustive:
            beams = _top_k_indices(targets @ points[:-1].T, beam_width)
        else:
            beams, _ = beam_search(points, edges, entries, targets, beam_width)
        query_idx, beam_idx = np.nonzero(beams < len(vectors))
        nodes = beams[query_idx, beam_idx]
        # A node's ids share one score, so only its first k can make the top k. Take one extra in case of a self-match.
        n_matches = np.minimum(n_ids[nodes], k + 1)
        matches = np.empty(n_matches.sum(), _MATCH_DTYPE)
        matches["query_id"] = np.repeat(
            query_batch["id"].to_numpy()[query_idx], n_matches
        )
        matches["vec_id"] = ids[
            np.repeat(id_offsets[nodes], n_matches) + indices_within_groups(n_matches)
        ]
        matches["score"] = np.repeat(
            _cosine_similarity(vectors[nodes], query_vectors[query_idx]), n_matches
        )
        yield _top_k_matches(matches, k)


def search_shards(
    batches: Iterable[pa.RecordBatch],
    queries: pa.Table,
    k: int,
    beam: int,
    exhaustive: bool,
) -> Iterator[pa.RecordBatch]:
    """Find each query's k nearest neighbours across a partition's shards, loading one shard at a time.

    An `exhaustive` search ignores the edges and fills the beam by brute force over all nodes.
    """
    top_k = np.empty(0, _MATCH_DTYPE)
    for batch in batches:
        for shard in batch.to_struct_array():
            top_k = _top_k_matches(
                np.concatenate(
                    [top_k, *_search_shard(shard, queries, k, beam, exhaustive)]
                ),
                k,
            )
    yield pa.record_batch(
        {name: np.ascontiguousarray(top_k[name]) for name in _MATCH_DTYPE.names}
    )
