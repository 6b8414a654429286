import numpy as np
import pyarrow as pa
import pytest

from galecast.llm.kernels.graph import (
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
    search_shards,
)
from galecast.llm.neighbours import GraphIndex, build_index
from tests.llm.texts import add_conflicting_columns


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def recall(results, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate each cosine similarity score and return recall@k. IDs are row indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
        for row in results
    )
    rankings = {
        query_id: np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        for query_id in query_ids
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, ranking in rankings.items()
        for vec_id in ranking[ranking != query_id][:k].tolist()
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def make_circle_vectors(*degrees: float) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]),
            [0, 0],
        ]
    )


def test_pruning_keeps_one_edge_per_direction_and_long_edges_when_relaxed():
    points = make_circle_vectors(0, 2, 3, -5, 80)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, 5]])
    assert robust_prune(points, node, candidates, 1.0, 4).tolist() == [[1, 3, 5, 5]]
    assert robust_prune(points, node, candidates, 1.2, 4).tolist() == [[1, 3, 4, 5]]


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = make_circle_vectors(
        *np.random.default_rng(0).choice([0, 120, 240], 300) + np.linspace(0, 1, 300)
    )
    edges, entry_points = build_graph(points, GraphConfig(degree=2, beam=4, entries=1))
    assert edges.shape[1] == 2
    assert set(
        beam_search(points, edges, np.array(entry_points), points[:1], 400)[0].ravel()
    ) >= set(range(300))


def test_recall_across_shards_and_query_blocks_with_near_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 32))
    vectors[::3] = vectors[0]
    vectors[3::6] += np.random.default_rng(2).normal(scale=0.05, size=(1000, 32))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, shard_rows=2000)
    assert index.nodes.selectExpr("explode(ids)").distinct().count() == 6000
    results = index.search(
        embeddings_df.where("vec_id % 50 = 0"), 5, block_queries=50
    ).collect()
    assert (
        len(results) == 600 and recall(results, vectors, range(0, 6000, 50), 5) >= 0.95
    )
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == [
        6,
        12,
        18,
        24,
        30,
    ]


def test_index_recall_matches_brute_force_reference(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 32))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, GraphConfig(degree=4, beam=8), shard_rows=800)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    expected = recall(
        index.search(queries_df, 5, beam=6).collect(), vectors, range(0, 1500, 50), 5
    )
    assert expected < 0.9 and index.recall(queries_df, 5, beam=6) == pytest.approx(
        expected
    )
    assert index.recall(make_embeddings_df(spark, []), 5) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (9, [0, 1e300]),
        (8, [0, -1e-300]),
        (7, [2, 0]),
        (7, [2, 0]),
        (7, [-1, 0]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors, 20),
            *valid_rows,
            (None, [1.0, 0.0]),
            (5, [1.0, 0.0, 0.0]),
        ],
    )
    results_df = build_index(embeddings_df).search(
        embeddings_df.where("vec_id NOT BETWEEN 7 AND 9"), 5
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 8, 0.0),
        (0, 3, 9, 0.0),
    ]
    assert build_index(make_embeddings_df(spark, [])).search(embeddings_df, 5).isEmpty()
    assert build_index(embeddings_df).search(make_embeddings_df(spark, []), 5).isEmpty()


def test_hot_id_does_not_skew_shards(spark):
    vectors = np.random.default_rng(3).normal(size=(1200, 8)).tolist()
    index = build_index(
        make_embeddings_df(
            spark, [(n if n % 3 else 0, v) for n, v in enumerate(vectors)]
        ),
        shard_rows=200,
    )
    shard_sizes = [size for _, size in index.nodes.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 1200 and max(shard_sizes) < 260
    results = sorted(
        index.search(make_embeddings_df(spark, [(5000, vectors[3])]), 5).collect()
    )
    assert results[0].vec_id == 0 and len({row.vec_id for row in results}) == 5


def test_reloaded_index_returns_same_neighbours_with_bounded_broadcast_size(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(5).normal(size=(600, 8))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries_df = make_embeddings_df(
        spark, [(n % 7, vector) for n, vector in enumerate(vectors[:40].tolist())]
    )
    index = build_index(embeddings_df, shard_bytes=12_000)
    expected = sorted(index.search(queries_df, 5).collect())
    assert index.shards.count() == 4 and len(expected) == 35

    broadcast_blocks = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda block: broadcast_blocks.append(block) or original_broadcast(block),
    )
    index.shards.coalesce(1).write.parquet(str(tmp_path / "index"))
    loaded_index = GraphIndex(spark.read.parquet(str(tmp_path / "index")))
    assert (
        sorted(loaded_index.search(queries_df, 5, block_bytes=1600).collect())
        == expected
    )
    assert (
        sum(block.num_rows for block in broadcast_blocks) == 40
        and max(block.nbytes for block in broadcast_blocks) <= 1600
    )


def test_task_emits_only_top_k_across_its_shards(spark):
    vectors = np.random.default_rng(6).normal(size=(400, 8))
    shards = build_index(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), shard_rows=50
    ).shards.toArrow()
    queries = pa.table({"id": range(10), "vector": vectors[:10].tolist()})
    (results,) = search_shards(
        shards.combine_chunks().to_batches(3), queries, k=5, beam=96, exhaustive=False
    )
    assert (
        results.num_rows == 50
        and recall(list(results.to_pandas().itertuples()), vectors, range(10), 5) == 1
    )
