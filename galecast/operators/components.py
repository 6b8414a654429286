"""Distributed connected components for graphs of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galecast.functions.columns import aliased_columns
from galecast.kernels.labels import label_links
from galecast.sources.scratch import materialize, materialize_counted

MAX_EDGES_PER_TASK = 1_000_000


def _fits_in_tasks(
    edges: DataFrame, n_edges: int, keys: Sequence[str], max_edges_per_task: int
) -> bool:
    return n_edges <= max_edges_per_task or (
        bool(keys)
        and edges.groupBy(*keys)
        .count()
        .filter(f"count > {max_edges_per_task}")
        .isEmpty()
    )


def _select_leaders(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    min_hash_endpoint = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    return (
        edges.selectExpr(
            *keys, f"{min_hash_endpoint} AS leader", "explode(array(a, b)) AS node"
        )
        .groupBy(*keys, "node")
        .agg(*aliased_columns(leader=f"min_by(leader, xxhash64(leader, {seed}))"))
    )


def connected_components(
    edges: DataFrame,
    keys: Sequence[str] = (),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by one of that component's nodes.

    Each key defines a separate graph. A graph is processed in a single task only once it has at most
    `max_edges_per_task` edges. Until then, randomised contraction merges nodes into a neighbour, which shrinks even a
    long chain by a constant factor per iteration (Boegeholz, Brand and Todor 2020, "In-database connected component
    analysis").
    """
    keys, contractions = list(keys), []
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            *keys, "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, n_edges = materialize_counted(canonical_edges.distinct())
        if _fits_in_tasks(edges, n_edges, keys, max_edges_per_task):
            break
        contractions.append(
            materialize(_select_leaders(edges, keys, seed=len(contractions)))
        )
        for endpoint in "ab":
            leaders = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(leaders, [*keys, endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    schema = edges.withColumnsRenamed({"a": "node", "b": "component"}).schema
    labels = edges.groupBy(*keys).applyInArrow(label_links, schema)
    for contraction in reversed(contractions):
        joined = contraction.join(
            labels.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
        )
        labels = materialize(
            joined.selectExpr(*keys, "node", "coalesce(component, leader) AS component")
        )
    return labels


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the `component` of each row's node. An isolated node forms its own component."""
    labels = connected_components(edges, keys).withColumnRenamed("node", node_col)
    joined = df.join(labels, [*keys, node_col], "left")
    return joined.selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS component"
    )
