"""Near-duplicate detection using SimHash and a self-join over a binary trie of fingerprints.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes exceeds the
threshold. The upper levels are traversed with Spark joins. A pair is processed in a single task as soon as its subtrees
hold few enough fingerprints, so only dense regions are split further.

For any two fingerprints, one 32-bit half contains at most half of the differing bits. The trie is therefore traversed
twice, each time with a different half as the prefix and half the threshold applied to it. This prunes near the root
without missing any edges.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, to_json

from galecast.functions.columns import aliased_columns
from galecast.llm.frames import (
    make_arrow_udf,
    document_key,
    unique_column_name,
    text_or_empty,
    skew_safe_left_join,
)
from galecast.llm.kernels.fingerprints import fingerprint_texts, link_subtrees
from galecast.operators.components import with_component
from galecast.operators.joins import repartition_by_key
from galecast.sources.scratch import materialize, materialize_counted

FINGERPRINTS_PER_TASK = 1 << 18
_STRIDE = 4
_TREE_WALK_COST = 200


def _path_prefix_expr(depth: int) -> str:
    return f"shiftrightunsigned(path, {64 - depth})"


def _expand_node_pairs(
    pairs: DataFrame, paths: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand node pairs to their descendants at `depth`, keeping the pairs within `max_distance`."""
    nodes = paths.groupBy(
        "turn", *aliased_columns(node=_path_prefix_expr(depth))
    ).count()
    for side in "ab":
        children = nodes.selectExpr(
            "turn",
            f"shiftrightunsigned(node, {_STRIDE}) AS {side}",
            f"node AS next_{side}",
            f"count AS size_{side}",
        )
        pairs = pairs.join(children, ["turn", side])
    diff_bits = "(next_a ^ next_b)"
    upper_diff_bits = f"shiftrightunsigned({diff_bits}, {max(depth - 32, 0)})"
    return (
        pairs.filter("a != b OR next_a <= next_b")
        .filter(
            f"bit_count({diff_bits}) <= {max_distance} AND bit_count({upper_diff_bits}) <= {max_distance // 2}"
        )
        .selectExpr(
            "turn",
            "next_a AS a",
            "next_b AS b",
            "size_a + if(next_a = next_b, 0, size_b) AS size",
        )
        .filter("size > 1")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Build edges (`a`, `b`) whose connected components are the near-duplicate clusters of distinct `fingerprint` values.

    Each task processes at most `task_fingerprints` at a time and returns a spanning forest rather than all pairs.
    """
    swapped_halves = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    paths = fingerprints.selectExpr(
        "fingerprint",
        f"posexplode(array(fingerprint, {swapped_halves})) AS (turn, path)",
    )
    pairs = fingerprints.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS turn", "0L AS a", "0L AS b"
    )
    is_oversized = f"size > {max(task_fingerprints, 2)}"
    edge_dfs = []
    for depth in range(_STRIDE, 65, _STRIDE):
        level_pairs, n_oversized = materialize_counted(
            _expand_node_pairs(pairs, paths, depth, max_distance), is_oversized
        )
        ready_pairs = level_pairs.filter(f"NOT {is_oversized}").select(
            "turn", *"ab", *aliased_columns(node="explode(array_distinct(array(a, b)))")
        )
        subtrees = (
            paths.select("*", *aliased_columns(node=_path_prefix_expr(depth)))
            .join(ready_pairs, ["turn", "node"])
            .drop("node")
        )
        groups = repartition_by_key(
            subtrees, "turn", "a", "b", growth=_TREE_WALK_COST
        ).groupBy("turn", "a", "b")
        edge_dfs.append(
            groups.applyInArrow(
                lambda table: link_subtrees(table, max_distance), "a long, b long"
            )
        )
        if not n_oversized:
            break
        pairs = level_pairs.filter(is_oversized)
    return reduce(DataFrame.union, edge_dfs)


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    task_fingerprints: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per document, the component per distinct fingerprint, and the first document per component."""
    fingerprint = make_arrow_udf(
        partial(fingerprint_texts, shingle_words=shingle_words), "long"
    )(text_or_empty(text_col))
    doc_fingerprints = materialize(
        docs.select(
            document_key(id_col, text_col).alias("doc"),
            fingerprint.alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(uses="count(*)", doc="min(doc)")
        )
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints, max_distance, task_fingerprints
    )
    members = materialize(with_component(distinct_fingerprints, "fingerprint", edges))
    representatives = members.groupBy(col("component").alias("key")).agg(
        *aliased_columns(uses="count(*)", first="min(doc)")
    )
    return doc_fingerprints, members, representatives


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the minimum id in its connected component).

    The fingerprint is a bitwise majority vote over the XXH64 hashes of all word shingles in the text, with A-Z
    lowercased; ties give 0. Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    deduplicated before pairing, so any number of exact duplicates costs only one fingerprint.

    Text that is null or has no words gets fingerprint 0 and is matched normally. Duplicate rows are all returned. Null
    ids are ignored for `component_id` unless the group has no other id. Other columns are ignored, and empty input
    gives empty output.
    """
    doc_fingerprints, members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, task_fingerprints, id_col, text_col
    )
    labelled_members = skew_safe_left_join(
        members, col("component"), materialize(representatives), col("fingerprint")
    )
    components = materialize(
        labelled_members.selectExpr(
            "fingerprint AS key", "uses", "first.id AS component_id"
        )
    )
    clustered_docs = skew_safe_left_join(
        doc_fingerprints, col("fingerprint"), components, col("doc")
    )
    return clustered_docs.selectExpr("doc.id AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each group from `near_duplicate_groups`.

    Null ids sort last, and only one row is kept if several share the minimum id. Null and empty texts count as
    duplicates of each other, and long texts are not truncated. All columns are preserved, regardless of name, and
    empty input gives empty output.
    """
    _, _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, task_fingerprints, id_col, text_col
    )
    key_col = unique_column_name(docs, "_doc")
    row_number_col = unique_column_name(docs, "_copy")
    # As a JSON string, the join key has the same type on both sides, so the window and join share one document shuffle.
    return (
        docs.withColumn(key_col, to_json(document_key(id_col, text_col)))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(
            representatives.select(to_json("first").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )
