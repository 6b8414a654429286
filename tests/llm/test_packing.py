from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from galecast.llm.kernels.bins import best_fit_decreasing
from galecast.llm.packing import (
    MergeTreeConfig,
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from galecast.llm.tokenizing import get_vocabulary_path, with_token_ids
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_prose,
)

NAME = "byte_bpe_50k.json"


def validate_and_group_sequences(rows, capacity: int) -> dict[int, list]:
    """Group rows by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length or 0 for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def reference_bin_fills(sizes: list[int], capacity: int) -> list[int]:
    """Return the sorted bin fill levels from best-fit decreasing packing."""
    fills = []
    for size in sorted(sizes, reverse=True):
        if candidate_fills := [fill for fill in fills if fill + size <= capacity]:
            fills[fills.index(max(candidate_fills))] += size
        else:
            fills.append(size)
    return sorted(fills)


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_reference(sizes):
    assert sorted(
        filter(None, np.bincount(best_fit_decreasing(np.array(sizes), 20)[0], sizes))
    ) == reference_bin_fills(sizes, 20)


def test_sequence_lengths_match_reference_merge_tree(spark):
    pieces_df = spark.range(140, numPartitions=7).selectExpr(
        "id", "1 + pmod(hash(id), 70) AS length"
    )
    nodes, final_fills = [
        [row.length for row in pieces_df.collect()[start : start + 20]]
        for start in range(0, 140, 20)
    ], []
    for _ in range(4):
        fills_by_node = [reference_bin_fills(sizes, 100) for sizes in nodes]
        final_fills += [fill for fills in fills_by_node for fill in fills if fill >= 95]
        nodes = [
            [fill for fills in fills_by_node[n : n + 2] for fill in fills if fill < 95]
            for n in range(0, len(fills_by_node), 2)
        ]
    sequences = validate_and_group_sequences(
        pack_pieces(pieces_df, 100, MergeTreeConfig(0.95, fan_in=2)).collect(), 100
    )
    assert sorted(
        sum(row.length for row in rows) for rows in sequences.values()
    ) == sorted(final_fills + nodes[0])


def test_fullest_of_many_underfull_bins_is_promoted_to_next_level(spark):
    large_pieces_df = spark.range(5001, numPartitions=1).selectExpr(
        "if(id = 0, 70, 60) AS length"
    )
    rows = pack_pieces(
        large_pieces_df.union(spark.range(30, 31, numPartitions=1)), 100
    ).collect()
    assert [row.offset for row in rows if row.length == 30] == [70]


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_splitting_packing_and_assembly_preserve_tokens(spark, in_one_pass):
    rows = (
        EDGE_CASE_ROWS
        + [(n, generate_prose(n, n)) for n in range(80)]
        + [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    )
    if in_one_pass:
        packed_df = pack_documents(
            documents(spark, rows), get_vocabulary_path(NAME), 2, 64
        )
    else:
        tokens_df = with_token_ids(
            documents(spark, rows), get_vocabulary_path(NAME), 2
        ).drop("text")
        packed_df = pack_pieces(split_into_pieces(tokens_df, 64), 64)
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(NAME, [text for _, text in rows], 2)
    ):
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id,
                piece_index,
                start,
                stop - start,
                np.array(ids[start:stop], "<u4").tobytes(),
            ] += 1

    pieces = packed_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids) for row in pieces
        )
        == expected
    )
    assert in_one_pass or {row["bin"] for row in pieces} == {"mine", None}
    sequences = validate_and_group_sequences(pieces, 64)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in sequences.items()
    }


def test_underfull_bins_merge_up_to_tree_root(spark):
    pieces_df = spark.range(16, numPartitions=16).selectExpr("id", "6 AS length")
    packed_df = pack_pieces(pieces_df, 100, MergeTreeConfig(fan_in=2))
    assert [
        len(rows)
        for rows in validate_and_group_sequences(packed_df.collect(), 100).values()
    ] == [16]


@pytest.mark.parametrize("node_items", [1, 4096])
def test_sequence_count_is_near_optimal(spark, node_items):
    pieces_df = spark.range(20_000, numPartitions=9).selectExpr(
        "id", "nullif(pmod(hash(id), 800), 0) AS length"
    )
    rows = pack_pieces(
        pieces_df, 1024, MergeTreeConfig(fan_in=3, node_items=node_items)
    ).collect()
    assert sorted(row.id for row in rows) == list(range(20_000))
    assert (
        len(validate_and_group_sequences(rows, 1024))
        < 1.01 * sum(row.length or 0 for row in rows) / 1024
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(spark.range(0).selectExpr("id AS length"), 8).isEmpty()
    with pytest.raises(Exception, match="capacity of 8"):
        pack_pieces(spark.range(10).selectExpr("id AS length"), 8)
