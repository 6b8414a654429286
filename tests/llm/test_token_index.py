from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from galecast.llm.kernels.shards import Shard
from galecast.llm.kernels.wavelet import WaveletMatrix
from galecast.llm.token_index import TokenIndex, write_token_index
from galecast.llm.tokenizing import get_vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_prose,
)

NAME = "word_bpe_49k.json"
ROWS = [(n * 37 % 200, generate_prose(n)) for n in range(200)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("n_symbols", [1, 2, 3, 256, 257, 100_000])
@pytest.mark.parametrize("length", [1, 511, 512, 513, 200_000])
def test_wavelet_matrix_queries_match_source_array(length, n_symbols):
    ids = 3 * np.random.default_rng(length).integers(
        n_symbols, size=length, dtype=np.uint32
    )
    matrix = Shard.from_bytes(
        Shard(pa.array([7]), np.array([length]), WaveletMatrix.of(ids)).to_bytes()
    ).matrix
    np.testing.assert_array_equal(matrix.ids(), ids)
    np.testing.assert_array_equal(matrix.access(np.arange(length)[::-7]), ids[::-7])
    for token in (int(ids[0]), int(ids.max()), 1, -1):
        positions = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(positions)
        assert [
            position
            for batch in matrix.occurrences(token)
            for position in batch.tolist()
        ] == positions


def test_corrupt_shard_raises():
    ids = np.random.default_rng(0).integers(1000, size=5000)
    frame = bytearray(
        Shard(pa.array([7]), np.array([5000]), WaveletMatrix.of(ids)).to_bytes()
    )
    frame[len(frame) // 3] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(frame))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    index_dir = tmp_path_factory.mktemp("index") / "shards"
    write_token_index(
        documents(spark, ROWS),
        str(index_dir),
        get_vocabulary_path(NAME),
        2,
        shard_tokens=2000,
    )
    return index_dir


@pytest.fixture(scope="module")
def stored(spark, folder):
    rows = TokenIndex(spark, str(folder)).documents().orderBy("start").collect()
    return [
        (
            row.doc_id,
            row.start,
            row.n_tokens,
            tuple(np.frombuffer(row.ids, "<u4").tolist()),
        )
        for row in rows
    ]


def test_round_trip_returns_all_rows_in_doc_id_order(folder, stored):
    doc_ids, starts, lengths, ids = zip(*stored)
    expected = reference_token_ids(NAME, [text for _, text in ROWS], 2)
    assert Counter(zip(doc_ids, ids)) == Counter(
        (row[0], tuple(tokens)) for row, tokens in zip(ROWS, expected)
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(lengths) == list(map(len, ids)) and list(starts) == [
        0,
        *np.cumsum(lengths)[:-1],
    ]
    assert len(list(folder.glob("*.parquet"))) > 20


def test_index_queries_span_shards(spark, folder, stored):
    index = TokenIndex(spark, str(folder))
    sequence = [token for *_, ids in stored for token in ids]
    token = sequence[40]
    assert dict(index.counts([2, token, 99_999]).collect()) == {
        t: sequence.count(t) for t in (2, token, 99_999)
    }
    assert (
        sorted(map(tuple, index.tokens(5000, 20_000).collect()))
        == list(enumerate(sequence))[5000:20_000]
    )
    assert index.tokens(len(sequence) - 1, len(sequence) + 5).collect() == [
        (len(sequence) - 1, 2)
    ]
    expected = [
        (start + n, doc_id, n)
        for doc_id, start, _, ids in stored
        for n in range(len(ids))
        if ids[n] == token
    ]
    assert sorted(map(tuple, index.occurrences(token).collect())) == expected


def test_empty_input_writes_empty_index(spark, tmp_path):
    index = write_token_index(
        documents(spark, []), str(tmp_path / "shards"), get_vocabulary_path(NAME), 2
    )
    assert (
        index.n_tokens == 0
        and index.documents().isEmpty()
        and index.tokens(0, 5).isEmpty()
    )


def test_duplicate_rows_are_balanced_across_tasks_with_contiguous_offsets(
    spark, tmp_path
):
    duplicates_df = spark.range(640, numPartitions=32).selectExpr(
        "id DIV 640 AS doc_id", "'one text' AS text"
    )
    index = write_token_index(
        duplicates_df, str(tmp_path / "shards"), get_vocabulary_path(NAME), 2
    )
    length = len(reference_token_ids(NAME, ["one text"], 2)[0])
    assert sorted(row.start for row in index.documents().collect()) == list(
        range(0, 640 * length, length)
    )
    tokens_per_range = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("range_no")
        .sum("n_tokens")
        .collect()
    )
    assert max(
        n_tokens for _, n_tokens in tokens_per_range
    ) <= 2 * index.n_tokens / min(spark.sparkContext.defaultParallelism, 32)
