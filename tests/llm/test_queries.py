"""Test every report on the sample tables against a reference implementation."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from galecast.llm import queries
from galecast.llm.byte_bpe import read_ranks
from galecast.llm.tokenizing import get_vocabulary_path
from tests.llm.test_byte_bpe import make_tiktoken_encoder
from tests.llm.test_cleaning import plain_counts
from tests.llm.test_credentials import REFERENCE_RULES, reference_spans
from tests.llm.test_language_model import reference_unigram_scores, tokens_of
from tests.llm.test_neighbours import recall
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_simhash import plain_fingerprint, reference_groups
from tests.llm.test_whitening import reference_whitening
from tests.llm.texts import reference_token_ids


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_nearest_neighbours(spark, sample_dir):
    vectors = np.array(
        list(read_column_by_id(sample_dir, "embeddings", "embedding").values())
    )
    result_df = queries.nearest_neighbours(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result_df.collect(), vectors, range(0, len(vectors), 50), 5) >= 0.98


def test_secret_spans(spark, sample_dir, texts):
    for row, text in zip(
        sorted(queries.secret_spans(spark, sample_dir).collect()),
        texts.values(),
        strict=True,
    ):
        spans = reference_spans(text)
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, *_ in spans)
        assert row[1:5] == (
            *(kind_counts[kind] for kind in REFERENCE_RULES),
            digest(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_url_verdicts(spark, sample_dir):
    urls = read_column_by_id(sample_dir, "pages", "url")
    for row, url in zip(
        sorted(queries.url_verdicts(spark, sample_dir).collect()),
        urls.values(),
        strict=True,
    ):
        assert row.host + row.path == url.split("://")[1].split("?")[0].split("#")[0]
        host_rules = [
            r for r in queries.URL_RULES if f".{row.host}".endswith(f".{r.host}")
        ]
        matching_rules = [r for r in host_rules if row.path.startswith(r.path)]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        fallback = None, "block" if row.purity > 0.8 else "allow"
        assert (row.rule, row.verdict) == (
            (rule.host + rule.path, rule.verdict) if rule else fallback
        )


def test_quality_scores(spark, sample_dir, texts):
    rows = queries.quality_scores(spark, sample_dir).collect()
    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in texts
    ]
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_bpe_round_trip(spark, sample_dir, texts):
    encoded = map(
        make_tiktoken_encoder(read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))),
        texts.values(),
    )
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in zip(texts, encoded)
    ]
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_line_quality(spark, sample_dir, texts):
    rows = queries.line_quality(spark, sample_dir).collect()
    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert sorted(row[:6] for row in rows) == [
        (doc_id, *plain_counts(text)) for doc_id, text in texts.items()
    ]
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_token_shards(spark, sample_dir, texts):
    encoded = reference_token_ids("word_bpe_49k.json", texts.values(), 2)
    starts = np.cumsum([0, *map(len, encoded)])
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for doc_id, start, ids in zip(texts, starts, encoded)
    ]
    assert (
        sorted(map(tuple, queries.token_shards(spark, sample_dir).collect()))
        == expected
    )


def test_packed_sequences(spark, sample_dir, texts):
    encoded = dict(
        zip(texts, reference_token_ids("byte_bpe_50k.json", texts.values(), 2))
    )
    rows = queries.packed_sequences(spark, sample_dir).collect()
    n_tokens = sum(map(len, encoded.values()))
    assert all(
        row.ids_crc32 == checksum(encoded[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == n_tokens
    assert len(validate_and_group_sequences(rows, 1024)) < 1.01 * n_tokens / 1024


def test_language_model_scores(spark, sample_dir, texts):
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    np.testing.assert_allclose(
        actual, reference_unigram_scores(train_texts, list(texts.values())), rtol=1e-10
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = np.array(list(map(plain_fingerprint, texts.values())), np.uint64)
    doc_ids = list(texts)
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root])
        for doc_id, fingerprint, root in zip(
            doc_ids, fingerprints, reference_groups(fingerprints, 3)
        )
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )


def test_sentence_piece_round_trip(spark, sample_dir, texts):
    model = SentencePieceProcessor(
        model_file=str(get_vocabulary_path("piece_bpe_32k.model"))
    )
    encoded = zip(texts, model.encode(list(texts.values())))
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert (
        sorted(
            map(tuple, queries.sentence_piece_round_trip(spark, sample_dir).collect())
        )
        == expected
    )


def test_whitened_embeddings(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    quantized = (
        np.floor(1024 * np.array(list(vectors.values()))).astype(np.int64) + 100_000
    )
    (whitened, explained), deviations = reference_whitening(quantized, 8), np.square(
        len(quantized) * quantized - quantized.sum(axis=0)
    )
    rows = sorted(queries.whitened_embeddings(spark, sample_dir).collect())
    expected = [
        (vec_id, c + 1, len(quantized), total)
        for vec_id, total in zip(vectors, deviations.sum(axis=1))
        for c in range(8)
    ]
    assert [row[:4] for row in rows] == expected
    np.testing.assert_allclose(
        [row.whitened for row in rows], whitened.ravel(), atol=1e-10
    )
    np.testing.assert_allclose(
        [row.explained for row in rows], np.tile(explained, len(quantized)), rtol=1e-12
    )
    assert max(row.identity_error for row in rows) < 1e-12


def test_whitened_embeddings_with_empty_input(spark, sample_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{sample_dir}/embeddings.parquet")[:0],
        tmp_path / "embeddings.parquet",
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_benchmark_matches(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.BENCHMARK_MATCHES_SQL).fetchall()
    assert expected and sorted(
        map(tuple, queries.benchmark_matches(spark, sample_dir).collect())
    ) == sorted(expected)
