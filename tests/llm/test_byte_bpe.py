import sys
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from galecast.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    read_ranks,
    spelled_out_pattern,
)
from galecast.llm.kernels.pieces import encode_texts
from galecast.llm.tokenizing import get_vocabulary_path
from tests.llm.test_tokenizing import generate_edge_case_texts, generate_unspaced_text
from tests.llm.texts import EDGE_CASE_ROWS, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(get_vocabulary_path(name))
    tokenizer = ByteBpeTokenizer(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    rows = EDGE_CASE_ROWS + list(enumerate(generate_edge_case_texts(3000)))
    round_trip_df = tokenizer.decode(tokenizer.encode(documents(spark, rows)))
    actual = round_trip_df.select("doc_id", "text", "ids", "decoded").collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, ids, decoded in actual:
        assert ids == reference_encode(text or "")
        assert decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_for_all_code_points():
    ranks = read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    # Whether the apostrophe begins a contraction depends on the class of the character before it.
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in range(start, start + 64))
        for start in range(0, sys.maxunicode, 64)
    ]
    texts = [text for text in texts if not "\ud800" <= text < "\ue000"] + [
        generate_unspaced_text(20_000)
    ]
    actual = encode_texts(
        [pa.array(texts)], ByteBpeTokenizer(ranks).model, spelled_out_pattern()
    )
    assert pa.concat_arrays(list(actual)).equals(
        pa.array(map(make_tiktoken_encoder(ranks), texts), pa.list_(pa.int32()))
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=4), unique=True),
    st.text("ab ", max_size=30),
)
def test_merges_apply_by_rank_then_left_to_right(merges, text):
    ranks = BYTE_RANKS | {
        token.encode(): 300 + rank for rank, token in enumerate(merges)
    }
    (ids,) = encode_texts(
        [pa.array([text])], ByteBpeTokenizer(ranks).model, spelled_out_pattern()
    )
    assert ids.to_pylist() == [make_tiktoken_encoder(ranks)(text)]


def test_decode_skips_unknown_ids(spark):
    tokenizer = ByteBpeTokenizer(BYTE_RANKS | {b"<a": 257})
    ids_df = spark.createDataFrame(
        [([104, None, -1, 256, 258, 10**12, 257],), (None,), ([],)], "ids array<long>"
    )
    assert [row.decoded for row in tokenizer.decode(ids_df).collect()] == [
        b"h<a",
        b"",
        b"",
    ]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).isEmpty()


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpeTokenizer({b"a": 0})
