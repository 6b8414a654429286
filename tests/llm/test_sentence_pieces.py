import random
import struct
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from galecast.llm.kernels.backtracking import BacktrackingEncoder, Decoder, encode_texts
from galecast.llm.sentence_pieces import SentencePieceBpeTokenizer, read_vocabulary
from galecast.llm.tokenizing import get_vocabulary_path
from tests.llm.test_tokenizing import generate_edge_case_texts
from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def model() -> bytes:
    return get_vocabulary_path("piece_bpe_32k.model").read_bytes()


def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_bpe_model(scores: dict[str, float], add_dummy_prefix: bool = True) -> bytes:
    """Serialize a BPE model with an unknown piece, a control piece and the given pieces, without byte fallback."""
    pieces = [
        encode_length_delimited(1, b"<unk>") + b"\x18\x02",
        encode_length_delimited(1, b"<s>") + b"\x18\x03",
    ]
    pieces += [
        encode_length_delimited(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    normalizer = encode_length_delimited(1, b"identity") + bytes(
        [0x18, add_dummy_prefix, 0x20, 0]
    )
    return (
        b"".join(encode_length_delimited(1, piece) for piece in pieces)
        + encode_length_delimited(2, b"\x18\x02")
        + encode_length_delimited(3, normalizer)
    )


def encode_with_model(model: bytes, texts: list[str]) -> list[list[int]]:
    return pa.concat_arrays(
        list(encode_texts([pa.array(texts)], read_vocabulary(model)))
    ).to_pylist()


def test_encode_and_decode_match_sentencepiece(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = SentencePieceBpeTokenizer(model)
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [
                *generate_edge_case_texts(3000),
                "▁",
                "a▁▁b ▁",
                "<s> <unk></s><0x41>",
                "\ufffd \ufeff",
            ]
        )
    )
    docs_df = documents(spark, rows)
    for result_df in (
        tokenizer.round_trip(docs_df),
        tokenizer.decode(tokenizer.encode(docs_df)),
    ):
        actual = result_df.select("doc_id", "text", "ids", "decoded").collect()
        assert (
            Counter(row[:2] for row in actual) == Counter(rows)
            and result_df.columns == docs_df.columns
        )
        for _, text, ids, decoded in actual:
            assert ids == reference.encode(text or "")
            assert decoded == reference.decode(ids)
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_all_characters_pieces_and_long_runs_match_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model)
    rng = random.Random(0)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    pieces = list(read_vocabulary(model).ids)
    texts = [
        "e".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    texts += pieces + [
        "".join(rng.choices(pieces, k=8)).replace(" ", "") for _ in range(5000)
    ]
    texts += [
        f"x{pattern * length}y"
        for pattern in (" ", "-", "=", "*", ".", "a", "ab")
        for length in (*range(70), 20_001)
    ]
    assert encode_with_model(model, texts) == reference.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=5),
        st.integers(-4, 0),
        min_size=1,
        max_size=40,
    ),
    st.lists(st.text("aabb é?", max_size=30), min_size=1, max_size=5),
    st.booleans(),
)
def test_random_vocabulary_with_ties_and_unknown_characters_matches_sentencepiece(
    scores, texts, add_dummy_prefix
):
    model = make_bpe_model(scores, add_dummy_prefix)
    reference = SentencePieceProcessor(model_proto=model)
    encoded = encode_with_model(model, texts)
    assert encoded == reference.encode(texts)
    decoded = Decoder(read_vocabulary(model))(pa.array(encoded, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in encoded]


def test_backtracks_when_longest_match_has_no_valid_continuation():
    scores = {"a": 0, "b": 0, "c": 0, "d": 0, "cd": -1, "ab": -2, "abc": -3}
    assert BacktrackingEncoder(scores).split("abc") == ["abc"]
    assert BacktrackingEncoder(scores).split("abcd") == ["ab", "cd"]


def test_decoding_random_ids_matches_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    byte_ids = [
        reference.piece_to_id(f"<0x{byte:02X}>")
        for byte in b" ?A\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xff"
    ]
    candidate_ids = [
        0,
        1,
        2,
        *byte_ids,
        *map(reference.piece_to_id, ["▁", "▁▁", "▁the", "in", "é"]),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 7)) for _ in range(20_000)]
    decoded = Decoder(read_vocabulary(model))(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    token_id = SentencePieceProcessor(model_proto=model).piece_to_id("▁the")
    df = spark.createDataFrame(
        [([None, token_id, -1, 32_000, 10**12, token_id],), (None,), ([],)],
        "ids array<long>",
    )
    assert [
        row.decoded for row in SentencePieceBpeTokenizer(model).decode(df).collect()
    ] == ["the the", "", ""]


@pytest.mark.parametrize(
    ("addition", "problem"),
    [
        (encode_length_delimited(2, b"\x18\x01"), "other than BPE"),
        (
            encode_length_delimited(3, encode_length_delimited(2, b"rules")),
            "normalisation",
        ),
        (encode_length_delimited(3, b"\x20\x01"), "extra spaces"),
        (
            encode_length_delimited(
                1, encode_length_delimited(1, b"<mask>") + b"\x18\x04"
            ),
            "user-defined",
        ),
    ],
)
def test_rejects_unsupported_model_features(addition, problem):
    with pytest.raises(ValueError, match=problem):
        SentencePieceBpeTokenizer(make_bpe_model({"a": 0}) + addition)
