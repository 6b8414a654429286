import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from galecast.llm.kernels.tokens import (
    _HuggingFaceTokenizer,
    encode_with_word_cache,
    encode_documents,
    pack_id_lists,
)
from galecast.llm.tokenizing import get_vocabulary_path
from tests.llm.texts import reference_token_ids

_FRAGMENTS = [
    *"   \n\n\t\r\v\f\x1c\x85\xa0   \u3000..,,'!-1",
    *"aestZéΣİ\u0301日😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random texts from fragments that could break word splitting."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
    ]


def encode_to_ids(texts: list[str], definition: str) -> list[list[int]]:
    packed = pa.concat_arrays(
        list(
            encode_documents([pa.array(texts)[:7], pa.array(texts)[7:]], definition, 2)
        )
    )
    return [
        np.frombuffer(ids, "<u4").tolist() for ids in packed.field("ids").to_pylist()
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    texts = generate_edge_case_texts(20_000) + [
        f"{c} {c}{c} x{c} {c}y\n{c}É" for c in map(chr, range(0x3100))
    ]
    assert encode_to_ids(
        texts, get_vocabulary_path(name).read_text()
    ) == reference_token_ids(name, texts, 2)


def generate_unspaced_text(length: int) -> str:
    """Generate random text from letters, digits and punctuation of scripts written without spaces."""
    fragments = [
        *"aZ9/:;=?'|<กะ\u0e31ぁゖ\u3099ァヺ一龥文字가힣\u11a8、。「」《》！（），：；？\u0338",
        "'s",
        "<|endoftext|>",
    ]
    return "".join(random.Random(0).choices(fragments, k=length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_unspaced_text_splits_into_short_words_without_changing_ids(name):
    text = generate_unspaced_text(100_000)
    lengths = []
    assert encode_to_ids(
        [text], get_vocabulary_path(name).read_text()
    ) == reference_token_ids(name, [text], 2)
    assert _HuggingFaceTokenizer(
        get_vocabulary_path(name).read_text()
    ).works_word_by_word()

    def record_word_lengths(words):
        lengths.extend(map(len, words))
        return pack_id_lists([[]] * len(words))

    list(encode_with_word_cache([pa.array([text])], record_word_lengths))
    assert max(lengths) < 200


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    texts = generate_edge_case_texts(300)
    tokenizer.pre_tokenizer, tokenizer.encode_special_tokens = (
        pre_tokenizers.ByteLevel(add_prefix_space=True),
        True,
    )
    assert encode_to_ids(texts, tokenizer.to_str()) == [
        [*tokenizer.encode(text).ids, 2] for text in texts
    ]


def test_full_cache_reencodes_uncached_words_without_changing_results():
    encoded_words = []

    def encode_as_lengths(words):
        encoded_words.extend(words)
        return pack_id_lists([[len(word)] for word in words])

    results = list(
        encode_with_word_cache(
            [pa.array(["a bb ccc bb"])] * 2, encode_as_lengths, cached_bytes=5
        )
    )
    assert results == [pack_id_lists([[1, 3, 4, 3]])] * 2
    assert encoded_words == ["a", " bb", " ccc", " ccc"]
