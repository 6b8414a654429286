"""Byte-level BPE encoding and decoding, using a sentencepiece model built directly from a table of merge ranks."""

import base64
import sys
from collections.abc import Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import tiktoken

from galecast.llm.codec import TokenCodec
from galecast.llm.kernels.pieces import (
    decode_ids,
    encode_texts,
    piece_bytes,
    serialise_model,
)

# Splits text into pre-tokens: contractions, letters, digits, symbols and whitespace. Merges never cross pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _character_class_ranges(character_class: str) -> str:
    """Return the code point ranges tiktoken matches for a character class. These depend on its Unicode version."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = str(np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "ignore")
    code_points = np.frombuffer(
        bytes(probe.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def spelled_out_pattern() -> str:
    """Expand the character classes in `SPLIT_PATTERN` to ranges, so splits do not depend on the Unicode version."""
    letter, digit, space = map(_character_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    word_pattern = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    return f"{word_pattern}|[{space}]+(?![^{space}])|[{space}]+"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class ByteBpeTokenizer(TokenCodec):
    """A tokenizer that uses the given ranks as token ids, has no special tokens and decodes to bytes.

    `model` is the serialised sentencepiece model. Ties between equally ranked merges are broken leftmost first.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every byte, but {len(missing)} have no rank"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        if len(by_rank) < len(ranks):
            raise ValueError("Two tokens share a rank")
        self.model = serialise_model(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        )
        encode = partial(encode_texts, model=self.model, pattern=spelled_out_pattern())
        super().__init__(
            encode, partial(decode_ids, table=piece_bytes(self.model)), "binary"
        )
