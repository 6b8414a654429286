"""A byte-level BPE vocabulary as a SentencePiece model.

SentencePiece always merges the adjacent pair whose merged piece scores highest, leftmost first. Mapping each byte to
one character and scoring each piece by its negative rank makes this equivalent to byte-level BPE.
"""

import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from galecast.llm.kernels.text import sizes_to_offsets, from_byte_buffer, to_byte_buffer
from galecast.llm.kernels.tokens import (
    encode_with_word_cache,
    iter_id_chunks,
    pack_id_lists,
    unpacked_ids,
)

# One character per byte, from a Unicode range with no whitespace or characters reserved by SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a model from tokens in rank order. Ids equal ranks; the unknown piece is last and never emitted."""
    pieces = [
        _encode_field(
            _PIECE_TEXT, (_bytes_to_chars(token) or f"<unused {rank}>").encode()
        )
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>")
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = b"".join(
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE))
        + _encode_field(
            _MODEL_NORMALIZER,
            _encode_field(_NORMALIZER_NAME, b"identity") + disabled_flags,
        )
    )


def _list_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def encode_texts(
    batches: Iterator[pa.Array], model: bytes, pattern: str
) -> Iterator[pa.ListArray]:
    """Encode texts as token ids, applying BPE to each `pattern` match. Matches in the vocabulary are not split."""
    processor = SentencePieceProcessor(model_proto=model)
    piece_to_ids = {piece: [rank] for rank, piece in enumerate(_list_pieces(processor))}
    split = re.compile(pattern).findall

    def encode(words: list[str]) -> pa.BinaryArray:
        pre_tokens = [split(word) for word in words]
        byte_mapped = [
            _bytes_to_chars(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        ids = map(
            piece_to_ids.get, byte_mapped, processor.encode(byte_mapped, num_threads=1)
        )
        return pack_id_lists(
            [
                list(chain.from_iterable(islice(ids, len(matches))))
                for matches in pre_tokens
            ]
        )

    for ids, lengths in map(unpacked_ids, encode_with_word_cache(batches, encode)):
        yield pa.ListArray.from_arrays(sizes_to_offsets(lengths), ids.view(np.int32))


def piece_bytes(model: bytes) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a final empty entry for out-of-vocabulary ids."""
    pieces = _list_pieces(SentencePieceProcessor(model_proto=model))
    tokens = [
        (
            b""
            if piece.startswith("<")
            else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        )
        for piece in pieces
    ]
    return pa.array([*tokens, b""], pa.binary())


def decode_ids(lists: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of token ids to bytes, using the lookup table from `piece_bytes`."""
    decoded = []
    for ids, offsets in iter_id_chunks(lists):
        data, byte_offsets = to_byte_buffer(table.take(np.minimum(ids, len(table) - 1)))
        decoded.append(from_byte_buffer(data, byte_offsets[offsets]))
    return pa.chunked_array(decoded, pa.binary()).combine_chunks()
