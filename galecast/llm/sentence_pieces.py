"""Encoding and decoding for SentencePiece BPE models, using backtracking instead of the sentencepiece library.

The model file is read on the driver, and its vocabulary is serialized with the tasks. See `kernels.backtracking` for
the algorithm.
"""

import struct
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import count

from galecast.llm.codec import TokenCodec
from galecast.llm.kernels.backtracking import (
    SPACE_MARK,
    Decoder,
    Vocabulary,
    encode_texts,
)

# Field numbers, enum values and defaults from the SentencePiece model format.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
_DEFAULT_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} ".encode()

# Protobuf wire types: varint and the two fixed-width types. The remaining type is length-delimited.
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        size_or_value = _FIXED_BYTES.get(wire_type) or _read_varint(stream)
        yield field_number, (
            size_or_value if wire_type == _VARINT else stream.read(size_or_value)
        )


def read_vocabulary(model: bytes) -> Vocabulary:
    """Parse a serialized model. Raise ValueError if it requires anything beyond BPE merges on unnormalized text."""
    fields = list(_iter_protobuf_fields(model))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    features = {
        "a model type other than BPE": trainer.get(_MODEL_TYPE) != _BPE,
        "user-defined or unused pieces": not {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }.issuperset(kinds),
        "normalisation rules": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removal of extra spaces": normalizer.get(_REMOVE_EXTRA_SPACES, True),
        "unescaped or trailing spaces": not normalizer.get(_ESCAPE_SPACES, True)
        or trainer.get(_SPACE_AS_SUFFIX),
    }
    if unsupported := [name for name, is_used in features.items() if is_used]:
        raise ValueError(f"The model has {' and '.join(unsupported)}")

    scores = {}
    ids = {}
    surfaces = [b""] * len(pieces)
    byte_to_id = {}
    for token_id, (piece, kind) in enumerate(zip(pieces, kinds)):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        if kind == _NORMAL:
            (scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            ids[text], surfaces[token_id] = token_id, text.encode()
        elif kind == _BYTE:
            byte = int(text.strip("<>"), 16)
            byte_to_id[byte], surfaces[token_id] = token_id, bytes([byte])
        elif kind == _UNKNOWN:
            surfaces[token_id] = trainer.get(_UNKNOWN_SURFACE, _DEFAULT_UNKNOWN_SURFACE)
    byte_fallback_ids = [byte_to_id[byte] for byte in sorted(byte_to_id)]
    add_dummy_prefix = bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
    return Vocabulary(
        scores,
        ids,
        surfaces,
        byte_fallback_ids,
        kinds.index(_UNKNOWN),
        add_dummy_prefix,
    )


class SentencePieceBpeTokenizer(TokenCodec):
    """A tokenizer that matches the sentencepiece library's output for a given model, without BOS or EOS ids.

    Ties between merges go to the leftmost, and control token strings are treated as ordinary text. Decoding returns a
    string, replacing space markers with spaces and invalid UTF-8 bytes with U+FFFD.
    """

    def __init__(self, model: bytes):
        self.vocabulary = read_vocabulary(model)
        super().__init__(
            partial(encode_texts, vocabulary=self.vocabulary),
            Decoder(self.vocabulary),
            "string",
        )
