"""Backtracking byte pair encoding (BPE) tokeniser (van Antwerpen and Neubeck 2024).

A token sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair yields the same pair.
The encoder therefore picks the longest token compatible with the previous one, falls back to shorter tokens, and
backtracks when none fit. Only one valid sequence ends at any position, so failed positions are never retried.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galecast.llm.kernels.text import sizes_to_offsets, from_byte_buffer, to_byte_buffer
from galecast.llm.kernels.tokens import (
    encode_with_word_cache,
    iter_id_chunks,
    pack_id_lists,
    unpacked_ids,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A tokeniser model's vocabulary. Pieces use plain spaces rather than `SPACE_MARK`.

    `scores` and `ids` cover the pieces that BPE merges can produce. `surfaces` maps each token id to its decoded
    bytes. `byte_ids` maps each byte to its fallback id, and is empty if unknown characters map to `unknown_id` instead.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    leading_space: bool


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply naive BPE to a short text: repeatedly merge the highest-scoring adjacent pair, leftmost first on ties."""
    pieces = list(text)
    while len(pieces) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(pieces)
        ]
        if (best_score := max(pair_scores)) == -inf:
            break
        idx = pair_scores.index(best_score)
        pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
    return pieces


def _is_valid_token_pair(scores: dict[str, float], left: str, right: str) -> bool:
    return merge(left + right, scores) == ([left, right] if left else [right])


class BacktrackingEncoder:
    """Linear-time BPE encoder that produces the same pieces as `merge`."""

    def __init__(self, scores: dict[str, float]):
        # Aho-Corasick reports matches by end position, so reverse the pieces and texts to get start positions.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            self._automaton.add_word(piece[::-1], piece)
            if len(piece) > 1:
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self._shorter[piece] = next(
                    filter(scores.__contains__, prefixes), piece[0]
                )
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, scores)
        )

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece starting at each position (or the character if none), plus an empty sentinel."""
        reversed_text = text[::-1]
        longest, last_end = list(reversed_text), -1
        for end, piece in self._automaton.iter(reversed_text):
            if end > last_end:
                longest[end], last_end = piece, end
        return [*reversed(longest), ""]

    def split(self, text: str) -> list[str]:
        longest = self._longest_matches(text)
        get_prefix = self._shorter.get
        is_compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, position, candidate = [""], 0, longest[0]
        while candidate:
            end = position + len(candidate)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], candidate
            ):
                pieces.append(candidate)
                position, candidate = end, longest[end]
                continue
            while not (candidate := get_prefix(candidate)):
                failed_bitset[position >> 3] |= 1 << (position & 7)
                candidate = pieces.pop()
                position -= len(candidate)
        return pieces[1:]


def _build_joinable_byte_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a UTF-8 character or a piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable


def _split_at_piece_boundaries(
    texts: pa.Array, joinable: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at positions that no piece can span. Return the segments and each text's offsets into them."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _normalise_texts(texts: pa.Array, leading_space: bool) -> pa.Array:
    spaced = pc.replace_substring(texts, SPACE_MARK, " ")
    return pc.if_else(
        pc.equal(spaced, ""),
        spaced,
        pc.utf8_replace_slice(spaced, 0, 0, " " if leading_space else ""),
    )


def encode_texts(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Encode each text as token ids.

    Out-of-vocabulary characters use byte fallback if available. Otherwise each run of them becomes one unknown id.
    """
    split = BacktrackingEncoder(vocabulary.scores).split
    piece_ids = {piece: [id_] for piece, id_ in vocabulary.ids.items()}

    def encode_unknown(character: str) -> list[int]:
        byte_ids = vocabulary.byte_ids
        return (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [vocabulary.unknown_id]
        )

    def encode_segment(segment: str) -> list[int]:
        return list(
            chain.from_iterable(
                [
                    piece_ids.get(piece) or encode_unknown(piece)
                    for piece in split(segment)
                ]
            )
        )

    texts = (_normalise_texts(batch, vocabulary.leading_space) for batch in batches)
    pretokenise = partial(
        _split_at_piece_boundaries,
        joinable=_build_joinable_byte_table(vocabulary.scores),
    )
    for packed in encode_with_word_cache(
        texts,
        lambda segments: pack_id_lists(list(map(encode_segment, segments))),
        cut=pretokenise,
    ):
        ids, lengths = unpacked_ids(packed)
        offsets = sizes_to_offsets(lengths)
        unknown_idx = np.flatnonzero(ids == vocabulary.unknown_id)
        repeat_idx = np.setdiff1d(np.intersect1d(unknown_idx, unknown_idx + 1), offsets)
        collapsed_ids = np.delete(ids, repeat_idx).view(np.int32)
        yield pa.ListArray.from_arrays(
            offsets - np.searchsorted(repeat_idx, offsets), collapsed_ids
        )


def _invalid_utf8_mask(high_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not part of a valid UTF-8 sequence within their text.

    `high_bytes` holds the value of each byte token above 127, and zero for all other tokens.
    """
    delimited = np.insert(high_bytes, offsets, 0).tobytes()
    sanitised = np.frombuffer(
        delimited.decode(errors="surrogateescape").encode(errors="replace"), np.uint8
    )
    return np.delete(sanitised, offsets + np.arange(len(offsets))) != high_bytes


class Decoder:
    """Decodes token id lists to text. Null and out-of-range ids are treated as control tokens and produce no text."""

    def __init__(self, vocabulary: Vocabulary):
        self._no_text = len(vocabulary.surfaces)
        self._broken = len(vocabulary.surfaces) + 1
        surfaces = [*vocabulary.surfaces, b"", "\N{REPLACEMENT CHARACTER}".encode()]
        initial_surfaces = list(surfaces)
        for id_ in vocabulary.ids.values() if vocabulary.leading_space else ():
            initial_surfaces[id_] = surfaces[id_].removeprefix(b" ")
        self._table = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array(list(map(bool, surfaces)))
        self._high_byte = np.zeros(len(surfaces), np.uint8)
        self._high_byte[vocabulary.byte_ids[0x80:]] = range(
            0x80, len(vocabulary.byte_ids)
        )

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        ids = np.minimum(ids, self._no_text)
        ids[_invalid_utf8_mask(self._high_byte[ids], offsets)] = self._broken
        visible_idx = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._is_visible)
        data, byte_offsets = to_byte_buffer(self._table.take(ids))
        return from_byte_buffer(data, byte_offsets[offsets], pa.string())

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        return pa.chunked_array(
            [self._decode(*chunk) for chunk in iter_id_chunks(id_lists)], pa.string()
        ).combine_chunks()
