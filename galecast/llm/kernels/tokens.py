"""Tokenise text columns, deduplicating words so that each is passed to the tokenizer only once.

Token ids use a packed format: one binary value of little-endian unsigned 32-bit integers per text.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, compress, repeat
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from galecast.llm.kernels.text import (
    sizes_to_offsets,
    from_byte_buffer,
    dictionary_encode,
    to_byte_buffer,
    make_struct_array,
    chunk_by_size,
    iter_text_slices,
)

EncodeFn = Callable[[list[str]], pa.BinaryArray]
SplitFn = Callable[[pa.Array], tuple[pa.StringArray, np.ndarray]]
DocumentEncoder = Callable[[Iterable[pa.Array]], Iterator[pa.StructArray]]

_SLICE_BYTES = 5 << 20
_ENCODE_CALL_BYTES = 1 << 13
_MAX_CACHE_BYTES = 12 << 20
_DECODE_BATCH_IDS = 1 << 19

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(b'!"#$%&()*+,-.'))
# All possible lead bytes of a UTF-8 whitespace character.
_IS_SPACE_LEAD_BYTE = _IS_ASCII_SPACE | np.isin(
    np.arange(256), list(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
)
# The Latin, Greek and Cyrillic letters, none of which combines with adjacent characters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# Word boundary in text without spaces: a digit or punctuation after a Latin, Thai or East Asian letter.
_UNSPACED_WORD_BOUNDARY = re.compile(
    "(?<=[A-Za-zก-ะぁ-ゖァ-ヺ一-龥가-힣])(?=[0-9/:;=?、。「」《》！（），：；？])"
)
_LONG_WORD_BYTES = 256
_PROBE_TEXT = (
    "a! b\" c# d$ e% f& g( h) i* j+ k-l\n's One  two's,\nthree.\n\n  4 56\tΣΑΣ é \N{COMBINING ACUTE ACCENT}x"
    "\N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}y of the New York (e.g., etc.) \r\nz "
) + "ab12c/d:e;f=g?文字、かな。カナ「한글」ไทย《a》b！c（d）e，f：g；h？" * 4


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack a flat array of token ids into one binary value per sequence, given the sequence lengths."""
    return from_byte_buffer(
        np.ascontiguousarray(ids, "<u4"), 4 * sizes_to_offsets(lengths)
    )


def unpacked_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and the length of each sequence."""
    data, offsets = to_byte_buffer(packed.cast(pa.binary()))
    return data.view("<u4"), np.diff(offsets).astype(np.int64) // 4


def pack_id_lists(id_lists: list[list[int]]) -> pa.BinaryArray:
    ids = pa.array(id_lists, pa.list_(pa.uint32()))
    return pack_ids(ids.values.to_numpy(), ids.value_lengths().to_numpy())


def iter_id_chunks(id_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened uint32 ids and list offsets for each chunk of lists. Null ids become the maximum uint32."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    for chunk in chunk_by_size(lengths, _DECODE_BATCH_IDS):
        yield id_lists[chunk].flatten().fill_null(-1).to_numpy().view(
            np.uint32
        ), sizes_to_offsets(lengths[chunk])


def round_trips(
    batches: Iterable[pa.Array],
    encode: Callable[[Iterable[pa.Array]], Iterator[pa.ListArray]],
    decode: Callable[[pa.ListArray], pa.Array],
) -> Iterator[pa.StructArray]:
    """Encode and then decode each text, yielding its `ids` and the `decoded` result."""
    for ids in encode(batches):
        yield make_struct_array(ids=ids, decoded=decode(ids))


def _pretokenise(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before the last whitespace preceding a word, between a letter and punctuation, and at line starts.

    Long segments are split again at `_UNSPACED_WORD_BOUNDARY`. Returns the segments and each text's offsets into them.
    """
    data, offsets = to_byte_buffer(texts)
    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    prev_byte = data[candidates - 1]
    current_byte = data[candidates]
    next_byte = data[candidates + 1]
    begins_word = _IS_ASCII_SPACE[current_byte] & ~_IS_SPACE_LEAD_BYTE[next_byte]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = begins_word | (
        _IS_ASCII_LETTER[prev_byte] & _IS_WORD_TERMINATOR[current_byte]
    )
    is_boundary[candidates[begins_word & (current_byte == ord("\n"))] + 1] = True
    # The lookahead from a text's last byte reads into the next text, so do not split there.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if len(long_segments := np.flatnonzero(np.diff(boundaries) > _LONG_WORD_BYTES)):
        for start, stop in zip(
            boundaries[long_segments], boundaries[long_segments + 1]
        ):
            words = _UNSPACED_WORD_BOUNDARY.split(str(data[start:stop], "utf-8"))
            is_boundary[start + np.cumsum([len(word.encode()) for word in words])] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _encode_in_chunks(texts: pa.Array, encode: EncodeFn) -> list[pa.BinaryArray]:
    return [
        encode(chunk.to_numpy(zero_copy_only=False).tolist())
        for chunk in iter_text_slices([texts], _ENCODE_CALL_BYTES)
    ]


def encode_with_word_cache(
    batches: Iterable[pa.Array],
    encode: EncodeFn,
    cached_bytes: int = _MAX_CACHE_BYTES,
    cut: SplitFn = _pretokenise,
) -> Iterator[pa.BinaryArray]:
    """Encode each text as packed ids. Tokens must never span the word boundaries produced by `cut`.

    Caches the ids of the first distinct words seen, which tend to be the frequent ones, up to `cached_bytes` of text.
    """
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.binary())
    for texts in iter_text_slices(batches, _SLICE_BYTES):
        words, text_offsets = cut(texts)
        vocabulary, codes = dictionary_encode(words)
        cache_indices = np.full(len(vocabulary), -1)
        vocab_indices = pc.index_in(cached_words, vocabulary)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        ids = pa.concat_arrays([cached_ids, *_encode_in_chunks(new_words, encode)])
        data, word_offsets = to_byte_buffer(ids.take(cache_indices).take(codes))
        yield from_byte_buffer(data, word_offsets[text_offsets])
        seen_words = pa.concat_arrays([cached_words, new_words])
        n_cached = (
            np.searchsorted(to_byte_buffer(seen_words)[1], cached_bytes, "right") - 1
        )
        cached_words = seen_words[:n_cached]
        cached_ids = ids[:n_cached]


class _HuggingFaceTokenizer:
    """A `tokenizers` wrapper with padding, truncation and special token handling disabled."""

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        return pack_id_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalised)]
            if pre_tokenizer
            else [normalised]
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its pre-tokenised form."""
        pre_tokens = {
            ord(letter): self._pre_tokens(f"a{letter}a") for letter in _LETTERS
        }
        char_map = {
            code_point: pieces[0][1:-1]
            for code_point, pieces in pre_tokens.items()
            if len(pieces) == 1
        }
        return char_map | {ord(" "): self._pre_tokens(" a")[-1][:-1]}

    @cached_property
    def _is_plain(self) -> Callable[[str], object]:
        return re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        ).fullmatch

    def encode_words(self, words: list[str]) -> pa.BinaryArray:
        """Encode words with a fast path: a word of plain letters is one pre-token, so it goes directly to the model."""
        is_plain = np.array(list(map(self._is_plain, words)), bool)
        pre_tokens = map(
            str.translate, compress(words, is_plain), repeat(self._spellings)
        )
        token_lists = list(map(self._tokenizer.model.tokenize, pre_tokens))
        ids = np.fromiter(
            [token.id for token in chain.from_iterable(token_lists)], np.uint32
        )
        fast_path_ids = pack_ids(ids, np.fromiter(map(len, token_lists), np.int64))
        encoded = pa.concat_arrays(
            [fast_path_ids, self.encode(list(compress(words, ~is_plain)))]
        )
        return encoded.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def works_word_by_word(self) -> bool:
        """Check that no added token can match ordinary text, and per-word and whole-text encodings of a probe agree."""
        if not all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        return next(
            encode_with_word_cache([pa.array([_PROBE_TEXT])], self.encode_words)
        ).equals(self.encode([_PROBE_TEXT]))


def encode_documents(
    batches: Iterable[pa.Array], definition: str, end_id: int
) -> Iterator[pa.StructArray]:
    """Yield the `n_tokens` and packed `ids` of each text, with `end_id` appended.

    `definition` is the JSON of a `tokenizers` tokenizer. Falls back to whole-text encoding if it uses cross-word context.
    """
    tokenizer = _HuggingFaceTokenizer(definition)
    if tokenizer.works_word_by_word():
        encoded = encode_with_word_cache(batches, tokenizer.encode_words)
    else:
        encoded = (
            pa.concat_arrays(_encode_in_chunks(texts, tokenizer.encode))
            for texts in iter_text_slices(batches)
        )
    for ids, lengths in map(unpacked_ids, encoded):
        yield make_struct_array(
            n_tokens=lengths + 1,
            ids=pack_ids(np.insert(ids, np.cumsum(lengths), end_id), lengths + 1),
        )
