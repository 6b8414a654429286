"""The binary format of a token shard, and kernels for writing and querying shards.

A shard is one Zstandard frame with a checksum. All numbers in the payload are little-endian:

    header    "GWM1", then plane count (u32), alphabet size, document count and token count (u64 each)
    planes    the wavelet matrix, each plane padded to a multiple of 512 bits
    documents document ids (i64), then token counts (i64)
    alphabet  the distinct token ids, ascending (u32)
    null mask one byte per document, 1 if its id is null
"""

import struct
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from galecast.llm.kernels.text import sizes_to_offsets, chunk_by_size
from galecast.llm.kernels.tokens import DocumentEncoder, pack_ids, unpacked_ids
from galecast.llm.kernels.wavelet import BitPlane, WaveletMatrix, plane_bytes

SHARD_SCHEMA = "range_no long, range_offset long, n_tokens long, shard binary"
_MAGIC = b"GWM1"
_HEADER_FORMAT = "<4sIQQQ"
_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and their tokens."""

    doc_ids: pa.Int64Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        matrix = self.matrix
        sections = [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                len(matrix.planes),
                len(matrix.alphabet),
                len(self.lengths),
                matrix.length,
            ),
            *(plane.packed for plane in matrix.planes),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
            matrix.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, frame: bytes) -> "Shard":
        data = zstandard.decompress(frame)
        magic, n_planes, n_symbols, n_docs, n_tokens = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        sizes = [
            struct.calcsize(_HEADER_FORMAT),
            n_planes * plane_bytes(n_tokens),
            8 * n_docs,
            8 * n_docs,
            4 * n_symbols,
        ]
        _, bits, doc_ids, lengths, alphabet, null_mask = np.split(
            np.frombuffer(data, np.uint8), np.cumsum(sizes)
        )
        matrix = WaveletMatrix(
            alphabet.view("<u4"),
            [BitPlane(row, n_tokens) for row in bits.reshape(n_planes, -1)],
        )
        return cls(
            pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
            lengths.view("<i8"),
            matrix,
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents, replacing the `text` column with `n_tokens` and `ids`."""
    pending_doc_ids = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for encoded in encode(iter_texts()):
        doc_ids = pa.array(
            [pending_doc_ids.popleft() for _ in range(len(encoded))], pa.int64()
        )
        yield pa.RecordBatch.from_struct_array(encoded).append_column("doc_id", doc_ids)


def _build_shard(batches: list[pa.RecordBatch]) -> Shard:
    docs = pa.concat_batches(batches)
    ids, lengths = unpacked_ids(docs["ids"])
    return Shard(docs["doc_id"], lengths, WaveletMatrix.of(ids))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[Shard]:
    """Group whole documents into shards, flushing each once it has at least `shard_tokens` tokens."""
    buffered, remaining_tokens = [], shard_tokens
    for docs in batches:
        while docs.num_rows:
            cumulative_tokens = np.cumsum(docs["n_tokens"].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                docs.num_rows,
            )
            buffered.append(docs[:n_rows])
            docs = docs[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield _build_shard(buffered)
                buffered, remaining_tokens = [], shard_tokens
    if buffered:
        yield _build_shard(buffered)


def write_range(
    batches: Iterator[pa.RecordBatch],
    range_no: int,
    encode: DocumentEncoder,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise a sorted range of `doc_id` and `text` rows, and yield one row per shard."""
    offset = 0
    for shard in _split_into_shards(_encode_batches(batches, encode), shard_tokens):
        row = {
            "range_no": range_no,
            "range_offset": offset,
            "n_tokens": shard.matrix.length,
            "shard": shard.to_bytes(),
        }
        yield pa.RecordBatch.from_pylist([row])
        offset += shard.matrix.length


def load_shards(
    batches: Iterator[pa.RecordBatch], range_starts: dict[int, int]
) -> Iterator[tuple[Shard, int]]:
    """Deserialise each shard and yield it with its global token offset in the index."""
    for batch in batches:
        for range_no, offset, frame in zip(
            batch["range_no"], batch["range_offset"], batch["shard"]
        ):
            yield Shard.from_bytes(frame.as_buffer()), range_starts[
                range_no.as_py()
            ] + offset.as_py()


def read_documents(shard: Shard, start: int) -> Iterator[dict]:
    ids = shard.matrix.ids()
    offsets = sizes_to_offsets(shard.lengths)
    for chunk in chunk_by_size(shard.lengths, _BATCH_TOKENS):
        lengths = shard.lengths[chunk]
        packed = pack_ids(ids[offsets[chunk.start] : offsets[chunk.stop]], lengths)
        yield {
            "doc_id": shard.doc_ids[chunk],
            "start": start + offsets[chunk],
            "n_tokens": lengths,
            "ids": packed,
        }


def count_tokens(shard: Shard, _start: int, tokens: Sequence[int]) -> Iterator[dict]:
    counts = [shard.matrix.count(token) for token in tokens]
    yield {"token": np.array(tokens, np.int64), "count": np.array(counts, np.int64)}


def find_token(shard: Shard, start: int, token: int) -> Iterator[dict]:
    offsets = sizes_to_offsets(shard.lengths)
    for positions in shard.matrix.occurrences(token):
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield {
            "position": start + positions,
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - offsets[doc_indices],
        }


def read_stretch(shard: Shard, start: int, wanted: range) -> Iterator[dict]:
    stop = min(wanted.stop, start + shard.matrix.length)
    for batch_start in range(max(wanted.start, start), stop, _BATCH_TOKENS):
        positions = np.arange(batch_start, min(batch_start + _BATCH_TOKENS, stop))
        yield {
            "position": positions,
            "token": shard.matrix.access(positions - start).astype(np.int64),
        }
