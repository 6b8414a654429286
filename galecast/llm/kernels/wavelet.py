"""Wavelet matrix (Claude, Navarro and Ordonez 2015): a sequence stored as bit planes for access, rank and select.

Each plane holds one bit of every symbol, most significant first. Between planes the symbols are stably partitioned,
zeros before ones, so a rank query maps a position to the next plane and a select query maps it to the previous one.
"""

from collections.abc import Iterator

import numpy as np

_BLOCK_BITS = 512
_STRIDE = 1 << 16
# Row i has the lowest i bits of a block set.
_LOW_BIT_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")


def plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks so that a rank query at `length` stays in bounds."""
    return (length // _BLOCK_BITS + 1) * (_BLOCK_BITS // 8)


class BitPlane:
    """A packed bit vector with a cumulative popcount per block. Queries are vectorized over arrays of positions."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_BITS // 64)
        ones_per_block = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(ones_per_block) - ones_per_block
        self.zeros = length - int(ones_per_block.sum())

    def bit(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self._blocks[block] & _LOW_BIT_MASKS[offset]
        ).sum(axis=-1, dtype=np.int64)
        ones = self._ones_before[block] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` at each zero-based rank."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of symbols with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def moves(self) -> Iterator[tuple[int, slice, np.ndarray, slice]]:
        """Yield the stable partition in cache-sized chunks of (bit, source slice, indices within it, target slice)."""
        offsets = [0, self.zeros]
        for start in range(0, self.length, _STRIDE):
            size = min(_STRIDE, self.length - start)
            bits = np.unpackbits(
                self.packed[start // 8 :], count=size, bitorder="little"
            ).view(bool)
            for bit, indices in enumerate(
                (np.flatnonzero(~bits), np.flatnonzero(bits))
            ):
                yield bit, slice(start, start + size), indices, slice(
                    offsets[bit], offsets[bit] + len(indices)
                )
                offsets[bit] += len(indices)


class WaveletMatrix:
    """A non-empty sequence of ids. Symbols are indices into the sorted `alphabet`, so unused ids cost no bits."""

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet = alphabet
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        is_used = np.zeros(int(ids.max()) + 1, bool)
        is_used[ids] = True
        alphabet = np.flatnonzero(is_used).astype("<u4")
        symbols = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(len(alphabet)))[
            ids
        ]
        reordered, planes = np.empty_like(symbols), []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            packed = np.packbits(
                np.bitwise_and(symbols, 1 << shift, out=reordered) != 0,
                bitorder="little",
            )
            planes.append(
                BitPlane(
                    np.pad(packed, (0, plane_bytes(len(ids)) - len(packed))), len(ids)
                )
            )
            for _, chunk, indices, target in planes[-1].moves():
                reordered[target] = symbols[chunk].take(indices)
            symbols, reordered = reordered, symbols
        return cls(alphabet, planes)

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        symbols, restored = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(reversed(self.planes)):
            for bit, chunk, indices, source in plane.moves():
                restored[chunk][indices] = symbols[source] | bit << shift
            symbols, restored = restored, symbols
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bit(positions)
            symbols = 2 * symbols + bits
            positions = plane.below(bits, positions)
        return self.alphabet[symbols]

    def _descend(self, token: int) -> tuple[list[tuple[BitPlane, int]], range]:
        """Return the token's (plane, bit) path and the range its occurrences occupy after the last plane."""
        if token not in self.alphabet:
            return [], range(0)
        symbol = int(np.searchsorted(self.alphabet, token))
        bounds = np.array([0, self.length])
        path = [
            (plane, int(digit))
            for plane, digit in zip(self.planes, f"{symbol:0{len(self.planes)}b}")
        ]
        for plane, bit in path:
            bounds = plane.below(bit, bounds)
        return path, range(*bounds)

    def count(self, token: int) -> int:
        return len(self._descend(token)[1])

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of the token in ascending order, in batches of at most `_STRIDE`."""
        path, leaf_range = self._descend(token)
        for start in leaf_range[::_STRIDE]:
            positions = np.arange(start, min(start + _STRIDE, leaf_range.stop))
            for plane, bit in reversed(path):
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions
