"""A wavelet matrix: integers stored as bit planes, supporting access, rank and select queries without decoding.

Plane 0 holds the most significant bit of every value. Before each subsequent plane, the values are stably
partitioned by the previous plane's bit, zeros first. Operations are vectorized over arrays of positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from shelfcast.llm.words import prefix_sums

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Reorder values in chunks so that their indices, at 8 bytes each, stay in the CPU cache.
_CHUNK_SIZE = 2**16


class BitPlane:
    """A bit vector packed in 512-bit blocks, with a rank index counting the set bits before each block."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack `bits`, padding so that the one-past-the-end position also falls within a block."""
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return prefix_sums(np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64))

    @property
    def n_zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_ids, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_bits = self._blocks[block_ids] << (64 - prefix_lengths)
        return self._ones_before[block_ids] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_ids = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_ids] if bit else ~self._blocks[block_ids]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block_ids]
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        remaining -= (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), is_skipped.sum(axis=1)]
        positions = block_ids * _BLOCK_BITS + 64 * is_skipped.sum(axis=1)
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word << (64 - width))
            in_upper_half = lower_popcount <= remaining
            remaining -= lower_popcount * in_upper_half
            positions += width * in_upper_half
            word = np.where(in_upper_half, word >> width, word)
        return positions

    def follow(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map `positions` with the given `bits` to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield (chunk, indices within it, destination in the next plane) for each chunk's zeros, then its ones."""
        bits = self.unpacked()
        write_offsets = [0, self.n_zeros]
        for start in range(0, self.length, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            for bit, mask in enumerate((~bits[chunk], bits[chunk])):
                (indices,) = mask.nonzero()
                yield chunk, indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(indices)
                )
                write_offsets[bit] += len(indices)


class WaveletMatrix:
    """A sequence of non-negative integers, stored with one plane per bit of the maximum value."""

    def __init__(self, planes: Iterable[BitPlane]):
        self.planes = list(planes)
        self.length = self.planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from `values`."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        for shift in range(max_value.bit_length() - 1, 0, -1):
            planes.append(
                BitPlane.of(np.bitwise_and(values, 1 << shift, out=buffer) != 0)
            )
            for chunk, indices, dest in planes[-1].moves():
                # Indices are always in bounds; "wrap" avoids the default mode's extra copy of the output.
                values[chunk].take(indices, out=buffer[dest], mode="wrap")
            values, buffer = buffer, values
        return cls([*planes, BitPlane.of(np.bitwise_and(values, 1, out=buffer) != 0)])

    def decoded(self) -> np.ndarray:
        """Decode all values by inverting the permutations from the last plane to the first."""
        values = (
            self.planes[-1]
            .unpacked()
            .astype(np.min_scalar_type(2 ** len(self.planes) - 1))
        )
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            values[plane.n_zeros :] |= 1 << shift
            for chunk, indices, source in plane.moves():
                buffer[chunk][indices] = values[source]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.follow(positions, bits)
        return values

    def rank(self, value: int, stop: int) -> int:
        """Count the occurrences of `value` before position `stop`."""
        return len(self._final_range(value, stop))

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `value` for each zero-based k in `ranks`."""
        positions = self._final_range(value, self.length).start + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(value >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _final_range(self, value: int, stop: int) -> range:
        """Return the range that occurrences of `value` before `stop` occupy after the final permutation."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, stop])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.follow(bounds, bool(value >> (len(self.planes) - level) & 1))
        return range(*bounds)
