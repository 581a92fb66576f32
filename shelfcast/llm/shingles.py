"""Word shingle sets as sorted arrays of 64-bit hashes, with bitmap signatures that give upper bounds on overlap."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.tasks import binary_array
from shelfcast.llm.words import RollingHashes, Words, ranges, prefix_sums

# Signatures use between this many bits per shingle and twice as many, compared with 64 in the hash array.
_SIGNATURE_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles for a batch of texts. The sorted hashes of text i are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts. A text with too few words becomes a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, shingle_words)
        counts = words.counts - lengths + (lengths > 0)
        starts = ranges(words.bounds[:-1], counts)
        bounds = prefix_sums(counts)
        hashes = (
            RollingHashes(words.hashes())
            .at(starts, np.repeat(lengths, counts))
            .view(np.int64)
        )
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_new = np.diff(hashes, prepend=0) != 0
        is_new[bounds[:-1][counts > 0]] = True
        return cls(hashes[is_new], prefix_sums(is_new)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def packed(self) -> list[bytes]:
        """Serialize each text's hash array to bytes."""
        return [
            self.hashes[start:stop].tobytes()
            for start, stop in pairwise(self.bounds.tolist())
        ]

    def signatures(self) -> pa.Array:
        """Build a bitmap signature for each text. Its width is a power of two, and each shingle sets one bit."""
        widths = 1 << np.ceil(
            np.log2(np.maximum(_SIGNATURE_BITS_PER_SHINGLE * self.sizes, 64))
        ).astype(np.int64)
        starts, rows = prefix_sums(widths), self.rows
        bits = np.zeros(starts[-1], bool)
        bits[starts[rows] + (self.hashes >> 16 & widths[rows] - 1)] = True
        return binary_array(np.packbits(bits), starts // 8)


def _is_similar(
    overlap: np.ndarray, size: int, sizes: np.ndarray, min_pct: int
) -> np.ndarray:
    return 100 * overlap >= min_pct * (size + sizes - overlap)


class Signatures:
    """Bitmap signatures for sets of the given `sizes`, OR-folded to the width of the narrowest bitmap."""

    def __init__(self, signatures: Sequence[bytes], sizes: Sequence[int]):
        n_words = min(map(len, signatures)) // 8
        chunked = (
            np.frombuffer(signature, np.uint64).reshape(-1, n_words)
            for signature in signatures
        )
        self._bitmaps = np.array([np.bitwise_or.reduce(chunks) for chunks in chunked])
        self._sizes = np.array(sizes)

    def overlap_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of set `query` with each of the `candidates`.

        Each bit that differs between two bitmaps implies a distinct shingle in the sets' symmetric difference.
        """
        hamming = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        size = self._sizes[query]
        sizes = self._sizes[candidates]
        return np.minimum((size + sizes - hamming) // 2, np.minimum(size, sizes))

    def may_be_similar(
        self, query: int, candidates: np.ndarray, min_pct: int
    ) -> np.ndarray:
        """Return a mask of the `candidates` whose Jaccard similarity to set `query` could reach `min_pct` percent."""
        return _is_similar(
            self.overlap_bounds(query, candidates),
            self._sizes[query],
            self._sizes[candidates],
            min_pct,
        )


def are_similar(
    query: np.ndarray, candidates: Sequence[np.ndarray], min_pct: int
) -> np.ndarray:
    """Return a mask of the `candidates` with at least `min_pct` percent Jaccard similarity to the sorted `query`."""
    candidate_hashes = np.concatenate(candidates)
    sizes = np.array([len(candidate) for candidate in candidates])
    is_shared = (
        query.take(np.searchsorted(query, candidate_hashes), mode="clip")
        == candidate_hashes
    )
    return _is_similar(
        np.add.reduceat(is_shared, prefix_sums(sizes)[:-1], dtype=np.int64),
        len(query),
        sizes,
        min_pct,
    )
