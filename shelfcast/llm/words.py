"""Batch word tokenization into flat arrays, and rolling hashes of word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective mapping of 64-bit integers to pseudorandom values."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `values`, with a leading zero."""
    return np.cumulative_sum(values, include_initial=True)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text i has `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize `texts` on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.offsets.to_numpy().astype(np.int64),
        )
        return words.respelled(encoded.dictionary)

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Replace the vocabulary entry by entry, dropping words that map to an empty string."""
        is_empty = (pc.binary_length(vocabulary).to_numpy() == 0).take(self.ids)
        return Words(
            vocabulary,
            self.ids[~is_empty],
            self.bounds - np.searchsorted(np.flatnonzero(is_empty), self.bounds),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start of every window of `window_size` words that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        ).take(self.ids)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.diff(prefix_sums(values)[self.bounds])


class RollingHashes:
    """Constant-time polynomial hashing of any window in a sequence of well-mixed 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._sums = prefix_sums(
            values * np.cumprod(np.full(len(values), _BASE, np.uint64))
        )
        self._unshift = np.cumprod(np.full(len(values), _INVERSE_BASE, np.uint64))

    def at(self, starts: np.ndarray, window_size: int | np.ndarray) -> np.ndarray:
        """Hash the window of `window_size` values at each start; identical windows get the same hash."""
        return (
            self._sums.take(starts + window_size) - self._sums.take(starts)
        ) * self._unshift.take(starts)
