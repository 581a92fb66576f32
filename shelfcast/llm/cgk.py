"""Approximate matching of items against all sliding windows of a text, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk: each step emits the current symbol, then
advances or stays according to a random bit that depends only on the step and that symbol. Walks over two similar
strings resynchronize after each edit, so a small edit distance gives a small Hamming distance. An LSH key hashes a
few sampled coordinates of one embedding, and each repetition uses its own random bits and coordinates.

Symbols are positive integers; `UNKNOWN_WORD_ID` represents any symbol that appears in no item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from shelfcast.llm.words import ranges, prefix_sums, splitmix64

UNKNOWN_WORD_ID = 0
# The embedding's distortion grows with the number of edits, so longer items are split into multiple windows.
MAX_WINDOW_LENGTH = 64
_WALK_BATCH_SIZE = 2**17
_TRIALS = 500
_MAX_REPETITIONS = 4096


def window_length(item_length: int) -> int:
    """Return the search window length: `item_length` rounded down by under 20%, capped at `MAX_WINDOW_LENGTH`."""
    dropped_bits = max(item_length.bit_length() - 3, 0)
    return min(item_length >> dropped_bits << dropped_bits, MAX_WINDOW_LENGTH)


def min_substring_edit_distance(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from `item` to any substring of `text`, using Myers' bit-parallel algorithm."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(item)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        vertical_pos = (
            horizontal_neg << 1 | ~(horizontal_pos << 1 | diagonal_zero)
        ) & full_mask
    return min_distance


def apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of `item` with `n_edits` random substitutions, insertions or deletions applied."""
    symbols = item.tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=n_edits), rng.random(n_edits), strict=True
    ):
        position = int(relative_position * len(symbols))
        symbols[position : position + (edit_type != 1)] = [UNKNOWN_WORD_ID] * int(
            edit_type != 2
        )
    return np.array(symbols, np.int64)


class _Walks:
    """The state of a batch of CGK random walks, one per repetition and window, with their partial LSH keys."""

    def __init__(self, starts: np.ndarray, stops: np.ndarray, repetitions: int):
        self.repetition, self.window = np.divmod(
            np.arange(repetitions * len(starts)), len(starts)
        )
        self.key = splitmix64(self.repetition)
        self._at, self._stop = starts[self.window], stops[self.window]

    def advance(self, symbol_hashes: np.ndarray, steps: np.ndarray) -> None:
        """Run `steps` and hash the symbol emitted at one sampled step into the key. A walk emits 0 past its window."""
        step_hashes = (
            splitmix64(
                (steps[:, None] << 32) + np.arange(self.repetition.max(initial=0) + 1)
            )
            | 1
        )
        sampled_step = (splitmix64(step_hashes[0]) % len(steps)).take(self.repetition)
        for step_index, step_hash in enumerate(step_hashes):
            emitted = symbol_hashes.take(self._at, mode="clip") * (
                self._at < self._stop
            )
            self.key += emitted * (sampled_step == step_index)
            self._at += (emitted * step_hash.take(self.repetition)).view(np.int64) < 0
        self.key = splitmix64(self.key)

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the walks selected by `mask`."""
        self.repetition, self.window, self.key = (
            self.repetition[mask],
            self.window[mask],
            self.key[mask],
        )
        self._at, self._stop = self._at[mask], self._stop[mask]


class WindowIndex:
    """An LSH index over items with the same `window_length`, each with an edit distance limit in `max_edits`."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edits: Sequence[int],
        samples: int,
        repetitions: int,
    ):
        self.length = window_length(len(items[0]))
        self.repetitions = repetitions
        # A walk averages two steps per symbol. Split the steps into segments and sample one coordinate from each.
        self._stretches = np.array_split(
            np.arange(2 * self.length), min(samples, 2 * self.length)
        )
        sizes = np.array([len(item) for item in items])
        # By the pigeonhole principle, one of an item's k disjoint windows has at most max_edits // k edits.
        self._max_foreign = int((np.array(max_edits) // (sizes // self.length)).max())
        n_windows = -(-sizes // self.length)
        item_ids = np.repeat(np.arange(len(items)), n_windows)
        offsets = np.minimum(
            ranges(np.zeros_like(sizes), n_windows) * self.length,
            sizes[item_ids] - self.length,
        )
        starts = prefix_sums(sizes)[item_ids] + offsets
        symbol_hashes = splitmix64(np.concatenate(items))
        walks = _Walks(starts, starts + self.length, repetitions)
        self._keys_so_far = []
        for steps in self._stretches:
            walks.advance(symbol_hashes, steps)
            self._keys_so_far.append(np.sort(walks.key))
        self._items = item_ids[walks.window[np.argsort(walks.key)]]

    @classmethod
    def for_recall(
        cls,
        items: Sequence[np.ndarray],
        max_edits: Sequence[int],
        samples: int,
        recall: float,
    ) -> WindowIndex:
        """Build the index with the fewest repetitions that reach the target `recall`.

        Recall is estimated on sampled items, each with its full `max_edits` applied at random.
        """
        rng = np.random.default_rng(0)
        source_ids = rng.integers(len(items), size=_TRIALS)
        edited_items = [
            np.pad(apply_random_edits(items[i], max_edits[i], rng), 2)
            for i in source_ids
        ]
        bounds = prefix_sums(np.array([len(item) for item in edited_items]))
        repetitions = 16
        while repetitions <= _MAX_REPETITIONS:
            repetitions_needed = np.full(_TRIALS, repetitions + 1)
            trial_index = cls(items, max_edits, samples, repetitions)
            for starts, matched_ids, repetition in trial_index.collisions(
                np.concatenate(edited_items), bounds
            ):
                trial_ids = np.searchsorted(bounds, starts, side="right") - 1
                is_true_match = matched_ids == source_ids[trial_ids]
                np.minimum.at(
                    repetitions_needed,
                    trial_ids[is_true_match],
                    repetition[is_true_match] + 1,
                )
            min_repetitions = int(
                np.sort(repetitions_needed)[math.ceil(recall * _TRIALS) - 1]
            )
            if min_repetitions <= repetitions:
                return cls(items, max_edits, samples, min_repetitions)
            repetitions *= 4
        raise ValueError(
            f"a recall of {recall} is out of reach; allow fewer edits or sample fewer coordinates"
        )

    def collisions(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window start, item, repetition) arrays of LSH collisions in the texts delimited by `bounds`.

        A walk is pruned as soon as its partial key matches no indexed item.
        """
        all_starts, all_stops = self._windows(symbols, bounds)
        batch_size = max(_WALK_BATCH_SIZE // self.repetitions, 1)
        for batch_start in range(0, len(all_starts), batch_size):
            starts = all_starts[batch_start : batch_start + batch_size]
            lengths = all_stops[batch_start : batch_start + batch_size] - starts
            symbol_hashes = splitmix64(symbols[ranges(starts, lengths)])
            offsets = prefix_sums(lengths)
            walks = _Walks(offsets[:-1], offsets[1:], self.repetitions)
            for steps, keys in zip(self._stretches, self._keys_so_far, strict=True):
                walks.advance(symbol_hashes, steps)
                walks.keep(
                    keys.take(np.searchsorted(keys, walks.key), mode="clip")
                    == walks.key
                )
            low, high = (
                np.searchsorted(self._keys_so_far[-1], walks.key, side)
                for side in ("left", "right")
            )
            matched_ids = self._items[ranges(low, high - low)]
            yield np.repeat(starts[walks.window], high - low), matched_ids, np.repeat(
                walks.repetition, high - low
            )

    def _windows(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of candidate windows, counting each unknown or missing symbol as an edit."""
        min_known = max(self.length - self._max_foreign, 1)
        known_positions = np.flatnonzero(symbols != UNKNOWN_WORD_ID)
        span_ends = known_positions[min_known - 1 :]
        fits_window = span_ends - known_positions[: len(span_ends)] < self.length
        span_starts = known_positions[: len(span_ends)][fits_window]
        span_ends = span_ends[fits_window]
        text_indices = np.searchsorted(bounds, span_ends, side="right") - 1
        min_starts = np.maximum(span_ends + 1 - self.length, bounds[text_indices])
        starts = np.unique(
            ranges(min_starts, np.maximum(span_starts + 1 - min_starts, 0))
        )
        return starts, np.minimum(
            starts + self.length, bounds[np.searchsorted(bounds, starts, side="right")]
        )
