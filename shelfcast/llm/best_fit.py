"""Best-fit decreasing bin packing from a histogram of lengths.

Items of equal length are interchangeable, as are bins with equal free space. Processing both in runs produces
the same packing as placing items one at a time, with time and space costs that depend only on the bin capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of `n_items` equal-length items, starting at index `first_item`, to consecutive bins.

    Each bin receives `per_bin` items, starting at `first_offset`.
    """

    length: int
    first_item: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Runs of consecutive bins, keyed by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        """Register a run of bins with `free_space` remaining in each. Full bins are ignored."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run of best-fit bins for `length` and return (free space, bins), or None if no bin fits."""
        if self._greatest_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest_room[node] = max(
                self._greatest_room[2 * node], self._greatest_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack `counts[length]` items of each length, longest first, each into the fullest bin that fits it.

    Each length adds at most two runs of bins, and a bin holds fewer than sqrt(2 * capacity) distinct lengths,
    so the number of placements is bounded regardless of the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    open_bins, n_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(n_bins, n_bins + n_remaining),
            )
            # A bin remains the best fit as long as it has space for another item.
            per_bin = min(free_space // length, n_remaining)
            used_bins = bins[: n_remaining // per_bin]
            yield Placement(
                length,
                n_placed,
                len(used_bins) * per_bin,
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            n_placed += len(used_bins) * per_bin
            open_bins.add(free_space - per_bin * length, used_bins)
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            n_bins = max(n_bins, used_bins.stop)
