"""A word-level suffix automaton for finding repeated sequences in a set of passages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """An index of all contiguous word sequences in the given passages, built in linear time and space.

    Each passage is a (words, copies) pair, and every copy counts as an occurrence.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[str], int]]):
        self._moves: list[dict[str | int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        occurrences, last = [0], 0
        for passage_index, (words, copies) in enumerate(passages):
            # The index is a unique separator that never equals a word, so matches can't cross passage boundaries.
            last = self._append(last, [*words, passage_index], copies, occurrences)
        self._repeated_lengths = self._longest_repeated_suffixes(occurrences)

    def _append(
        self, last: int, words: Sequence[str | int], copies: int, occurrences: list[int]
    ) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            occurrences.append(copies)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            occurrences.append(0)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return last

    def _longest_repeated_suffixes(self, occurrences: list[int]) -> list[int]:
        links, lengths = self._links, self._lengths
        states_by_length = sorted(range(1, len(links)), key=lengths.__getitem__)
        for state in reversed(states_by_length):
            occurrences[links[state]] += occurrences[state]
        repeated_lengths = [0] * len(links)
        for state in states_by_length:
            repeated_lengths[state] = (
                lengths[state]
                if occurrences[state] > 1
                else repeated_lengths[links[state]]
            )
        return repeated_lengths

    def matching_statistics(self, words: Iterable[str]) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that is repeated in the passages."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        repeated_lengths = self._repeated_lengths
        state, match_length, statistics = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
            statistics.append(
                match_length
                if match_length < repeated_lengths[state]
                else repeated_lengths[state]
            )
        return statistics

    def repeated_spans(
        self, words: Iterable[str], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal ranges of `words` covered by repeated sequences of at least `min_words` words."""
        statistics = enumerate(self.matching_statistics(words), 1)
        return merge_spans(
            (stop - length, stop) for stop, length in statistics if length >= min_words
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, stop) ranges. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged
