"""Tokenization and feature extraction for the secret tagger: token shape, context and document-level features."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from shelfcast.llm.words import prefix_sums

# Name suffixes indicating that a credential or a harmless value follows. At most 8 characters each.
CREDENTIAL_CUES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "phrase",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "dential",
)
HARMLESS_CUES = (
    "commit",
    "checksum",
    "digest",
    "id",
    "version",
    "order",
    "name",
    "host",
    "path",
    "user",
)
# API key and token prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_NOT_ASCII = 128
_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(6))
_LENGTH_STEPS = (2, 4, 6, 8, 12, 16, 20, 24, 32, 36, 37, 41)
_LENGTH_CLASSES = np.searchsorted(
    _LENGTH_STEPS, np.arange(_LENGTH_STEPS[-1] + 1), side="right"
)
# Context features encode a token as one of these types, its ASCII code if punctuation, or a cue ID >= `_FIRST_CUE`.
_NOTHING, _WORD, _NUMBER, _CODE, _PUNCTUATION = range(5)
_FIRST_CUE = 128
_N_KINDS = _FIRST_CUE + len(CREDENTIAL_CUES) + len(HARMLESS_CUES)
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_PADDING = " " * 8


def _char_mask(characters: str) -> np.ndarray:
    return np.isin(
        np.arange(_NOT_ASCII + 1), [ord(character) for character in characters]
    )


_CLASSES = (
    _LOWER * _char_mask(string.ascii_lowercase)
    + _UPPER * _char_mask(string.ascii_uppercase)
    + _DIGIT * _char_mask(string.digits)
    + _JOINER * _char_mask("+/_-")
    + _FOREIGN * _char_mask(chr(_NOT_ASCII))
    + _NOT_HEX * (_char_mask(string.ascii_letters) & ~_char_mask(string.hexdigits))
).astype(np.uint8)
_IS_PUNCTUATION = _char_mask(string.punctuation) & (_CLASSES == 0)


def _match_affixes(
    windows: np.ndarray, affixes: Sequence[str], byte_order: str
) -> np.ndarray:
    """Return the 1-based index of the affix matching the low bytes of each 8-byte window, or 0 if none matches."""
    codes = [int.from_bytes(affix.encode(), byte_order) for affix in affixes]
    is_candidate = np.zeros(2**16, bool)
    is_candidate[[code & 0xFFFF for code in codes]] = True
    candidates = np.flatnonzero(is_candidate[windows.astype(np.uint16)])
    matches = np.zeros(len(windows), np.int64)
    candidate_windows = windows[candidates]
    for affix_id, (affix, code) in enumerate(zip(affixes, codes, strict=True), 1):
        matches[candidates[candidate_windows & (256 ** len(affix) - 1) == code]] = (
            affix_id
        )
    return matches


class Tokens:
    """Tokens for a batch of texts: runs of letters, digits and `+/_-`, and single punctuation marks.

    `starts` and `ends` are code point offsets into the concatenated texts. Text i starts at `text_starts[i]` and
    contains tokens `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            (_PADDING + " ".join(texts) + _PADDING).encode("utf-32-le"), "<u4"
        )
        self._chars = np.minimum(code_points, _NOT_ASCII).astype(np.uint8)
        self._classes = _CLASSES[self._chars]
        in_run = self._classes != 0
        is_punctuation = _IS_PUNCTUATION[self._chars]
        self.starts = (
            np.flatnonzero(is_punctuation[1:] | (in_run[1:] & ~in_run[:-1])) + 1
        )
        self.ends = (
            np.flatnonzero(is_punctuation[:-1] | (in_run[:-1] & ~in_run[1:])) + 1
        )
        self.text_starts = len(_PADDING) + prefix_sums(
            np.array([len(text) + 1 for text in texts])
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def features(self) -> tuple[list[np.ndarray], int]:
        """Return the per-token feature IDs for each feature template, and the total number of features."""
        shape = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int64)
        length = _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip")
        prefix = _match_affixes(
            self._eight_bytes("<u8")[self.starts], KEY_PREFIXES, "little"
        )
        suffixes = self._eight_bytes(">u8")[self.ends - 8] | 0x2020202020202020
        cue = _match_affixes(suffixes, CREDENTIAL_CUES + HARMLESS_CUES, "big")
        has_digit = shape & _DIGIT != 0
        form = np.where(
            shape == 0,
            _PUNCTUATION,
            _WORD + has_digit + (has_digit & (shape & (_LOWER | _UPPER) != 0)),
        )
        kind = np.where(
            shape == 0,
            self._chars[self.starts],
            np.where(cue > 0, _FIRST_CUE - 1 + cue, form),
        )
        # Two bits: whether the token is directly adjacent to the previous token and to the next one.
        adjacency = 2 * (self.starts == self._neighbour(self.ends, -1)) + (
            self.ends == self._neighbour(self.starts, 1)
        )
        cue_type = np.minimum(cue, 1) + (cue > len(CREDENTIAL_CUES))
        preceding_cue = self._announcement(cue_type, form)
        n_lengths = len(_LENGTH_STEPS) + 1
        templates = [
            (shape, 64),
            (shape * n_lengths + length, 64 * n_lengths),
            ((preceding_cue * 5 + form) * n_lengths + length, 15 * n_lengths),
            (preceding_cue * 64 + shape, 3 * 64),
            (prefix * 2 + (self.ends - self.starts >= 16), 2 * len(KEY_PREFIXES) + 2),
            (self._file_sort(kind, cue_type) * 5 + form, 20),
            *[
                (self._neighbour(kind, offset) * 4 + adjacency, 4 * _N_KINDS)
                for offset in _CONTEXT_OFFSETS
            ],
        ]
        base_ids = prefix_sums(np.array([size for _, size in templates]))
        return [
            base_id + values
            for base_id, (values, _) in zip(base_ids, templates, strict=False)
        ], int(base_ids[-1])

    def _eight_bytes(self, dtype: str) -> np.ndarray:
        return np.ndarray(len(self._chars) - 7, dtype, self._chars, strides=(1,))

    def _neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at the given relative token `offset`, or `_NOTHING` if it falls outside the same text."""
        shifted = np.roll(values, -offset)
        for step in range(abs(offset)):
            edges = (
                self.bounds[:-1] + step if offset < 0 else self.bounds[1:] - 1 - step
            )
            shifted[edges[np.diff(self.bounds) > step]] = _NOTHING
        return shifted

    def _announcement(self, cue_type: np.ndarray, form: np.ndarray) -> np.ndarray:
        """Return the type of the cue preceding each token, skipping up to three punctuation marks."""
        preceding_cue = self._neighbour(cue_type, -1)
        for _ in range(3):
            preceding_cue = self._neighbour(
                np.where(form == _PUNCTUATION, preceding_cue, cue_type), -1
            )
        return preceding_cue

    def _file_sort(self, kind: np.ndarray, cue_type: np.ndarray) -> np.ndarray:
        """Encode per token whether its text is config-like (dense in assignments) and has a credential cue."""
        n_tokens = np.diff(self.bounds)
        assignments = np.bincount(
            self.rows[(kind == ord("=")) | (kind == ord(":"))], minlength=len(n_tokens)
        )
        credentials = np.bincount(self.rows[cue_type == 1], minlength=len(n_tokens))
        return np.repeat(
            2 * ((assignments >= 3) & (12 * assignments >= n_tokens))
            + (credentials > 0),
            n_tokens,
        )
