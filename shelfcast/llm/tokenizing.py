"""Tokenize texts using a `tokenizers` file, with a cache so that each distinct word is encoded only once."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh32_hexdigest

from shelfcast.llm.words import prefix_sums, splitmix64

# Larger than the default slice size, because every slice is matched against the entire word cache.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024
# Word cache size limit, enough for about 1.5 million words and their token ids.
MEMORY_BYTES = 60 * 1024 * 1024
_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 64
_FINGERPRINT_BITS = 21

# Words the byte-level regex never splits: Latin, Greek and Cyrillic letters that are stable across Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481]+$"
# The NUL byte and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "\u0100"
_PROBE_TEXT = "It's  one\n \ttest , of 12 345 Spaces   and Élan. "


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets of each text within it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_words(
    texts: pa.Array, boundary_mask: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that precedes a visible character; return the words and each text's first word index.

    With `boundary_mask`, also split between a letter and a byte set in the mask, and around a newline before a letter.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    next_bytes = data[1:]
    # Possible leading bytes of a UTF-8 whitespace character.
    may_begin_space = (
        (next_bytes <= 0x20)
        | (next_bytes == 0xC2)
        | ((next_bytes >= 0xE1) & (next_bytes <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & ~may_begin_space
    is_split[offsets] = True
    if boundary_mask is not None:
        lowercased = data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~(is_letter[1:] | is_split[1:-1])) + 1
        )
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        newlines = newlines[is_letter[newlines + 1] & ~is_split[newlines + 1]]
        is_split[word_ends[boundary_mask[data[word_ends]]]] = is_split[newlines] = (
            is_split[newlines + 1]
        ) = True
    word_offsets = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def _fingerprints(words: pa.Array) -> np.ndarray:
    """Compute a short hash of the first and last eight bytes of each word. Collisions are possible."""
    data, offsets = _get_bytes_and_offsets(words)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
    sizes = np.minimum(np.diff(offsets), 8)
    unused_bits = (64 - 8 * sizes).astype(np.uint64)
    prefixes = byte_windows[offsets[:-1]] << unused_bits
    suffixes = byte_windows[offsets[1:] - sizes] << unused_bits
    return (
        splitmix64(prefixes + splitmix64(suffixes)) >> (64 - _FINGERPRINT_BITS)
    ).astype(np.int32)


def _encode_joined_words(
    tokenizer: Tokenizer, words: pa.Array, suffix: str = ""
) -> np.ndarray:
    """Encode words in concatenated chunks, with `suffix` after each word, and return the flattened token ids."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    texts = (
        suffix.join(word_list[i : i + _WORDS_PER_TEXT]) + suffix
        for i in range(0, len(word_list), _WORDS_PER_TEXT)
    )
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token id's byte length, or None unless unmodified text is split by the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    crosses_words = any(
        tok.lstrip or tok.rstrip or tok.single_word or {*tok.content} & {*" .,\n"}
        for tok in added_tokens
    )
    if not is_standard or crosses_words or tokenizer.normalizer is not None:
        return None
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _word_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that a byte-level tokenizer always splits from a preceding letter."""
    added_chars = {
        char
        for tok in tokenizer.get_added_tokens_decoder().values()
        for char in tok.content
    }
    return np.array(
        [
            char.isascii() and not char.isalpha() and char not in added_chars
            for char in map(chr, range(256))
        ]
    )


def _build_merge_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a merge-only byte-level tokenizer, or return None if it could change the ids of delimited plain words."""
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not isinstance(model, BPE) or model.token_to_id(_SEPARATOR_TOKEN) is None:
        return None
    needs_word_boundaries = (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    merges_separator = (
        sum(_SEPARATOR_TOKEN in token for token in tokenizer.get_vocab()) > 1
    )
    if (
        needs_word_boundaries
        or merges_separator
        or any(re.match(_PLAIN_WORD, tok.content) for tok in added_tokens)
    ):
        return None
    merge_tokenizer = Tokenizer(model)
    merge_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return merge_tokenizer


class Encoder:
    """A caching encoder that matches the tokenizer's output (without added special tokens), several times faster.

    BPE tokenizers never merge across the space before a word, so token ids can be cached per word and concatenated.
    If a probe shows that a tokenizer behaves differently, whole texts are encoded instead. Byte-level tokenizers
    don't merge letters with punctuation either, which leaves fewer distinct words, and their cache misses are encoded
    in concatenated chunks. Letter-only words need no further splitting and go straight to the BPE merge step.
    """

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._fingerprints = np.zeros(0, np.int32)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._ends_word = (
            None if self._token_bytes is None else _word_boundary_mask(self._tokenizer)
        )
        self._merger = (
            None
            if self._token_bytes is None
            else _build_merge_only_tokenizer(self._tokenizer)
        )
        probe = pa.array([_PROBE_TEXT])
        self._splits_at_spaces = self._encode_by_words(probe) == self._encode_directly(
            probe
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._encode_by_words(texts)
            if self._splits_at_spaces
            else self._encode_directly(texts)
        )

    def encode_ended(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids with `end_id` after each text, and each text's token count including it."""
        encoded = self.encode(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        return (
            np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _encode_directly(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words that start with a space and a visible character, splitting the ids by token byte lengths."""
        ids = _encode_joined_words(self._tokenizer, words)
        token_starts = prefix_sums(self._token_bytes[ids])
        word_starts = prefix_sums(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(token_starts, word_starts)
        if (
            token_starts[-1] != word_starts[-1]
            or (token_starts[offsets] != word_starts).any()
        ):
            return self._encode_directly(words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode letter-only words, splitting the ids on a separator token that is never merged."""
        ids = _encode_joined_words(self._merger, words, _SEPARATOR)
        separator_indices = np.flatnonzero(
            ids == self._merger.token_to_id(_SEPARATOR_TOKEN)
        )
        offsets = prefix_sums(np.diff(separator_indices, prepend=-1) - 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_indices)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_directly(words)
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & (
            self._merger is not None
        )
        can_join = np.asarray(pc.match_substring_regex(words, r"^ [!-~\pL]"))
        strategies = np.select([is_plain, can_join], [0, 1], 2).astype(np.uint8)
        chunks = [self._ids[:0]]
        for strategy, encode in enumerate(
            (self._encode_plain, self._encode_joined, self._encode_directly)
        ):
            subset = words.filter(strategies == strategy)
            chunks += [
                encode(subset[i : i + _WORDS_PER_CALL])
                for i in range(0, len(subset), _WORDS_PER_CALL)
            ]
        return pa.concat_arrays(chunks).take(
            strategies.argsort(stable=True).argsort(stable=True)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_into_words(texts, self._ends_word)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any that are missing."""
        while len(self._words) and self._remembered_bytes() > self._memory_bytes:
            # Evict the newest entries, since frequent words tend to be cached first.
            size = len(self._words) * 3 // 4
            self._words, self._ids, self._fingerprints = (
                self._words[:size],
                self._ids[:size],
                self._fingerprints[:size],
            )
        cache_indices = self._find(words)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        fingerprints = np.concatenate([self._fingerprints, _fingerprints(new_words)])
        self._words, self._ids, self._fingerprints = (
            pa.concat_arrays([self._words, new_words]),
            ids,
            fingerprints,
        )
        return cache_indices

    def _remembered_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes + self._fingerprints.nbytes

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, or -1 on a miss, prefiltering by fingerprint."""
        fingerprint_mask = np.zeros(2**_FINGERPRINT_BITS, bool)
        fingerprint_mask[_fingerprints(words)] = True
        candidates = np.flatnonzero(fingerprint_mask[self._fingerprints])
        word_indices = (
            pc.index_in(self._words.take(candidates), words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = candidates[word_indices >= 0]
        return cache_indices


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to Spark tasks. Its `version` changes with the contents of its file."""

    version: str
    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, folder: str | None = None
    ) -> SharedTokenizer:
        """Load and broadcast the tokenizer `file` from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        definition = path.read_text(encoding="utf-8")
        return cls(
            f"{path.stem}@{xxh32_hexdigest(definition.encode())}",
            spark.sparkContext.broadcast(definition),
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        return _get_encoder(self.definition.value)
