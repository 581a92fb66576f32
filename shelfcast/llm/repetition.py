"""Quality filters based on repetition coverage: the fraction of a text made up of duplicate lines or n-grams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelfcast.llm.columns import unique_column_name, with_struct_fields
from shelfcast.llm.tasks import struct_array, text_udf
from shelfcast.llm.words import WORD_PATTERN, RollingHashes, Words, splitmix64

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_chars",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Ratios are percentages, and all limits are inclusive.

    The first two fields are the base rules. Coverage excludes the first occurrence of a line or n-gram, so a
    heading repeated as a footer counts far less than a phrase repeated many times.
    """

    min_words: int = 50
    max_repeat_words: int = 50
    max_line_coverage: int = 25
    max_ngram_coverage: Mapping[int, int] = field(
        default_factory=lambda: {3: 40, 5: 30, 7: 27, 10: 25}
    )
    max_symbols_per_100_words: int = 10


def _ngram_field(length: int) -> str:
    return f"dup_{length}gram_chars"


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and only the occurrences after the first."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    seen_before = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return np.bincount(codes).take(codes) > 1, seen_before


def _ngram_counts(
    words: Words, chars: np.ndarray, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    rolling_hashes = RollingHashes(splitmix64(words.ids + (words.rows << 32)))
    text_ends = words.bounds[1:].take(words.rows)
    starts, counts = np.arange(len(chars)), {}
    for length in sorted({REPEAT_WINDOW, *lengths}):
        starts = starts[starts + length <= text_ends.take(starts)]
        is_duplicate, seen_before = _duplicate_masks(rolling_hashes.at(starts, length))
        counts[_ngram_field(length)] = words.totals(
            chars * _coverage_mask(starts[seen_before], length, len(chars))
        )
        # Prune candidates: a longer n-gram can only repeat if its prefix does.
        starts = starts[is_duplicate]
        if length == REPEAT_WINDOW:
            counts["n_repeat_words"] = words.totals(
                _coverage_mask(starts, length, len(chars))
            )
    return counts


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    splits = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(splits.flatten(), WORD_PATTERN)
    lines = splits.flatten().filter(has_word)
    rows = pc.list_parent_indices(splits).filter(has_word).to_numpy()
    _, seen_before = _duplicate_masks(
        lines.dictionary_encode().indices.to_numpy() + (rows << 32)
    )
    chars = pc.utf8_length(lines).to_numpy()
    per_line = {
        "n_dup_lines": seen_before,
        "line_chars": chars,
        "dup_line_chars": chars * seen_before,
    }
    return {
        name: np.bincount(rows, values, len(texts)).astype(np.int64)
        for name, values in per_line.items()
    }


def _compute_signals(
    lengths: Sequence[int], names: Sequence[str], texts: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy().take(words.ids)
    counts = {
        "n_words": words.counts,
        "word_chars": words.totals(chars),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        **_line_counts(texts),
        **_ngram_counts(words, chars, lengths),
    }
    return struct_array(**{name: counts[name] for name in names})


def _signals(rules: QualityRules) -> Column:
    lengths = sorted(rules.max_ngram_coverage)
    names = [*_COUNTS, *map(_ngram_field, lengths)]
    return text_udf(
        partial(_compute_signals, lengths, names),
        ", ".join(f"{name} bigint" for name in names),
    )("text")


def _first_failed_rule(signals: Column | DataFrame, rules: QualityRules) -> Column:
    ratio_rules = {
        "repeated_words": ("n_repeat_words", "n_words", rules.max_repeat_words),
        "repeated_lines": ("dup_line_chars", "line_chars", rules.max_line_coverage),
        **{
            f"repeated_{n}grams": (_ngram_field(n), "word_chars", pct)
            for n, pct in rules.max_ngram_coverage.items()
        },
        "symbols": ("n_symbols", "n_words", rules.max_symbols_per_100_words),
    }
    failed_rule = when(signals["n_words"] < rules.min_words, "too_short")
    for rule, (numerator, denominator, max_pct) in ratio_rules.items():
        failed_rule = failed_rule.when(
            100 * signals[numerator] > max_pct * signals[denominator], rule
        )
    return failed_rule


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add repetition signals and quality filter results to each document, in one pass without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters matching `SYMBOL_PATTERN`).
    - `n_dup_lines` and `dup_line_chars` (out of `line_chars`): non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated 3-gram, including its first occurrence.
    - `dup_<n>gram_chars`: code points in words covered by an n-gram that occurred earlier in the text.
    - `broken_rule` (first failed rule, or null), `base_failed` (whether it is a base rule) and `kept`.

    Each row is evaluated on its full text alone, so duplicate rows get the same result and other columns may be
    null. Null or empty text has all-zero signals and fails as too short. Empty input yields empty output.
    """
    with_signals = with_struct_fields(docs, _signals(rules))
    rule = col("broken_rule")
    return with_signals.withColumn(
        "broken_rule", _first_failed_rule(with_signals, rules)
    ).withColumns(
        {
            "base_failed": rule.isNotNull() & rule.isin("too_short", "repeated_words"),
            "kept": rule.isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with all columns unchanged."""
    name = unique_column_name(docs, "_signals")
    return (
        docs.withColumn(name, _signals(rules))
        .filter(_first_failed_rule(col(name), rules).isNull())
        .drop(name)
    )
