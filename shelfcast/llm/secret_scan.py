"""Detect and mask credentials with three base regexes, plus a conditional random field (CRF) for what they miss."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shelfcast.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel, fit_chain
from shelfcast.llm.secret_examples import Example, generate_synthetic_examples
from shelfcast.llm.secret_features import Tokens
from shelfcast.llm.suffix_automaton import merge_spans
from shelfcast.llm.tasks import text_udf


class BasePattern(NamedTuple):
    """A regex whose capture `group` counts as a secret if it has at least `shortest` characters."""

    pattern: str
    group: int
    shortest: int


BASE_PATTERNS = {
    "assign": BasePattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": BasePattern("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": BasePattern("[0-9a-f]{24,}", 0, 24),
}
TAGGED = "tagged"
MASK = "[SECRET]"

Span = tuple[str, int, int]

_BACKGROUND_CHARS = 300
# Keep slices small: features use a few hundred bytes of memory per token.
_SLICE_BYTES = 256 * 1024


def fit_tagger(examples: Sequence[Example]) -> ChainModel:
    """Train a BIO (begin, inside, outside) tagger for secrets on short labelled texts."""
    tokens = Tokens([example.text for example in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, example in zip(tokens.text_starts, examples, strict=False):
        for start, end in example.secrets:
            first_token = np.searchsorted(tokens.ends, offset + start, side="right")
            tags[first_token : np.searchsorted(tokens.starts, offset + end)] = INSIDE
            tags[first_token] = BEGIN
    features, n_features = tokens.features()
    return fit_chain(features, tags, tokens.bounds, n_features)


def fit_tagger_for(
    docs: DataFrame, sample_docs: int = 2000, n_examples: int = 3000
) -> ChainModel:
    """Train a tagger using background text sampled from `docs`.

    Training uses `n_examples` synthetic secrets and hard negatives, inserted into excerpts of a few hundred
    characters from at most `sample_docs` documents. The result is deterministic; empty input uses random words.
    """
    doc_hash = xxhash64("doc_id", "text")
    start = (
        pmod(doc_hash, greatest(length("text") - _BACKGROUND_CHARS, lit(1))).cast("int")
        + 1
    )
    excerpts = docs.select(
        doc_hash.alias("ticket"),
        substring("text", start, _BACKGROUND_CHARS).alias("text"),
    )
    texts = (
        excerpts.dropna()
        .orderBy("ticket")
        .limit(sample_docs)
        .toArrow()["text"]
        .combine_chunks()
    )
    clean_texts = [
        text
        for text, spans in zip(texts.to_pylist(), _find_base_spans(texts), strict=True)
        if not spans
    ]
    return fit_tagger(generate_synthetic_examples(clean_texts, n_examples))


def _find_base_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in BASE_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            secrets = (match for match in matches if len(match[group]) >= min_length)
            spans[row] += [
                (kind, *match.span(0 if whole_matches else group)) for match in secrets
            ]
    return spans


def predict_secret_spans(
    tagger: ChainModel, texts: Sequence[str]
) -> list[list[tuple[int, int]]]:
    """Return the (start, end) secret spans that the tagger predicts for each text."""
    tokens = Tokens(texts)
    tags = tagger.decode(tokens.features()[0], tokens.bounds)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for token in np.flatnonzero(tags != OUTSIDE):
        row_spans = spans[tokens.rows[token]]
        offset = tokens.text_starts[tokens.rows[token]]
        is_continuation = (
            row_spans and tags[token] == INSIDE and tags[token - 1] != OUTSIDE
        )
        start = (
            row_spans.pop()[0]
            if is_continuation
            else int(tokens.starts[token] - offset)
        )
        row_spans.append((start, int(tokens.ends[token] - offset)))
    return spans


def _find_all_spans(
    tagger: ChainModel, texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    secrets = _find_base_spans(texts)
    spans = _find_base_spans(texts, whole_matches) if whole_matches else secrets
    for row_spans, values, tagged in zip(
        spans, secrets, predict_secret_spans(tagger, texts.to_pylist()), strict=True
    ):
        seen = {span[1:] for span in row_spans + values}
        row_spans += [(TAGGED, *span) for span in tagged if span not in seen]
        row_spans.sort(key=lambda span: span[1])
    return spans


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    bounds = [
        0,
        *(bound for span in merge_spans(span[1:] for span in spans) for bound in span),
        len(text),
    ]
    return mask.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def find_secrets(
    docs: DataFrame, tagger: ChainModel, whole_matches: bool = False
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans as code point offsets in `text`, without a shuffle.

    A span covers only the secret value, not the name it is assigned to. Each of the `BASE_PATTERNS` contributes its
    leftmost non-overlapping matches, and additional spans from the tagger have kind `TAGGED`. Spans are sorted by
    start, then by kind in that order. Null or empty text has no spans. Only `text` is scanned, so duplicate rows
    get the same spans and other columns may be null. Empty input yields empty output.

    With `whole_matches`, base spans cover the full regex match, so an assignment's span starts at the name.
    """
    return_type = "array<struct<kind: string, start: int, end: int>>"
    scan_udf = text_udf(
        lambda texts: _find_all_spans(tagger, texts, whole_matches),
        return_type,
        _SLICE_BYTES,
    )
    return docs.withColumn("secrets", scan_udf("text"))


def mask_secrets(docs: DataFrame, tagger: ChainModel, mask: str = MASK) -> DataFrame:
    """Replace the `find_secrets` spans in `text` with `mask`, merging overlapping spans. Null text stays null."""

    def mask_batch(texts: pa.Array) -> list[str | None]:
        pairs = zip(texts, _find_all_spans(tagger, texts), strict=True)
        return [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in pairs
        ]

    return docs.withColumn(
        "text", coalesce(text_udf(mask_batch, "string", _SLICE_BYTES)("text"), "text")
    )
