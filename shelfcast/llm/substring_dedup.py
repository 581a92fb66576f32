"""Exact substring deduplication: remove long repeated word sequences using sharded suffix automata.

Matching every document against automata for the whole corpus would take quadratic time, so the reference set
contains only candidate duplicates:

1. Each window of `min_words` words is assigned an *anchor* (minimizer): its half-length n-gram with the smallest
   hash. Identical windows have the same anchor, and about ten adjacent windows share one.
2. Windows whose anchor occurs more than once are extracted as *candidates* and sharded by anchor, so a shard sees
   every occurrence of its windows. Candidates are deduplicated into *passages* with an occurrence count.
3. A suffix automaton is built for each shard, and its matching statistics identify the exact repeated spans.

Anchors only determine shard assignment, so hash collisions add work but never change the result.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfcast.llm.columns import (
    row_key,
    unique_column_name,
    join_document_text,
    with_struct_fields,
    join_with_prefilter,
)
from shelfcast.llm.suffix_automaton import SuffixAutomaton, merge_spans
from shelfcast.llm.tasks import list_array, map_groups, struct_array, text_udf
from shelfcast.llm.words import WORD_PATTERN, RollingHashes, Words
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import stored

MIN_SPAN_WORDS = 35

# Anchors with at most this many occurrences are sharded by the neighbourhood of their first occurrence, so that
# a duplicated passage stays in one shard. More frequent anchors each get their own shard.
_FEW_OCCURRENCES = 64
_NEIGHBOURHOOD_WORDS = 1024

_WORD = re.compile(WORD_PATTERN)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_RESULT_SCHEMA = (
    f"kept_text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
)


def _find_anchor_runs(min_words: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's runs of windows that share an anchor, as (anchor hash, first window, last window)."""
    words = Words.of(texts)
    anchor_words = max(min_words // 2, 1)
    positions = np.arange(max(len(words.ids) - anchor_words + 1, 0))
    hashes = RollingHashes(words.hashes()).at(positions, anchor_words)
    rolling_min = (hashes >> 32 << 32) | positions.astype(np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    windows = words.window_starts(min_words)
    anchors = (rolling_min.take(windows) & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    run_ends = np.flatnonzero(np.diff(anchors, append=-1))
    rows = words.rows.take(windows[run_starts])
    runs = struct_array(
        anchor=hashes.take(anchors[run_starts]).view(np.int64),
        first=windows[run_starts] - words.bounds[rows],
        last=windows[run_ends] - words.bounds[rows],
    )
    return list_array(runs, rows, len(texts))


def _merge_adjacent_runs(runs: Column, min_words: int) -> Column:
    """Convert sorted runs to word ranges, merging adjacent runs in the same shard."""

    def is_boundary_after(index: Column) -> Column:
        left = get(runs, index)
        right = get(runs, index + 1)
        return coalesce(
            (left["shard"] != right["shard"]) | (left["last"] + 1 < right["first"]),
            lit(True),
        )

    def to_word_range(first_run: Column, last_run: Column) -> Column:
        stop = last_run["last"] + min_words
        return struct(
            first_run["shard"].alias("shard"),
            first_run["first"].alias("start"),
            stop.alias("stop"),
        )

    starts = F.filter(runs, lambda _, i: is_boundary_after(i - 1))
    ends = F.filter(runs, lambda _, i: is_boundary_after(i))
    return zip_with(starts, ends, to_word_range)


def _extract_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract candidate duplicates; every window with a repeated anchor belongs to exactly one candidate."""
    anchor_runs = text_udf(
        partial(_find_anchor_runs, min_words),
        "array<struct<anchor: bigint, first: int, last: int>>",
    )
    # Compute the key first; in the same select as the generator, it would rehash the whole text for every run.
    runs = stored(
        docs.select(row_key().alias("key"), "text").select(
            "key", inline(anchor_runs("text"))
        )
    )
    neighbourhood = col("key.version").bitwiseXOR(
        floor(col("first") / _NEIGHBOURHOOD_WORDS)
    )
    shard = when(count("*") <= _FEW_OCCURRENCES, F.min(neighbourhood)).otherwise(
        col("anchor")
    )
    anchor_counts = runs.groupBy("anchor").agg(
        count("*").alias("occurrences"), shard.alias("shard")
    )
    # Materialize, because AQE can't split a skewed key in a join that directly follows an aggregation.
    repeated_anchors = stored(
        anchor_counts.filter(col("occurrences") > 1).drop("occurrences")
    )
    candidate_ranges = stored(
        runs.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("first", "last", "shard"))).alias("runs"))
        .select("key", _merge_adjacent_runs(col("runs"), min_words).alias("ranges"))
    )
    n_words = col("stop") - col("start")
    passage = array_join(F.slice("words", col("start") + 1, n_words), " ")
    return (
        join_document_text(candidate_ranges, docs)
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .select("key", "words", inline("ranges"))
        .select(
            "key", "start", "shard", n_words.alias("n_words"), passage.alias("passage")
        )
        .withColumn("digest", _passage_digest())
    )


def _passage_digest() -> Column:
    return unhex(md5("passage"))


def _build_automaton(rows: list[dict]) -> SuffixAutomaton:
    return SuffixAutomaton((row["passage"].split(" "), row["copies"]) for row in rows)


def _remove_spans(
    text: str, spans: Iterable[tuple[int, int]]
) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Remove only the words in `spans` and their trailing whitespace, and return the `_RESULT_SCHEMA` fields."""
    removed_spans = merge_spans(sorted(spans))
    if not removed_spans:
        return text, len(text.encode().split()), 0, []
    word_offsets = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    bounds = [
        0,
        *(word_offsets[word_index] for span in removed_spans for word_index in span),
        len(text),
    ]
    kept_text = "".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        kept_text,
        len(word_offsets) - 1,
        sum(stop - start for start, stop in removed_spans),
        removed_spans,
    )


def _remove_spans_by_broadcast(
    docs: DataFrame, passages: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    """Broadcast all automata and remove repeated spans without shuffling the documents."""
    shards = passages.withColumn("shard", pmod(F.hash("shard"), lit(n_shards)))
    pickled = map_groups(
        shards,
        ["shard"],
        lambda rows: [{"built": pickle.dumps(_build_automaton(rows))}],
        "built binary",
    )
    automata = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.built) for row in pickled.collect()]
    )

    def deduplicate(text: str) -> tuple:
        words = _WORD.findall(text)
        return _remove_spans(
            text,
            (
                span
                for automaton in automata.value
                for span in automaton.repeated_spans(words, min_words)
            ),
        )

    return with_struct_fields(
        docs,
        text_udf(
            lambda texts: list(map(deduplicate, texts.to_pylist())), _RESULT_SCHEMA
        )("text"),
    )


def _find_spans_within_parts(passages: DataFrame, min_words: int) -> DataFrame:
    """Find the `spans` repeated within each `part` of a shard, keyed by passage `digest`."""

    def find_spans(rows: list[dict]) -> Iterator[dict]:
        automaton = _build_automaton(rows)
        for row in rows:
            if spans := automaton.repeated_spans(row["passage"].split(" "), min_words):
                yield {"digest": row["digest"], "spans": spans}

    parts = passages.select("shard", "part", "passage", "copies", "digest")
    return map_groups(
        parts, ["shard", "part"], find_spans, f"digest binary, spans {_SPANS_TYPE}"
    )


def _find_spans_across_parts(passages: DataFrame, min_words: int) -> DataFrame:
    """Find the `spans` of windows that are unique within their part but also occur in another part.

    Windows are first aggregated per part, so even a window present in every passage does not cause skew.
    """
    window_digest = unhex(
        md5(array_join(F.slice("words", col("start") + 1, min_words), " "))
    )
    span = struct("first.start", (col("first.start") + min_words).alias("stop"))
    return (
        passages.withColumn("words", split("passage", " "))
        .withColumn("start", explode(sequence(lit(0), col("n_words") - min_words)))
        .groupBy("part", window_digest.alias("window"))
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("digest", "start")).alias("first"),
        )
        .withColumn("n_parts", count("*").over(Window.partitionBy("window")))
        .filter((col("copies") == 1) & (col("n_parts") > 1))
        .groupBy("first.digest")
        .agg(collect_list(span).alias("spans"))
    )


def _find_repeated_spans(
    candidates: DataFrame, passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Find the repeated `spans` per document `key`, splitting shards too large for one automaton into parts."""
    part_counts = passages.groupBy("shard").agg(
        ceil(F.sum("n_words") / shard_words).alias("n_parts")
    )
    oversized_shards = stored(part_counts.filter(col("n_parts") > 1))
    partitioned = passages.join(
        broadcast_if_small(oversized_shards), "shard", "left"
    ).withColumns(
        {
            "part": zeroifnull(pmod(xxhash64("passage"), "n_parts")),
            "digest": _passage_digest(),
        }
    )
    cross_part_spans = _find_spans_across_parts(
        partitioned.filter(isnotnull("n_parts")), min_words
    )
    document_span = struct(
        *[
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "stop")
        ]
    )
    return (
        candidates.select("key", "start", "digest")
        .join(
            _find_spans_within_parts(partitioned, min_words).unionByName(
                cross_part_spans
            ),
            "digest",
        )
        .withColumn("span", explode("spans"))
        .groupBy("key")
        .agg(collect_set(document_span).alias("spans"))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return [
        _remove_spans(text, ((span["start"], span["stop"]) for span in matches or ()))
        for text, matches in pairs
    ]


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_SPAN_WORDS,
    shard_words: int = 125_000,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Adds `kept_text`, `n_words`, `n_removed` and
    `removed_spans`, the maximal ranges of removed words (zero-based, with `stop` exclusive).

    If the reference set has at most `broadcast_words` words, its automata are broadcast. Otherwise, candidate
    passages are matched in the tasks that build the automata. Each automaton holds up to about `shard_words`
    words, at roughly 400 bytes per word. Both strategies give the same result.

    A null or empty text has no words and an empty `kept_text`. Every row is treated as a document, even if its id
    is null or duplicated, so duplicate rows count as repeats of each other. Empty input gives an empty result.
    """
    candidates = stored(_extract_candidate_passages(docs, min_words))
    passages = stored(
        candidates.groupBy("shard", "passage", "n_words").agg(
            count("*").alias("copies")
        )
    )
    reference_words = passages.agg(F.sum("n_words")).first()[0] or 0
    if reference_words <= broadcast_words:
        return _remove_spans_by_broadcast(
            docs, passages, max(math.ceil(reference_words / shard_words), 1), min_words
        )
    spans = stored(_find_repeated_spans(candidates, passages, min_words, shard_words))
    spans_col = unique_column_name(docs, "_found")
    with_spans = join_with_prefilter(docs, spans, spans_col)
    return with_struct_fields(
        with_spans,
        text_udf(_remove_spans_batch, _RESULT_SCHEMA)("text", col(spans_col)["spans"]),
    ).drop(spans_col)
