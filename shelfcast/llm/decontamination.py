"""Detect documents that contain an exact or approximate match of a benchmark item."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from shelfcast.llm.cgk import (
    UNKNOWN_WORD_ID,
    WindowIndex,
    min_substring_edit_distance,
    window_length,
)
from shelfcast.llm.columns import row_key, unique_column_name, join_with_prefilter
from shelfcast.llm.tasks import text_udf
from shelfcast.llm.words import Words
from shelfcast.session import stored

_PUNCTUATION = string.punctuation + "“”„‘’«»¿¡…–—"
_MATCHES = "array<struct<item_id: bigint, edits: int>>"


@dataclass(frozen=True)
class Decontamination:
    """Settings for benchmark decontamination.

    A document matches an item if it contains a span whose word-level edit distance from the item is at most
    `edit_percent` percent of the item's length.

    Words are lowercased and stripped of surrounding punctuation. Items shorter than `min_words` words are skipped
    because they would match by chance. Exact matches are always found, and matches at the maximum edit distance
    are found with a probability of about `recall`. Each LSH key has `samples` coordinates.

    The benchmark is broadcast in blocks of about `block_bytes` of text, with an index roughly 30 times that size.
    Each block costs one pass over the documents, and only the matches are materialized.
    """

    edit_percent: int = 10
    min_words: int = 8
    recall: float = 0.99
    samples: int = 4
    block_bytes: int = 2**21


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelled(pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION)))


class BenchmarkIndex:
    """An LSH index over a block of benchmark items, with one `WindowIndex` per window length."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, settings: Decontamination
    ):
        words = _normalize_words(texts)
        self._item_ids = item_ids
        self._alphabet = pc.unique(words.vocabulary)
        self._items = np.split(self._symbols(words), words.bounds[1:-1])
        self._max_edits = words.counts * settings.edit_percent // 100
        items_by_window = defaultdict(list)
        for item in np.flatnonzero(words.counts >= max(settings.min_words, 1)):
            items_by_window[window_length(len(self._items[item]))].append(item)
        build_index = partial(
            WindowIndex.for_recall, samples=settings.samples, recall=settings.recall
        )
        self._indexes = [
            (
                np.array(items),
                build_index(
                    [self._items[item] for item in items], self._max_edits[items]
                ),
            )
            for items in items_by_window.values()
        ]

    def _symbols(self, words: Words) -> np.ndarray:
        return (
            pc.add(pc.index_in(words.vocabulary, self._alphabet), 1)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy()
            .take(words.ids)
        )

    def _candidates(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return each (text, item) pair with an LSH collision, and its first and last colliding window offsets."""
        hits = defaultdict(list)
        for items, index in self._indexes:
            for starts, hit_indices, _ in index.collisions(symbols, bounds):
                starts, hit_indices = np.divmod(
                    np.unique(starts * len(items) + hit_indices), len(items)
                )
                rows = np.searchsorted(bounds, starts, side="right") - 1
                for row, item, start in zip(
                    rows.tolist(),
                    items[hit_indices].tolist(),
                    starts.tolist(),
                    strict=True,
                ):
                    hits[row, item].append(start)
        return (
            (row, item, min(starts), max(starts))
            for (row, item), starts in hits.items()
        )

    def matches(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """Return the (item id, exact edit distance) of the items that each text matches."""
        words = _normalize_words(texts)
        symbols = self._symbols(words)
        matches: list[list[tuple[int | None, int]]] = [[] for _ in range(len(texts))]
        for row, item, first, last in self._candidates(symbols, words.bounds):
            margin = 2 * len(self._items[item])
            context = symbols[
                max(first - margin, words.bounds[row]) : min(
                    last + margin, words.bounds[row + 1]
                )
            ]
            edits = min_substring_edit_distance(
                self._items[item].tolist(), context.tolist()
            )
            if edits <= self._max_edits[item]:
                matches[row].append((self._item_ids[item], edits))
        return matches


def _search(index: Broadcast, texts: pa.Array) -> list:
    return index.value.matches(texts)


def _matches_by_row_key(docs: DataFrame, matches: Column) -> DataFrame:
    """Return deduplicated (`key`, `matches`) rows for documents with at least one match."""
    # The explode stops Spark from evaluating the UDF twice, once for the filter and once for the projection.
    doc_matches = docs.select(
        row_key().alias("key"), explode(array(matches)).alias("matches")
    )
    return doc_matches.filter(size("matches") > 0).distinct()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: Decontamination = Decontamination(),
    name: str = "quoted_items",
) -> DataFrame:
    """Add the column `name`, listing the `item_id` and `edits` of each benchmark item found in the document.

    Every window of the full text is searched and every candidate is verified, so there are no false positives.
    With one block no documents are shuffled; with more, only those that may have matched in an earlier pass are.

    The list is sorted by item id, and is empty for null or empty text. Duplicate documents get the same list,
    duplicate items are listed once, and items without text match nothing. Ids may be null. An empty benchmark
    produces empty lists, and an empty `docs` produces no rows.
    """
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(n_bytes / settings.block_bytes)

    def search_block(block_id: int) -> Column:
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
            .toArrow()
            .sort_by("text")
        )
        index = BenchmarkIndex(
            block["item_id"].to_pylist(), block["text"].combine_chunks(), settings
        )
        return text_udf(
            partial(_search, docs.sparkSession.sparkContext.broadcast(index)), _MATCHES
        )("text")

    no_matches = array().cast(_MATCHES)
    if n_blocks <= 1:
        return docs.withColumn(
            name, sort_array(search_block(0) if n_blocks else no_matches)
        )
    # Search each block in a separate pass so that a task never holds more than one in memory.
    passes = [
        stored(_matches_by_row_key(docs, search_block(block_id)))
        for block_id in range(1, n_blocks)
    ]
    merged = (
        reduce(DataFrame.union, passes)
        .groupBy("key")
        .agg(flatten(collect_list("matches")).alias("matches"))
    )
    prior_col = unique_column_name(docs, f"_earlier_{name}")
    matches = concat(coalesce(col(prior_col)["matches"], no_matches), search_block(0))
    return (
        join_with_prefilter(docs, stored(merged), prior_col)
        .withColumn(name, sort_array(matches))
        .drop(prior_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Decontamination = Decontamination()
) -> DataFrame:
    """Drop documents in which `find_benchmark_items` finds a match, leaving all columns unchanged."""
    matches_col = unique_column_name(docs, "_quoted")
    return (
        find_benchmark_items(docs, benchmark, settings, matches_col)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )
