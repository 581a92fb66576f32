"""Tests for bin packing against an item-by-item reference, and for round-tripping token IDs through sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.llm.best_fit import best_fit_decreasing
from shelfcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)


def reference_bin_loads(lengths, capacity):
    """Return the sorted bin loads from best-fit decreasing, placing one item at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def gapless_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 25)), st.integers(16, 33))
@settings(deadline=None, database=None)
def test_run_placement_matches_item_by_item_reference(counts, capacity):
    runs = list(best_fit_decreasing(counts, capacity))
    items = [(run, item) for run in runs for item in range(run.n_items)]
    placements = [
        (
            r.first_bin + n // r.per_bin,
            r.first_offset + n % r.per_bin * r.length,
            r.length,
        )
        for r, n in items
    ]
    assert gapless_loads(placements) == reference_bin_loads(
        Counter(counts).elements(), capacity
    )
    item_keys = sorted((run.length, run.first_item + item) for run, item in items)
    assert item_keys == sorted(
        (length, i) for length, count in counts.items() for i in range(count)
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_item_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(best_fit_decreasing({length: 1}, 8))


def test_tokens_round_trip_through_packed_sequences(
    documents, word_tokenizer, plain_ids
):
    rows = (
        [(n, " ".join(random_words(n, n))) for n in range(60)]
        + [(70, "a " * 63), (71, "a " * 64)]
        + edge_case_documents()
    )
    pieces_df = split_into_pieces(
        with_clashing_columns(documents(rows)), word_tokenizer, 64
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df).withColumn("offset", lit("old")), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in pieces
    ]
    tokenized = [
        (doc_id, [*plain_ids(word_tokenizer, text), 0]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, i // 64, i, *ids[i : i + 64])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 64)
    ]
    assert Counter(actual) == Counter(expected)
    loads = gapless_loads((row.sequence_id, row.offset, row.length) for row in pieces)
    assert loads == reference_bin_loads([row.length for row in pieces], 64)
    assert_clashing_columns_survive(packed_df)


def test_packing_skewed_lengths_is_balanced_and_independent_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, id % 50 + 1, 7) AS length"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert_rows(pack_pieces(pieces_df.repartition(7), 50), packed_df)
    assert (
        max(
            size
            for _, size in packed_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_empty_input_returns_no_rows(documents, word_tokenizer):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(documents([]), word_tokenizer))
        ).collect()
        == []
    )
