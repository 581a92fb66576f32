"""Tests for benchmark contamination detection, using item-to-document edit distance as the reference."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.cgk import min_substring_edit_distance
from shelfcast.llm.decontamination import (
    BenchmarkIndex,
    Decontamination,
    drop_contaminated,
    find_benchmark_items,
)
from shelfcast.llm.queries import benchmark_contamination, read_table
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    apply_random_edits,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)

BENCHMARK = "item_id bigint, text string"
SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_symbol in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(SYMBOLS, SYMBOLS)
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert min_substring_edit_distance(item, text) == reference_edit_distance(
        item, text
    )


@pytest.mark.parametrize(
    "lengths", [range(10, 20), range(20, 70, 5), range(70, 300, 23)], ids=str
)
def test_meets_target_recall_at_max_allowed_edits(lengths):
    rng, vocabulary = Random(1), random_words(0, 300)
    items = [rng.choices(vocabulary, k=length) for length in lengths]
    index = BenchmarkIndex(
        list(range(10)), pa.array(map(" ".join, items)), Decontamination()
    )
    texts = [
        rng.choices(vocabulary, k=n % 3 * 9)
        + apply_random_edits(item, len(item) // 10, rng)
        + vocabulary[: n % 4 * 9]
        for n, item in enumerate(items * 30)
    ]
    actual = index.matches(pa.array(map(" ".join, texts)))
    expected = [
        [(n % 10, min_substring_edit_distance(items[n % 10], text))]
        for n, text in enumerate(texts)
    ]
    assert all(
        matches in ([], expected_matches)
        for matches, expected_matches in zip(actual, expected, strict=True)
    )
    assert sum(map(len, actual)) >= 0.96 * len(texts)


@pytest.mark.parametrize("block_bytes", [10_000, 150])
def test_flags_and_drops_only_contaminated_documents(documents, frame, block_bytes):
    first = random_words(1, 20)
    second = random_words(2, 31)
    items = [
        (1, " ".join(first)),
        (1, " ".join(first)),
        (None, " ".join(second)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    matches_by_text = {
        " ".join(random_words(3, 5000) + first + random_words(4, 30) + first): [(1, 0)],
        "“" + ",\n".join(first).upper() + "”": [(1, 0)],
        " ".join(second + first[:18] + ["other", "words"]): [(None, 0), (1, 2)],
        " ".join(first[:17] + ["three", "other", "words"]): [],
        " ".join(first[:10]): [],
        " ".join(first[10:]): [],
        " ".join(reversed(first)): [],
    }
    rows = list(enumerate(matches_by_text)) + edge_case_documents()
    docs = documents(rows, 1)
    benchmark = frame(items, BENCHMARK)
    config = Decontamination(block_bytes=block_bytes)
    assert_rows(
        find_benchmark_items(docs, benchmark, config),
        make_docs(frame, rows, matches_by_text),
    )
    clean_df = drop_contaminated(with_clashing_columns(docs), benchmark, config)
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not matches_by_text.get(row[1])],
    )
    assert_clashing_columns_survive(clean_df)


def make_docs(frame, rows, matches_by_text):
    rows_with_matches = [
        (doc_id, text, matches_by_text.get(text, [])) for doc_id, text in rows
    ]
    return frame(
        rows_with_matches,
        "doc_id bigint, text string, quoted array<struct<item_id: bigint, edits: int>>",
    )


def test_empty_inputs_return_no_matches(documents, frame):
    assert_rows(
        find_benchmark_items(documents([(1, "a")]), frame([], BENCHMARK)),
        [(1, "a", [])],
    )
    assert (
        find_benchmark_items(
            documents([]), frame([(1, " ".join(random_words(1, 9)))], BENCHMARK)
        ).collect()
        == []
    )


def test_filter_evaluates_udf_once_without_shuffle(frame):
    plan = physical_plan(
        drop_contaminated(frame([["a"]], "text string"), frame([(1, "a b")], BENCHMARK))
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_reports_all_benchmark_items_in_realistic_corpus(spark, small_archive):
    items, docs = (
        read_table(spark, small_archive, table).collect()
        for table in ("benchmark", "documents")
    )
    expected = [
        (doc.doc_id, [item.item_id for item in sorted(items) if item.text in doc.text])
        for doc in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        benchmark_contamination(spark, small_archive).select("doc_id", "item_ids"),
        expected,
    )
