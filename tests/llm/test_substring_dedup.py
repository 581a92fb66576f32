"""Tests for repeated span removal against a brute-force count of every sliding window."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.substring_dedup import remove_repeated_spans
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    apply_random_edits,
    edge_case_documents,
    random_words,
    with_clashing_columns,
    split_words,
)

PLANS = {
    "broadcast": {"shard_words": 3000},
    "in shards": {"broadcast_words": -1},
    "crowded shards": {"broadcast_words": -1, "shard_words": 150},
}


def reference_dedup(rows, length):
    texts = [split_words(text) for _, text in rows]
    windows_by_doc = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), words, windows in zip(rows, texts, windows_by_doc, strict=True):
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(length)
        }
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def corpus():
    rng = Random(1)
    passage = random_words(1, 50)
    original = random_words(2, 150)
    texts = [
        random_words(100 + n, n % 40) + passage + random_words(300 + n, n % 7)
        for n in range(90)
    ]
    texts += [apply_random_edits(original, n % 4, rng) for n in range(12)]
    texts += [
        random_words(3, 35),
        random_words(3, 35) + ["more"],
        random_words(4, 34),
        random_words(4, 34),
        random_words(5, 40) * 2,
        random_words(6, 3) * 13,
    ]
    texts += [rng.choices("ab", [12, 1], k=120) for _ in range(8)]
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + edge_case_documents()


def assert_matches_reference(df, rows, length):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.kept_text)))
        for row in df.collect()
    ]
    assert Counter(actual) == Counter(reference_dedup(rows, length))


@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abc", max_size=15),
)
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, text):
    def count_matches(substring):
        return sum(
            copies
            for words, copies in passages
            for i in range(len(words))
            if words.startswith(substring, i)
        )

    expected = [
        sum(count_matches(text[start:stop]) > 1 for start in range(stop))
        for stop in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


@pytest.mark.parametrize("plan", PLANS)
def test_every_plan_removes_only_repeated_windows(documents, plan):
    result_df = remove_repeated_spans(
        with_clashing_columns(documents(corpus())), **PLANS[plan]
    )
    assert_matches_reference(result_df, corpus(), 35)
    assert_clashing_columns_survive(result_df)


@pytest.mark.parametrize("length", [1, 4])
def test_short_windows_match_reference(documents, length):
    rng = Random(length)
    rows = [
        (n, " ".join(rng.choices(random_words(0, 600 // length**3), k=n)))
        for n in range(40)
    ]
    assert_matches_reference(
        remove_repeated_spans(documents(rows), length, broadcast_words=0), rows, length
    )


def test_preserves_whitespace_in_remaining_text(documents):
    result_df = remove_repeated_spans(
        documents([(1, " Title\n\na b  c\nend\t."), (2, "a b c")]), min_words=3
    )
    row = result_df.filter("doc_id = 1").first()
    assert (row.kept_text, row.removed_spans) == (" Title\n\nend\t.", [(1, 4)])


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_spans(documents([])).collect() == []
