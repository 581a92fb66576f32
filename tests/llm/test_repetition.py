"""Tests for the quality rules against naive n-gram and line counts."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.repetition import QualityRules, drop_low_quality, judge_quality
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    edge_case_documents,
    random_words,
    with_clashing_columns,
    split_words,
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeated_positions(n, include_first):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_seen = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or i > first_seen[ngram])
        ]
        return {start + offset for start in starts for offset in range(n)}

    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(repeated_lines),
        len(find_repeated_positions(3, include_first=True)),
        sum(map(len, lines)),
        sum(map(len, repeated_lines)),
        *[
            sum(len(words[i]) for i in find_repeated_positions(n, include_first=False))
            for n in (3, 5, 7, 10)
        ],
    )


def test_signals_match_reference(documents):
    rng = Random(1)
    fragments = ["a ", "a ", "bé ", "bé ", "c|\n", "\n", " \n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + edge_case_documents()
    signals_df = judge_quality(documents(rows)).drop(
        "text", "broken_rule", "base_failed", "kept"
    )
    assert_rows(
        signals_df, [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    )


def test_rules_reject_low_quality_text_but_allow_heading_repeated_as_footer(documents):
    body, phrase, heading = (
        " ".join(random_words(seed, size)) for seed, size in ((1, 100), (2, 8), (3, 14))
    )
    expected = {
        body: (None, False, True),
        " ".join(random_words(1, 50)): (None, False, True),
        f"{heading}\n{body}\n{heading}": (None, False, True),
        " ".join(random_words(1, 49)): ("too_short", True, False),
        None: ("too_short", True, False),
        f"{body} {body}": ("repeated_words", True, False),
        body + f"\n{phrase}" * 8: ("repeated_lines", False, False),
        body + f" {phrase}" * 8: ("repeated_5grams", False, False),
        body.replace(" ", " | ", 20): ("symbols", False, False),
    }
    docs_df = documents(list(enumerate(expected)))
    verdicts_df = judge_quality(docs_df).select(
        "text", "broken_rule", "base_failed", "kept"
    )
    assert_rows(verdicts_df, [(text, *verdict) for text, verdict in expected.items()])
    assert_rows(drop_low_quality(docs_df), list(enumerate(expected))[:3])


def test_allows_repeated_word_fraction_up_to_half(documents):
    texts = [
        " ".join(random_words(1, 25) + random_words(2, n_unique) + random_words(1, 25))
        for n_unique in (50, 49)
    ]
    result_df = judge_quality(
        documents(list(enumerate(texts))), QualityRules(max_ngram_coverage={})
    )
    assert_rows(result_df.select("doc_id", "base_failed"), [(0, False), (1, True)])


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality])
def test_preserves_extra_columns_and_handles_empty_input(documents, operator):
    assert_clashing_columns_survive(
        operator(with_clashing_columns(documents(edge_case_documents())))
    )
    assert operator(documents([])).collect() == []


def test_overwrites_existing_signal_column(documents):
    assert (
        judge_quality(documents([(1, "a b")]).withColumn("n_words", lit("old")))
        .first()
        .n_words
        == 2
    )


def test_filter_evaluates_udf_once_without_shuffle(frame):
    plan = physical_plan(drop_low_quality(frame([["a"]], "text string")))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
