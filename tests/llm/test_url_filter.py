"""Tests for URL parsing, rule precedence and the classifier's held-out accuracy. All URLs are synthetic."""

from random import Random

import pytest

from shelfcast.llm.url_filter import UrlClassifier, UrlRule, classify_urls
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    random_words,
    with_clashing_columns,
)

LABELLED = "url string, blocked boolean"
RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")]


def labelled(seed, size):
    """Generate labelled URLs with unique hosts. Blocked URLs have a spam keyword in the host or path."""
    rng = Random(seed)
    words = iter(random_words(seed, 2 * size))
    rows = []
    for host, path in zip(words, words, strict=True):
        host_suffix, path_prefix = rng.choice(
            [("", "")] * 3 + [("casino", ""), ("pills", ""), ("", "/jackpot")]
        )
        rows.append(
            (
                f"https://{host}{host_suffix}.example.org{path_prefix}/{path}",
                bool(host_suffix or path_prefix),
            )
        )
    return rows


@pytest.fixture(scope="module")
def classifier(frame):
    return UrlClassifier.fit(
        frame(
            [*labelled(1, 300), (None, True), ("https://a.example.org/", None)],
            LABELLED,
        )
    )


def test_classifies_unseen_hosts_by_ngrams(frame, classifier):
    predictions = classify_urls(frame(labelled(2, 500), LABELLED), classifier).collect()
    assert sum(row.blocked == (row.verdict == "block") for row in predictions) >= 490


def test_parses_urls_and_applies_longest_matching_rule(frame, classifier):
    expected = [
        (
            "http://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("a://net/\nb://c", "net", "/\nb://c", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://Élan.planet:80/#", "Élan.planet:80", "/", None, "allow"),
        (
            "https://bigcasino.example.org/x",
            "bigcasino.example.org",
            "/x",
            None,
            "block",
        ),
        ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/", "://")
        ],
    ]
    result_df = classify_urls(
        with_clashing_columns(frame([row[:1] for row in expected], "url string")),
        classifier,
        RULES,
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert_clashing_columns_survive(result_df)
    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython"} & set(
        physical_plan(result_df).split()
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, True], "block")]
)
def test_single_class_or_empty_training_set_gives_constant_verdict(
    frame, labels, verdict
):
    constant_classifier = UrlClassifier.fit(
        frame([("http://a.org/", label) for label in labels], LABELLED)
    )
    assert (
        classify_urls(frame([["http://b.com/c"]], "url string"), constant_classifier)
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(frame, classifier):
    assert classify_urls(frame([], "url string"), classifier, RULES).collect() == []
