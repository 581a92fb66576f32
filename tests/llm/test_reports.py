"""Tests for the reports on a realistic corpus against reference SQL or plain Python implementations."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.reference_sql import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    REPEATED_SPAN_REMOVAL_SQL,
)
from tests.comparison import assert_matches_sql, assert_rows

STATEMENTS = {
    queries.repeated_span_removal: REPEATED_SPAN_REMOVAL_SQL,
    queries.near_duplicate_components: NEAR_DUPLICATE_COMPONENTS_SQL,
}
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


@pytest.fixture(scope="module")
def texts(spark, small_archive):
    return sorted(
        queries.read_table(spark, small_archive).select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("report", STATEMENTS)
def test_report_matches_reference_sql(spark, small_archive, report):
    assert_matches_sql(report(spark, small_archive), STATEMENTS[report], small_archive)


def test_secret_counts_and_span_hashes_match_reference(spark, small_archive, texts):
    expected = []
    for doc_id, text in texts:
        spans = [
            (kind, *m.span())
            for kind, pattern, n in SECRETS
            for m in re.finditer(pattern, text)
            if len(m[1]) >= n
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [serialized_spans.count(kind) for kind, _, _ in SECRETS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(queries.secret_spans(spark, small_archive).drop("spans"), expected)


def test_assignment_span_starts_at_key_name(spark, documents, tmp_path):
    # The password is fake test data.
    documents([(1, "\u00e9 Password = 'abcdef'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [row] = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row[1:5] == (1, 0, 0, hashlib.sha256(b"assign:2:20").hexdigest())


def test_stored_token_checksums_match_tokenized_texts(
    spark, small_archive, texts, byte_tokenizer, plain_ids
):
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*plain_ids(byte_tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_store_round_trip(spark, small_archive), expected)
