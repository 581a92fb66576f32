"""Tests for incrementally maintained token totals against a full recomputation."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfcast.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.comparison import assert_rows
from tests.llm.corpora import edge_case_documents, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string, lang string"
RETAINED_ROWS = [
    (*row, ["web", None][i % 2], ["en", "de", None][i % 3])
    for i, row in enumerate(edge_case_documents())
]
DRAFT = (1, "a first try", "web", "en")
FINAL = (1, "zweiter Versuch", "web", "de")
DELETED_ROW = (2, "gone", "mail", "fr")


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


@pytest.fixture
def counts(frame, byte_tokenizer):
    return lambda rows, tokenizer=byte_tokenizer: count_tokens(
        with_clashing_columns(frame(rows, SCHEMA)), tokenizer
    )


@pytest.fixture
def afresh(plain_ids, byte_tokenizer):
    def recompute_totals(rows, tokenizer=byte_tokenizer):
        groups = defaultdict(list)
        for _, text, *keys in rows:
            groups[*keys, tokenizer.version].append(
                (1, len(plain_ids(tokenizer, text)), len((text or "").encode()))
            )
        return [
            (*keys, *map(sum, zip(*measures, strict=True)))
            for keys, measures in groups.items()
        ]

    return recompute_totals


def test_totals_reflect_inserts_updates_and_deletes(
    rollup, counts, afresh, word_tokenizer
):
    rollup.commit(insert_deltas(counts([*RETAINED_ROWS, DRAFT, DELETED_ROW])), "load")
    rollup.commit(update_deltas(counts([DRAFT]), counts([FINAL])), "revise")
    rollup.commit(delete_deltas(counts([DELETED_ROW])), "delete")
    rollup.commit(insert_deltas(counts([FINAL], word_tokenizer)), "other-tokenizer")
    assert_rows(
        rollup.totals(),
        afresh([*RETAINED_ROWS, FINAL]) + afresh([FINAL], word_tokenizer),
    )
    assert_rows(rollup.totals("load"), afresh([*RETAINED_ROWS, DRAFT, DELETED_ROW]))


def test_commits_are_idempotent_and_order_independent(spark, rollup, counts, afresh):
    assert rollup.commit(delete_deltas(counts([DELETED_ROW])), 2)
    assert rollup.commit(insert_deltas(counts([FINAL, DELETED_ROW])), 1)
    assert not TokenRollup(spark, rollup.folder).commit(
        delete_deltas(counts([DELETED_ROW])), 2
    )
    assert rollup.batches() == ["2", "1"]
    assert_rows(rollup.totals(), afresh([FINAL]))


def test_incomplete_commit_is_ignored_and_can_be_retried(rollup, counts, afresh):
    rollup.commit(insert_deltas(counts([FINAL])), 1)
    no_marker_writer = rollup.totals().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{rollup.folder}/0000000001-2-{'0' * 32}")
    with pytest.raises(PySparkException):
        rollup.commit(
            insert_deltas(counts([DELETED_ROW])).withColumn(
                "n_docs", raise_error("lost").cast("bigint")
            ),
            2,
        )
    assert_rows(rollup.totals(), afresh([FINAL]))
    assert rollup.commit(insert_deltas(counts([DELETED_ROW])), 2)
    assert_rows(rollup.totals(), afresh([FINAL, DELETED_ROW]))


def test_commit_works_as_foreach_batch_sink(
    spark, frame, rollup, afresh, byte_tokenizer, tmp_path
):
    frame([DRAFT, DELETED_ROW], SCHEMA).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "docs")
    )
    stream_df = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "docs"))
    )
    writer = insert_deltas(
        count_tokens(stream_df, byte_tokenizer)
    ).writeStream.foreachBatch(rollup.commit)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert rollup.batches() == ["0", "1"]
    assert_rows(rollup.totals(), afresh([DRAFT, DELETED_ROW]))


def test_totals_are_empty_with_no_batches_or_empty_batch(rollup, counts):
    assert rollup.totals().collect() == []
    assert rollup.commit(insert_deltas(counts([])), "nothing")
    assert rollup.totals().collect() == []


def test_rejects_path_traversal_in_batch_id(rollup, counts):
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit(insert_deltas(counts([])), "../elsewhere")
