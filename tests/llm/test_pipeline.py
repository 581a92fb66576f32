"""Per-stage and end-to-end tests for the corpus pipeline. The credential in the test data is fake."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_clashing_columns_survive,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM, CLEAN, LONG, OTHER = (
    " ".join(random_words(seed, size))
    for seed, size in ((1, 20), (2, 120), (3, 900), (4, 60))
)
TEXTS = {
    1: "too short",
    2: "buy now " * 60,
    3: CLEAN,
    4: CLEAN,
    5: f"{CLEAN.upper()} with more",
    6: f"{' '.join(random_words(5, 60))} {ITEM}",
    7: f"{OTHER} password=MadeUp123456 end",
    8: LONG,
    9: None,
}
MASKED = f"{OTHER} password=[SECRET] end"


@pytest.fixture(scope="module")
def corpus(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    frame(rows, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    frame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_packed_tokens_reflect_all_stages(spark, corpus, word_tokenizer, plain_ids):
    expected = []
    for doc_id, text in {3: CLEAN, 7: MASKED, 8: LONG}.items():
        ids = np.array([*plain_ids(word_tokenizer, text), 0], "<u4")
        pieces = [
            ids[start : start + 2048].tobytes() for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, i, zlib.crc32(piece), piece) for i, piece in enumerate(pieces)
        ]
    assert_rows(
        corpus_pipeline.run(spark, corpus).select(
            "doc_id", "piece", "ids_crc32", "ids"
        ),
        expected,
    )


def test_redaction_updates_n_chars_only_for_modified_texts(spark, frame, corpus):
    docs_df = frame(
        [(7, TEXTS[7], None, None, 1), (3, CLEAN, None, None, None)], SCHEMA
    )
    expected = [(7, MASKED, None, None, len(MASKED)), (3, CLEAN, None, None, None)]
    assert_rows(corpus_pipeline.redact(spark, docs_df, corpus), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, frame, corpus, name, stage):
    docs_df = with_clashing_columns(
        frame([(*row, None, None, None) for row in edge_case_documents()], SCHEMA)
    )
    result_df = stage(spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert_clashing_columns_survive(result_df)


def test_every_stage_returns_no_rows_for_empty_input(spark, frame, corpus):
    docs_df = frame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, corpus).collect() == []
