"""Tests for the corpus CLI. The credential and URLs are fake test data."""

import os

import pytest

from shelfcast.llm.cli import parse_arguments, run_command
from shelfcast.llm.queries import BYTE_TOKENIZER
from shelfcast.llm.token_rollups import TokenRollup
from shelfcast.llm.token_store import TokenStore
from tests.comparison import assert_rows
from tests.llm.corpora import random_words

FIRST, SECOND, SHARED, ITEM = (" ".join(random_words(seed, 60)) for seed in range(4))
TEXTS = [
    "short",
    f"{FIRST} {SHARED}",
    f"{FIRST} {SHARED}",
    f"{SHARED} {SECOND} token=MadeUp123456",
    ITEM,
]


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(name, source, *options):
        run_command(
            spark,
            parse_arguments(
                [name, *map(str, [tmp_path / source, tmp_path / name, *options])]
            ),
        )
        return str(tmp_path / name)

    return run_cli


def test_commands_chain_end_to_end(spark, frame, run, tmp_path):
    rows = [(doc_id, text, "web", "en") for doc_id, text in enumerate(TEXTS)]
    frame(rows, "doc_id bigint, text string, source string, lang string").write.parquet(
        str(tmp_path / "raw")
    )
    frame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark")
    )
    run("quality", "raw")
    run("dedup", "quality")
    run("spans", "dedup")
    run("decontaminate", "spans", "--benchmark", tmp_path / "benchmark")
    run("secrets", "decontaminate")
    sharded_df = spark.read.parquet(run("shard", "secrets", "--shards", 2))
    assert_rows(
        sharded_df.select("doc_id", "text", "shard"),
        [(1, f"{FIRST} ", 0), (3, f"{SECOND} token=[SECRET]", 1)],
    )

    tokenizer_args = "--tokenizer", os.path.join(
        os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER
    )
    [totals] = (
        TokenRollup(spark, run("count", "secrets", *tokenizer_args, "--batch", "first"))
        .totals()
        .collect()
    )
    [sequence] = spark.read.parquet(run("pack", "secrets", *tokenizer_args)).collect()
    stored_docs = (
        TokenStore(spark, run("store", "secrets", *tokenizer_args))
        .documents()
        .collect()
    )
    assert (
        totals.n_tokens + 2
        == sequence.length
        == sum(row.n_tokens for row in stored_docs)
    )


def test_urls_command_classifies_pages_using_labelled_data(spark, frame, run, tmp_path):
    rows = [
        ("http://casino.example.org/", True),
        ("http://recipes.example.org/", False),
    ]
    frame(rows, "url string, blocked boolean").write.parquet(str(tmp_path / "pages"))
    classified_df = spark.read.parquet(
        run("urls", "pages", "--labelled", tmp_path / "pages")
    )
    assert_rows(
        classified_df.select("blocked", "verdict"), [(True, "block"), (False, "allow")]
    )
