"""Tests that mostly null or duplicate document IDs cause neither incorrect results nor data skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5

from shelfcast.llm.decontamination import Decontamination, find_benchmark_items
from shelfcast.llm.jaccard_join import JaccardJoin, _Corpus, drop_near_duplicates
from shelfcast.llm.token_store import TokenStore
from tests.comparison import assert_rows
from tests.llm.corpora import random_words

TEXTS = [" ".join(random_words(seed, 60)) for seed in range(40)]


def test_keeps_distinct_texts_with_null_ids_and_colliding_hashes(spark, documents):
    df = spark.range(400_000).select(md5(col("id").cast("string")).alias("text"))
    collision = (
        df.groupBy(F.hash("text"))
        .agg(collect_list("text").alias("texts"))
        .filter("size(texts) > 1")
        .first()
    )
    rows = [(None, text) for text in collision.texts]
    assert_rows(drop_near_duplicates(documents(rows)), rows)


def test_shared_id_does_not_group_unrelated_texts(documents):
    rows = [(None, text + suffix) for text in TEXTS for suffix in ("", " more")]
    group_sizes_df = (
        _Corpus.of(documents(rows), JaccardJoin())
        .members.groupBy("group")
        .count()
        .select("count")
    )
    assert_rows(group_sizes_df, [(2,)] * len(TEXTS))


def test_encodes_duplicate_id_rows_across_partitions(
    spark, documents, byte_tokenizer, plain_ids, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = TokenStore.write(
        documents([(7, text) for text in TEXTS]),
        str(tmp_path / "store"),
        byte_tokenizer,
    )
    assert spark.read.parquet(store.folder).select("part").distinct().count() > 2
    expected = [len(plain_ids(byte_tokenizer, text)) + 1 for text in sorted(TEXTS)]
    assert [
        row.n_tokens for row in store.documents().orderBy("start").collect()
    ] == expected


@pytest.mark.parametrize("shared_id", [None, 7])
def test_matches_from_multiple_blocks_join_back_to_source_rows(
    documents, frame, shared_id
):
    items = TEXTS[:9]
    expected = [(item, [item_id]) for item_id, item in enumerate(items)] * 2
    expected += [
        (" ".join(items), list(range(len(items)))),
        (TEXTS[-1], []),
        (None, []),
    ]
    three_block_config = Decontamination(block_bytes=sum(map(len, items)) // 3 + 1)
    items_df = frame(enumerate(items), "item_id bigint, text string")
    result_df = find_benchmark_items(
        documents([(shared_id, text) for text, _ in expected]),
        items_df,
        three_block_config,
    )
    assert_rows(result_df.select("text", "quoted_items.item_id"), expected)
