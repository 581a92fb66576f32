"""Reports on a corpus: a folder with `documents.parquet`, and `benchmark.parquet` or `pages.parquet` where needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.jaccard_join import find_similar_documents
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.repetition import judge_quality
from shelfcast.llm.secret_scan import BASE_PATTERNS, find_secrets, fit_tagger_for
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.substring_dedup import remove_repeated_spans
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.tokenizing import SharedTokenizer
from shelfcast.session import scratch_folder, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 35-word spans repeated in the corpus, and hash the remaining words."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_spans(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir)
    return find_secrets(docs, fit_tagger_for(docs), whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    return find_benchmark_items(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("quoted_items") > 0).alias("contaminated"),
        size("quoted_items").cast("bigint").alias("n_items"),
        col("quoted_items.item_id").alias("item_ids"),
        array_min("quoted_items.edits").alias("fewest_edits"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 5-word shingle Jaccard >= 80%."""
    return find_similar_documents(read_table(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token training sequences, with a checksum of its token IDs."""
    pieces = split_into_pieces(
        read_table(spark, data_dir), SharedTokenizer.load(spark, WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the underlying signals."""
    scored = judge_quality(read_table(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(*leading, *scored.drop(*leading).columns)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of similar byte size; identical texts are adjacent.

    `law` names the balancing metric. `grown_shard` is always null because adding a shard would redistribute
    documents across all shards.
    """
    text = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(stored(records), N_SHARDS, key="text_hash", size="size")
    return assigned.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's location and a checksum of its token IDs."""
    tokenizer = SharedTokenizer.load(spark, BYTE_TOKENIZER)
    store = TokenStore.write(
        read_table(spark, data_dir), scratch_folder(spark, "tokens"), tokenizer
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")
