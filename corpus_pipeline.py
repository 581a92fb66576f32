"""Pipeline that turns raw documents into packed training sequences using the `shelfcast.llm` operators.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage but the
last preserves its input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from shelfcast.llm.columns import unique_column_name
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.queries import WORD_TOKENIZER, read_table
from shelfcast.llm.repetition import drop_low_quality
from shelfcast.llm.secret_scan import fit_tagger_for, mask_secrets
from shelfcast.llm.tokenizing import SharedTokenizer
from shelfcast.session import stored_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy. Null text counts as too short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and drop duplicate rows.

    Documents with no words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the corpus benchmark. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for modified texts. No rows are dropped, and null text stays null."""
    original_col = unique_column_name(docs, "_original")
    masked = mask_secrets(
        docs.withColumn(original_col, col("text")), fit_tagger_for(docs)
    )
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, their checksum and its position in a sequence.

    Null or empty text yields only the end token ID. `assemble_sequences` combines the pieces into one row per sequence.
    """
    pieces = split_into_pieces(docs, SharedTokenizer.load(spark, WORD_TOKENIZER))
    packed = pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is written to the cluster's shared directory and deleted once the next stage has written its own.
    """

    def run_stage(index: int) -> DataFrame:
        docs = (
            stored_result(partial(run_stage, index - 1))
            if index
            else read_table(spark, sf_dir)
        )
        _, stage = STAGES[index]
        return stage(spark, docs, sf_dir)

    return stored_result(partial(run_stage, len(STAGES) - 1))
