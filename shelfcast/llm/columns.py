"""Helpers for adding results to a DataFrame that avoid column name collisions and tolerate null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Sentinel for a null doc_id, so that such rows can be joined and sort last.
NO_ID = 2**63 - 1
# Maximum number of 64-bit words in a row key bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**19


def row_key() -> Column:
    """Build a non-null key from a document's id and text hash. Duplicate rows share the same key.

    The text hash (`version`) has 64 bits because it alone distinguishes rows with null or duplicate ids.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NO_ID))
    return struct(doc_id.alias("doc"), xxhash64("text").alias("version"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column; the struct is computed once."""
    name = unique_column_name(df, "_fields")
    temp_df = df.withColumn(name, fields)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def prefilter_by_row_key(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `row_key` may be in `results.key` and rows whose key definitely isn't.

    Only the former need to be shuffled for a join. Keys are hashed into a bounded bitmap (a single-hash Bloom
    filter), so false positives increase with the number of keys, but there are no false negatives.
    """

    def get_bit_position(key: Column) -> tuple[Column, Column]:
        return pmod(xxhash64(key), lit(_BITMAP_WORDS)), shiftrightunsigned(
            xxhash64(key), 58
        ).cast("int")

    word_col = unique_column_name(docs, "_word")
    bits_col = unique_column_name(docs, "_bits")
    word_index, bit_index = get_bit_position(col("key"))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = broadcast(
        results.groupBy(word_index.alias(word_col)).agg(
            bit_or(bit_mask).alias(bits_col)
        )
    )
    word_index, bit_index = get_bit_position(row_key())
    is_set = (word_index == col(word_col)) & (bit_get(col(bits_col), bit_index) == 1)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def join_by_row_key(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left join `results` on `row_key`, adding the matching row as the struct `output_col` (null if unmatched)."""
    return docs.join(
        results.select(struct("*").alias(output_col)),
        row_key() == col(output_col)["key"],
        "left",
    )


def join_with_prefilter(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Apply `join_by_row_key`, shuffling only the documents that pass `prefilter_by_row_key`."""
    candidates, unmatched = prefilter_by_row_key(docs, results)
    return join_by_row_key(candidates, results, output_col).union(
        unmatched.withColumn(output_col, lit(None))
    )


def join_document_text(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document `text` to `results` by inner joining their `key` to the document's `row_key`."""
    return (
        prefilter_by_row_key(docs, results)[0]
        .select(row_key().alias("key"), "text")
        .join(results, "key")
    )
