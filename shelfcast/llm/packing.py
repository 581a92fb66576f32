"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than a sequence."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.best_fit import Placement, best_fit_decreasing
from shelfcast.llm.tasks import binary_array, list_array, struct_array, text_udf
from shelfcast.llm.tokenizing import ENCODING_SLICE_BYTES, SharedTokenizer
from shelfcast.llm.words import ranges, prefix_sums
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import small_frame, stored

SEQUENCE_LENGTH = 2048
_PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
# Pieces of equal length are numbered in hash buckets: approximate minimum total bucket count and maximum bucket size.
_NUM_BUCKETS = 4096
_PIECES_PER_BUCKET = 100_000


def _tokenize_and_split(
    tokenizer: SharedTokenizer, capacity: int, end_id: int, texts: pa.Array
) -> pa.ListArray:
    ids, n_tokens = tokenizer.encoder().encode_ended(texts, end_id)
    n_pieces = -(-n_tokens // capacity)
    rows = np.repeat(np.arange(len(texts)), n_pieces)
    piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[rows] - piece_indices * capacity, capacity)
    packed_ids = binary_array(ids.astype("<u4", copy=False), prefix_sums(lengths))
    pieces = struct_array(
        piece=piece_indices,
        start=piece_indices * capacity,
        length=lengths,
        ids=packed_ids,
    )
    return list_array(pieces, rows, len(texts))


def split_into_pieces(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it every `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the document),
    `length`, and `ids` (little-endian uint32 token IDs). Null or empty text yields one piece containing only
    `end_id`. Every row is tokenized, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    split_udf = text_udf(
        partial(_tokenize_and_split, tokenizer, capacity, end_id),
        _PIECES_TYPE,
        ENCODING_SLICE_BYTES,
    )
    return docs.select("doc_id", inline(split_udf("text")))


def _number_pieces_by_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Return each piece as a `row` struct, with its `length` and its index `item` among pieces of that length.

    Frequent lengths are salted across buckets that are numbered separately, to avoid skewing a single task.
    """
    bucket_size = min(sum(counts.values()) // _NUM_BUCKETS + 1, _PIECES_PER_BUCKET)
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in counts.items()
    ]
    salted = (
        pieces.select(struct("*").alias("row"), "length", "doc_id", "piece")
        .join(
            broadcast(
                small_frame(
                    pieces.sparkSession, bucket_counts, "length bigint, lots bigint"
                )
            ),
            "length",
        )
        .withColumn("lot", pmod(xxhash64("doc_id", "piece"), "lots"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    offsets = stored(
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_offset.alias("earlier"))
    )
    # Break ties on the full row so that numbering is deterministic across task retries.
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "doc_id", "piece", "row"
    )
    item = col("earlier") + row_number().over(bucket_window) - 1
    return salted.join(broadcast_if_small(offsets), ["length", "lot"]).select(
        "row", "length", item.alias("item")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    The result matches a global best-fit decreasing packing, regardless of input partitioning. Only piece counts
    per length are collected and only run-level placements are broadcast; `capacity` bounds the size of both.
    Pieces of equal length are ordered by a hash of `doc_id` and `piece`, duplicate rows are placed separately,
    and empty input yields empty output. Additional columns are shuffled once.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements = small_frame(
        pieces.sparkSession, best_fit_decreasing(counts, capacity), schema
    )
    return (
        _number_pieces_by_length(pieces, counts)
        .join(broadcast(placements), "length")
        .withColumn("in_run", col("item") - col("first_item"))
        .filter((col("in_run") >= 0) & (col("in_run") < col("n_items")))
        .selectExpr(
            "row.*",
            "first_bin + in_run div per_bin AS sequence_id",
            "first_offset + in_run % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence, with `length`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
