"""A tokenized corpus stored as wavelet matrices, with support for decoding, counting and searching.

A store is a folder of shards sorted by ascending `doc_id`. Each shard is one Zstandard-compressed file with
a single `SHARD_SCHEMA` record. Using Parquet lets Spark commit the files on any file system even when tasks
fail, and allows the metadata columns to be read without the bit planes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.tasks import binary_array, text_slices
from shelfcast.llm.tokenizing import ENCODING_SLICE_BYTES, SharedTokenizer
from shelfcast.llm.wavelet_matrix import BitPlane, WaveletMatrix
from shelfcast.llm.words import prefix_sums
from shelfcast.session import ship_library

# `part` is the partition id of the writing task, and `start_in_part` is the shard's token offset in that partition.
SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "planes array<binary>"
)
_POSITION_BATCH_SIZE = 2**16
# Rows with the same id are range-partitioned by a text prefix of this length, which preserves their sort order.
_SPLITTER_CHARS = 32


@dataclass(frozen=True)
class _Shard:
    """A shard at token offset `start` in the store. Document i begins at offset `bounds[i]` in the shard."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, record: pa.StructScalar) -> _Shard:
        planes = (
            BitPlane(plane.as_py(), record["n_tokens"].as_py())
            for plane in record["planes"]
        )
        bounds = prefix_sums(record["doc_tokens"].values.to_numpy())
        return cls(
            record["start"].as_py(),
            record["doc_ids"].values,
            bounds,
            WaveletMatrix(planes),
        )


def _encode_shard_batches(
    tokenizer: SharedTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, list, np.ndarray, np.ndarray]]]:
    """Encode documents and yield one list of (part, doc ids, token ids, tokens per document) slices per shard."""
    shard_slices, n_tokens = [], 0
    for batch in batches:
        for rows in text_slices(batch["text"], min(ENCODING_SLICE_BYTES, shard_tokens)):
            ids, doc_tokens = tokenizer.encoder().encode_ended(
                batch["text"][rows], end_id
            )
            shard_slices.append(
                (
                    batch["part"][0].as_py(),
                    batch["doc_id"][rows].to_pylist(),
                    ids,
                    doc_tokens,
                )
            )
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                yield shard_slices
                shard_slices, n_tokens = [], 0
    if shard_slices:
        yield shard_slices


def _iter_position_batches(positions: range) -> Iterator[np.ndarray]:
    for start in positions[::_POSITION_BATCH_SIZE]:
        yield np.arange(start, min(start + _POSITION_BATCH_SIZE, positions.stop))


class TokenStore:
    """A token store in `folder`. Positions are zero-based token offsets across all documents, including end ids."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: SharedTokenizer,
        end_id: int = 0,
        shard_tokens: int = 2**22,
    ) -> TokenStore:
        """Tokenize all documents, append `end_id` to each, and write them to `folder`. Fails if the folder exists.

        A shard is flushed once it reaches `shard_tokens` tokens, at about 20 bytes of task memory per token.
        Documents are never split. A null or empty text is encoded as just `end_id`. Null ids sort first, and rows with
        duplicate ids are all written, ordered by text. Other columns are ignored; empty input gives an empty store.
        """
        ship_library(docs.sparkSession)
        schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))
        encode_batches = partial(_encode_shard_batches, tokenizer, end_id, shard_tokens)

        def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            for shard_slices in encode_batches(batches):
                partition_ids, doc_ids, ids, doc_tokens = zip(
                    *shard_slices, strict=True
                )
                matrix = WaveletMatrix.of(np.concatenate(ids))
                planes = [plane.packed for plane in matrix.planes]
                record = (
                    partition_ids[0],
                    start,
                    matrix.length,
                    sum(doc_ids, []),
                    np.concatenate(doc_tokens),
                    planes,
                )
                yield pa.record_batch([[value] for value in record], schema)
                start += matrix.length

        sorted_docs = (
            docs.select(col("doc_id").cast("bigint"), "text")
            .repartitionByRange("doc_id", substring("text", 1, _SPLITTER_CHARS))
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", spark_partition_id())
        )
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": "1",
            "parquet.enable.dictionary": "false",
        }
        sorted_docs.mapInArrow(to_shards, SHARD_SCHEMA).write.options(
            **options
        ).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""

        def decode(shard: _Shard) -> Iterator[list]:
            ids = binary_array(shard.tokens.decoded().astype("<u4"), shard.bounds)
            yield [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                ids,
            ]

        return self._map(
            self._shards(),
            decode,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the `token_id` at each `position` in [`start`, `stop`), decoding only that range."""

        def read_tokens(shard: _Shard) -> Iterator[list]:
            for positions in _iter_position_batches(
                range(
                    max(start - shard.start, 0),
                    min(stop - shard.start, shard.tokens.length),
                )
            ):
                yield [shard.start + positions, shard.tokens.access(positions)]

        shards_in_range = self._shards().where(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        return self._map(
            shards_in_range, read_tokens, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each given `token_id`, using two rank queries per bit plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> Iterator[list]:
            yield [
                unique_ids,
                [
                    shard.tokens.rank(token_id, shard.tokens.length)
                    for token_id in unique_ids
                ],
            ]

        shard_counts = self._map(
            self._shards(), count_in_shard, "token_id bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `position`, `doc_id` and `offset` within the document for every occurrence of a token."""

        def find_in_shard(shard: _Shard) -> Iterator[list]:
            for ranks in _iter_position_batches(
                range(shard.tokens.rank(token_id, shard.tokens.length))
            ):
                positions = shard.tokens.select(token_id, ranks)
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield [
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        return self._map(
            self._shards(),
            find_in_shard,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _shards(self) -> DataFrame:
        """Read the shards and add their global `start` offset. The window and broadcast have one row per write task."""
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)
        sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        offsets = sizes.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("earlier"),
        )
        return shards.join(broadcast(offsets), "part").withColumn(
            "start", col("earlier") + col("start_in_part")
        )

    def _map(
        self,
        shards: DataFrame,
        func: Callable[[_Shard], Iterator[list]],
        output_schema: str,
    ) -> DataFrame:
        ship_library(self.spark)
        arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

        def apply_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in (
                record for batch in batches for record in batch.to_struct_array()
            ):
                for columns in func(_Shard.of(record)):
                    yield pa.record_batch(columns, arrow_schema)

        return shards.mapInArrow(apply_to_shards, output_schema)
