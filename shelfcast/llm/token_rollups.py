"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so a corpus update only requires counting tokens in the affected documents.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from shelfcast.llm.tasks import text_udf
from shelfcast.llm.tokenizing import ENCODING_SLICE_BYTES, SharedTokenizer
from shelfcast.session import matching_paths, small_frame

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{measure} bigint" for measure in MEASURES)]
)
_BATCH_ID = r"[\w.-]+"
_VERSION = re.compile(
    rf"(?P<folder>.*/\d{{10}}-(?P<batch_id>{_BATCH_ID})-[0-9a-f]{{32}})/_SUCCESS"
)


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return one row per document with its `doc_id`, `KEYS` and `MEASURES`. No special tokens are added.

    A null or empty text counts as a document with 0 tokens. Duplicate rows are all counted; other columns are ignored.
    """
    token_count_udf = text_udf(
        lambda texts: pc.list_value_length(tokenizer.encoder().encode(texts)),
        "bigint",
        ENCODING_SLICE_BYTES,
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer_version"),
        lit(1).cast("bigint").alias("n_docs"),
        token_count_udf("text").alias("n_tokens"),
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given their `count_tokens` rows."""
    return counts.select(*KEYS, *MEASURES)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the counts they were inserted with."""
    return counts.select(
        *KEYS, *[(-col(measure)).alias(measure) for measure in MEASURES]
    )


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose text, source, language or tokenizer has changed."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenRollup:
    """Token totals stored in `folder`, with one version per committed batch. Concurrent writers are not supported.

    Each version is written to its own folder and becomes visible only once Spark writes the `_SUCCESS` marker, so
    readers never see a partial batch and an interrupted commit can be retried. Versions are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _versions(self) -> dict[str, str]:
        markers = matching_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        return {
            version["batch_id"]: version["folder"]
            for version in map(_VERSION.fullmatch, markers)
            if version
        }

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._versions())

    def totals(self, after_batch: str | int | None = None) -> DataFrame:
        """Return the latest `MEASURES` by `KEYS`, or those as of `after_batch`. Null keys form their own groups."""
        versions = self._versions()
        paths = (
            list(versions.values())[-1:]
            if after_batch is None
            else [versions[str(after_batch)]]
        )
        return (
            self.spark.read.schema(_SCHEMA).parquet(*paths)
            if paths
            else small_frame(self.spark, [], _SCHEMA)
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of deltas idempotently. Return True if applied, or False if its id was already committed.

        Suitable for `foreachBatch`. Batches may arrive out of order, so a total can be temporarily negative when a
        delete precedes its insert. Groups whose measures are all 0 are dropped; an empty batch only records its id.
        """
        if not re.fullmatch(_BATCH_ID, str(batch_id)):
            raise ValueError(
                f"a batch id has only letters, digits and '_.-', unlike {batch_id!r}"
            )
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        totals = (
            deltas.select(*KEYS, *MEASURES)
            .unionByName(self.totals())
            .groupBy(*[col(key).cast("string").alias(key) for key in KEYS])
            .agg(*[zeroifnull(F.sum(measure)).alias(measure) for measure in MEASURES])
            .filter(" OR ".join(f"{measure} != 0" for measure in MEASURES))
        )
        version_path = (
            f"{self.folder}/{len(committed_ids):010d}-{batch_id}-{uuid.uuid4().hex}"
        )
        totals.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_path)
        return True
