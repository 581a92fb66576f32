"""Exact-size random samples and splits. Each row gets a random key (`_ticket`), and the lowest keys are selected.

In `sample_rows` and `split_rows` the key is a 64-bit hash of the seed, the row's values and its index
among its duplicates. Duplicates are therefore sampled independently, and the result is deterministic
regardless of partitioning, input order or task retries.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    least,
    lit,
    rand,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.session import small_splits, stored

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

# The maximum number of rows one task generates or sorts, and the maximum sample size to broadcast.
ROWS_PER_TASK = 100_000
_BROADCAST_SAMPLE_LIMIT = 1_000_000
_COPIES_PER_RUN = 1000
_RANDOM_KEY_BITS = 64
_BITS_PER_PASS = 12


def _fingerprint(rows: DataFrame, namespace: str, seed: int) -> Column:
    # Spark's hash skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    return xxhash64(
        lit(f"{namespace}:{seed}"),
        *rows.columns,
        *[isnull(name) for name in rows.columns],
    )


def _count_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))


def _replicate_rows(row_counts: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row `_copies` times, indexed by `_copy`; large counts are split across tasks."""
    copies = col("_copies")
    chunk_start = col("_first")
    chunks = row_counts.filter(copies <= ROWS_PER_TASK).withColumn("_first", lit(1))
    if max_copies > ROWS_PER_TASK:
        chunk_starts = explode(sequence(lit(1), copies, lit(ROWS_PER_TASK)))
        skewed_chunks = row_counts.filter(copies > ROWS_PER_TASK).withColumn(
            "_first", chunk_starts
        )
        chunks = chunks.union(
            skewed_chunks.repartition(
                row_counts.sparkSession.sparkContext.defaultParallelism
            )
        )
    copy_indices = sequence(
        chunk_start, least(chunk_start + (ROWS_PER_TASK - 1), copies)
    )
    return chunks.withColumn("_copy", explode(copy_indices)).drop("_copies", "_first")


def _number_copies(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with `_copy`, each row's index among its duplicates, and the total row count.

    Duplicates are counted and regenerated rather than numbered by a window, which would send them all to one task.
    """
    with small_splits(rows.sparkSession):
        row_counts = stored(_count_copies(rows))
    total, max_copies = row_counts.agg(F.sum("_copies"), F.max("_copies")).first()
    return _replicate_rows(row_counts, max_copies or 0), total or 0


def _candidate_fraction(size: int, total: int) -> float:
    """Return the fraction of rows to keep for sorting, oversampled by ten standard deviations."""
    return (size + 10 * math.sqrt(size) + 100) / total


def sample_in_place(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are at most `size`.

    Random keys depend on row position, so little more than the sample survives the scan. The trade-off is that
    the sample is reproducible only for the same rows, partitioning and order. A single task sorts the
    candidates, so `size` should not exceed a few million.
    """
    total = rows.count()
    return (
        rows if total <= size else sample_by_random_key(rows, rand(seed), size, total)
    )


def sample_by_random_key(
    rows: DataFrame, random_key: Column, size: int, at_least: int
) -> DataFrame:
    """Return the `size` rows with the lowest `random_key`, which must be uniform between 0 and 1.

    `at_least` is a lower bound on the input row count.
    """
    candidates = rows.withColumn("_ticket", random_key).filter(
        col("_ticket") <= _candidate_fraction(size, max(at_least, 1))
    )
    return candidates.orderBy("_ticket").limit(size).drop("_ticket")


def repartition_by_value(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition rows evenly and deterministically, regardless of the input partitioning."""
    copies = col("_copies")
    chunk_start = col("_first")
    chunks = _count_copies(rows).withColumn(
        "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_RUN)))
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_RUN - 1), copies)
    )
    repartitioned_df = chunks.repartition(n_partitions, *rows.columns, chunk_start)
    return repartitioned_df.withColumn("_copy", explode(copy_indices)).select(
        rows.columns
    )


def sample_rows(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample like `sample_in_place`, but independently of partitioning and row order.

    Sampling shuffles only eight-byte fingerprints; a second scan retrieves the selected rows.
    """
    fingerprint = _fingerprint(rows, "sample", seed).alias("_fingerprint")
    candidates, total = _number_copies(rows.select(fingerprint))
    if total <= size:
        return rows
    key_threshold = (_candidate_fraction(size, total) - 0.5) * 2.0**_RANDOM_KEY_BITS
    sampled_fingerprints = (
        candidates.withColumn("_ticket", xxhash64("_fingerprint", "_copy"))
        .filter(col("_ticket") <= key_threshold)
        .orderBy("_ticket")
        .limit(size)
    )
    sampled_counts = _count_copies(sampled_fingerprints.select("_fingerprint"))
    if size <= _BROADCAST_SAMPLE_LIMIT:
        sampled_counts = broadcast(sampled_counts)
    matched_df = rows.select("*", fingerprint).join(sampled_counts, "_fingerprint")
    deduplicated_df = matched_df.groupBy("_fingerprint", "_copies").agg(
        F.min(struct(*rows.columns)).alias("_row")
    )
    return _replicate_rows(deduplicated_df, size).select("_row.*")


def _random_key_at_rank(keyed_df: DataFrame, total: int, rank: int) -> int:
    """Return the `rank`-th lowest of `total` random keys, using radix selection on their leading bits."""
    shift = _RANDOM_KEY_BITS
    while total > ROWS_PER_TASK:
        shift -= _BITS_PER_PASS
        leading_bits = shiftright("_ticket", shift)
        for prefix, count in sorted(keyed_df.groupBy(leading_bits).count().collect()):
            if rank <= count:
                keyed_df = keyed_df.filter(leading_bits == prefix)
                total = count
                break
            rank -= count
    return (
        keyed_df.select("_ticket")
        .orderBy("_ticket")
        .limit(rank)
        .agg(F.max("_ticket"))
        .first()[0]
    )


def split_rows(rows: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Add a `split` column: 'test' for exactly ceil(N * test_share) random rows and 'train' for the rest."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    # Pack into a struct: grouping by the columns would reuse an upstream join's partitioning and its hot-key skew.
    packed_df = rows.select(
        struct(*rows.columns).alias("_row"),
        _fingerprint(rows, "split", seed).alias("_fingerprint"),
    )
    numbered_df, total = _number_copies(packed_df)
    keyed_df = numbered_df.withColumn("_ticket", xxhash64("_fingerprint", "_copy"))
    n_test = math.ceil(total * Fraction(str(test_share)))
    log.info(
        "Split %d rows into %d for training and %d for testing",
        total,
        total - n_test,
        n_test,
    )
    is_test = (
        col("_ticket") <= _random_key_at_rank(keyed_df, total, n_test)
        if n_test
        else lit(False)
    )
    return keyed_df.select(
        "_row.*", when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def filter_split(split_df: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named split from the output of `split_rows`."""
    return split_df.filter(col("split") == name).drop("split")
