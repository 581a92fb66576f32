"""Range-partition records into size-balanced shards with sampled splitters, using only DataFrame operations.

Records are sorted by (key, id). Splitters divide them into many more *ranges* than there are shards, each small
enough for one task. The exact range sizes then determine where each shard boundary falls within a range.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    floor,
    greatest,
    lag,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.session import stored

# Cap on the target number of ranges, which bounds the sample and broadcast sizes regardless of input size.
MAX_RANGES = 2**16
_MAX_RANGE_SIZE_FACTOR = 2


def _with_range(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add `range`, the number of splitters at or before the record's sort key `place`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at("splitters", index + step) <= col("place"), index + step
        ).otherwise(index)

    steps = lit(
        [2**power for power in reversed(range(splitters.count().bit_length() + 1))]
    )
    return (
        records.withColumn(
            "splitters", splitters.agg(sort_array(collect_list("place"))).scalar()
        )
        .withColumn("range", aggregate(steps, lit(0), advance))
        .drop("splitters")
    )


def _sample_splitters(
    ranged: DataFrame, range_size: float, samples_per_range: int, seed: int
) -> DataFrame:
    """Select splitters from a size-weighted sample to divide each input range into parts of about `range_size`."""
    stride = range_size / samples_per_range
    uniform = shiftrightunsigned(xxhash64("place", lit(seed)), 11) / 2.0**53
    # A record is sampled with probability size / stride, so its weight is one stride, or its own size if larger.
    weight = greatest("size", lit(stride))
    range_window = Window.partitionBy("range").orderBy("place")
    key = col("place.key")
    key_lower_bound = col("place").withField("id", when(lit(False), col("place.id")))
    is_hot_key = F.sum(weight).over(Window.partitionBy("range", key)) > range_size
    return (
        ranged.filter(uniform * stride < col("size"))
        .withColumn(
            "quantile", floor((F.sum(weight).over(range_window) - weight) / range_size)
        )
        .select(
            (col("quantile") > lag("quantile").over(range_window)).alias("begins_part"),
            when(is_hot_key, col("place")).otherwise(key_lower_bound).alias("place"),
        )
        .filter("begins_part")
        .select("place")
    )


def _split_into_ranges(
    records: DataFrame, range_size: float, samples_per_range: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized ranges until none can be divided; return the splitters and per-range `rows` and `bytes`."""
    splitters = stored(
        _sample_splitters(
            records.withColumn("range", lit(0)), range_size, samples_per_range, 0
        )
    )
    for seed in count(1):
        ranged = _with_range(records, splitters)
        aggregations = (
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
        )
        range_stats = stored(ranged.groupBy("range").agg(*aggregations))
        oversized = range_stats.filter(
            col("bytes") - col("largest") > _MAX_RANGE_SIZE_FACTOR * range_size
        )
        if oversized.isEmpty():
            break
        to_resample = ranged.join(broadcast(oversized), "range", "left_semi")
        new_splitters = stored(
            _sample_splitters(
                to_resample, range_size, samples_per_range, seed
            ).subtract(splitters)
        )
        if new_splitters.isEmpty():
            break
        splitters = splitters.union(new_splitters)
    return splitters, range_stats


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str,
    size: str,
    id_col: str = "doc_id",
    ranges_per_shard: int = 64,
    range_bytes: int = 2**28,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` (position within the shard), balancing shards by total `size`.

    Shards and slots are ordered by (`key`, `id_col`). Records with the same key share a shard unless they exceed
    one range: the smaller of the shard size divided by `ranges_per_shard`, and `range_bytes`. Such hot keys are
    split by ID, so a shard deviates from its target size by at most about two ranges plus one record.

    `df` is scanned several times, so materialize it first if it is expensive to compute. The result is independent
    of input partitioning. Null keys and IDs sort first, sizes that are null or below 1 count as 1, duplicate rows
    get consecutive slots, and empty input yields empty output.
    """
    records = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        struct(col(key).alias("key"), col(id_col).alias("id")).alias("place"),
        greatest(col(size).cast("bigint"), lit(1)).alias("size"),
    )
    total_size = records.agg(F.sum("size")).first()[0] or 1
    range_size = max(
        min(total_size / (n_shards * ranges_per_shard), range_bytes),
        total_size / MAX_RANGES,
    )
    splitters, range_stats = _split_into_ranges(
        records.drop("row"), range_size, samples_per_range
    )
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = {
        f"earlier_{name}": zeroifnull(F.sum(name).over(preceding_ranges))
        for name in ("rows", "bytes")
    }

    key_window = Window.partitionBy("range").orderBy("place.key")
    key_bytes = F.sum("size").over(Window.partitionBy("range", "place.key"))
    key_midpoint = col("earlier_bytes") + F.sum("size").over(key_window) - key_bytes / 2
    row_number = col("earlier_rows") + F.row_number().over(
        Window.partitionBy("range").orderBy("place", "size")
    )
    assigned = (
        _with_range(records, splitters)
        .repartition("range")
        .join(broadcast(range_stats.withColumns(range_offsets)), "range", "left")
        .select(
            "row",
            (key_midpoint * n_shards / total_size).cast("int").alias("shard"),
            row_number.alias("number"),
        )
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("number").alias("first_number"))
    slot = col("number") - col("first_number")
    return assigned.join(broadcast(shard_starts), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
