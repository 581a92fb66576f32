"""Order-dependent operations on groups that are too large for one task.

A window function processes each group in a single task. These operators instead range-partition the rows
into blocks of roughly equal size, regardless of group. Only per-block aggregates go through a window over
the whole group, and each block is then processed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.operators.joins import join_null_safe
from shelfcast.session import materialize, small_splits

BLOCK = "_block"


def with_block_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `BLOCK`, a range partition id that is non-decreasing in `order_by` order.

    The result is materialized, because Spark resamples the range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def _block_offsets(blocks: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Sum `weight` per group and block (`_size`), over preceding blocks (`_offset`) and over the group (`_total`)."""
    window = Window.partitionBy(*keys)
    block_sizes = blocks.groupBy(*keys, BLOCK).agg(F.sum(weight).alias("_size"))
    return block_sizes.withColumns(
        {
            "_offset": F.sum("_size").over(window.orderBy(BLOCK)) - col("_size"),
            "_total": F.sum("_size").over(window),
        }
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 1-based position within its group as `output_col`, like `row_number`."""
    blocks = with_block_id(df, [*keys, *order_by])
    block_row_number = row_number().over(
        Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    )
    with_offsets = join_null_safe(
        blocks, _block_offsets(blocks, keys, lit(1)), [*keys, BLOCK]
    )
    return with_offsets.select(
        *df.columns, (col("_offset") + block_row_number).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of the non-null values per group, with one column per entry in `quantiles`.

    Quantile q is interpolated linearly at position q(n - 1) of the ascending values. Duplicate values
    are aggregated into counts first, and only blocks that contain a target position are sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    with small_splits(df.sparkSession):
        blocks = with_block_id(value_counts, [*keys, value_col])
    positions = {name: (col("_total") - 1) * q for name, q in quantiles.items()}
    target_positions = array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        ]
    )

    def range_contains(start_col: str, length_col: str, position: Column) -> Column:
        return (col(start_col) <= position) & (
            position < col(start_col) + col(length_col)
        )

    def interpolate(position: Column) -> Column:
        lower = F.max(
            when(range_contains("_before", "_rows", floor(position)), col(value_col))
        )
        upper = F.max(
            when(range_contains("_before", "_rows", ceil(position)), col(value_col))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    offsets = _block_offsets(blocks, keys, col("_rows"))
    target_blocks = offsets.filter(
        exists(
            target_positions,
            lambda position: range_contains("_offset", "_size", position),
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, BLOCK).orderBy(value_col)
    )
    return (
        join_null_safe(blocks, target_blocks, [*keys, BLOCK])
        .withColumn("_before", col("_offset") + cumulative_count - col("_rows"))
        .groupBy(*keys)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )
