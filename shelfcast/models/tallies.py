"""Pre-aggregation of training rows, so trees can be fitted on aggregates instead of one vector per row.

A tree considers a fixed set of thresholds per predictor, so it can never separate rows that fall in the same bins:
those rows form a *cell*. Split gains and leaf values depend only on each cell's row count and mean label. The
aggregates therefore give the same tree as the raw rows, and their size stops growing once every cell is populated.
However, Spark's built-in forests bootstrap the rows of a cell as one unit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, shiftleft, shiftright

from shelfcast.functions.numbers import log_sales
from shelfcast.models.encoding import (
    CONTINUOUS_PREDICTORS,
    PREDICTORS,
    Axis,
    Encoding,
    Intervals,
)
from shelfcast.operators.indicators import level_counts
from shelfcast.session import small_splits, stored

_QUANTILES = 10_000
_KEY_BITS = 63


def _build_intervals(quantiles: Sequence[float], max_bins: int) -> Intervals:
    """Build up to `max_bins` bins of roughly equal frequency.

    Bin edges lie midway between the bins' representative values, matching Spark's split thresholds.
    """
    points, counts = np.unique(quantiles, return_counts=True)
    cum_counts, bin_values, first = np.cumsum(counts), [], 0
    while len(points) - first > max_bins - len(bin_values):
        offset = cum_counts[first] - counts[first]
        bin_size = (cum_counts[-1] - offset) / (max_bins - len(bin_values))
        middle, last = np.searchsorted(
            cum_counts, [offset + bin_size / 2, offset + bin_size]
        )
        bin_values.append(float(points[middle]))
        first = last + 1
    bin_values += points[first:].tolist()
    return Intervals(
        [(lower + upper) / 2 for lower, upper in pairwise(bin_values)], bin_values
    )


def quantile_grid(
    df: DataFrame, encoding: Encoding, max_bins: int
) -> dict[str, Intervals]:
    """Compute the bins of each continuous predictor from the exact quantiles of all rows."""
    numeric_df = df.select(
        *[encoding.number(name).alias(name) for name in CONTINUOUS_PREDICTORS]
    )
    counts = (
        level_counts(numeric_df, CONTINUOUS_PREDICTORS)
        .unpivot("count", None, "name", "value")
        .dropna()
    )
    # Window partitions stay small: one row per distinct oil price, promoted item count or transaction count.
    window = Window.partitionBy("name")
    cum_count = F.sum("count").over(window.orderBy("value"))
    step = F.sum("count").over(window) / _QUANTILES
    quantile_count = (
        F.round(cum_count / step) - F.round((cum_count - col("count")) / step)
    ).cast("int")
    quantiles = {name: [] for name in CONTINUOUS_PREDICTORS}
    for row in (
        counts.withColumn("hits", quantile_count).filter(col("hits") > 0).collect()
    ):
        quantiles[row.name] += [row.value] * row.hits
    return {
        name: _build_intervals(values, max_bins) for name, values in quantiles.items()
    }


def aggregate_cells(df: DataFrame, encoding: Encoding, max_bins: int) -> DataFrame:
    """Aggregate labelled rows by cell, returning the predictors, the row count as `weight` and the mean `label`."""
    grid = quantile_grid(df, encoding, max_bins)
    binned = encoding.with_cell(df, grid).select("cell.*", log_sales().alias("label"))
    with small_splits(df.sparkSession):
        return stored(
            binned.groupBy(PREDICTORS).agg(
                count("*").alias("weight"), avg("label").alias("label")
            )
        )


def aggregate_encoded_cells(
    df: DataFrame, encoding: Encoding, axes: Sequence[Axis], cells_per_partition: int
) -> DataFrame:
    """Aggregate like `aggregate_cells`, but return each cell's `codes` on `axes` instead of its predictors.

    The result is range-partitioned by code, with about `cells_per_partition` cells per partition. The codes are
    bit-packed into as few integers as possible, usually one, to reduce shuffle size.
    """
    keys, codes, free_bits = {}, [], 0
    for axis in axes:
        bits = max(axis.top.bit_length(), 1)
        if bits > free_bits:
            key, free_bits = f"key_{len(keys)}", _KEY_BITS
        free_bits -= bits
        keys[key] = shiftleft(axis.name, free_bits).bitwiseOR(keys.get(key, 0))
        codes.append(shiftright(key, free_bits).bitwiseAND((1 << bits) - 1).cast("int"))
    packed = encoding.coded(df, axes).withColumns(keys)
    with small_splits(df.sparkSession):
        cells = stored(
            packed.groupBy(*keys).agg(
                count("*").alias("weight"), avg("label").alias("label")
            ),
            "zstd",
        )
    partitioned = cells.repartitionByRange(
        math.ceil(cells.count() / cells_per_partition), *keys
    )
    return partitioned.select(array(*codes).alias("codes"), "weight", "label")
