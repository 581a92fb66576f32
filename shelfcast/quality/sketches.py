"""Approximate statistics for the sales feed. Each takes one scan and shuffles only small sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from shelfcast.features.series import SERIES_KEYS
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.reshaping import stack_columns

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def monthly_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of finite sales per family and month.

    Each estimate is an observed value whose relative rank is within `rank_error` of the target quantile.
    """
    estimates = percentile_approx(
        "sales", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        sales.filter(isnotnull("family") & isnotnull("date") & is_finite("sales"))
        .groupBy("family", month_start("date").alias("month_start"))
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def monthly_coverage(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct ids, stores and series per month, plus the cumulative number of distinct series.

    HyperLogLog sketches are mergeable, so the cumulative count needs no second scan; the window processes one
    sketch per month. The standard error is about 0.8% at 14 bits.
    """
    series_hash = when(
        isnotnull("store_nbr") & isnotnull("family"), xxhash64(*SERIES_KEYS)
    )
    sketch_inputs = {
        "ids": col("id"),
        "stores": col("store_nbr"),
        "series": series_hash,
    }
    sketches = [
        hll_sketch_agg(column, precision_bits).alias(name)
        for name, column in sketch_inputs.items()
    ]
    return (
        sales.filter(isnotnull("date"))
        .groupBy(month_start("date").alias("month_start"))
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn(
            "series_to_date",
            hll_union_agg("series").over(Window.orderBy("month_start")),
        )
        .withColumns(
            {
                name: hll_sketch_estimate(name)
                for name in [*sketch_inputs, "series_to_date"]
            }
        )
    )


def hot_keys(df: DataFrame, columns: list[str], min_share: float = 0.01) -> DataFrame:
    """Find all values of `columns` that occur in at least `min_share` of the rows.

    False positives are possible, but none below half of `min_share`. A frequent-items sketch per column tracks
    a fixed number of candidates, and its frequency error is less than a tenth of `min_share`.
    """
    top_k = math.ceil(2 / min_share) + 1
    max_tracked = math.ceil(40 / min_share)
    sketches = [
        call_function("approx_top_k", col(name), lit(top_k), lit(max_tracked))
        for name in columns
    ]
    frequent_items = df.agg(
        count("*").alias("total_rows"),
        *[sketch.alias(name) for name, sketch in zip(columns, sketches, strict=True)],
    )
    item_cols = {
        name: col(name).cast("array<struct<key_value:string, estimated_rows:bigint>>")
        for name in columns
    }
    return (
        stack_columns(frequent_items, ["total_rows"], item_cols, "key_column", "items")
        .select("key_column", inline("items"), "total_rows")
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
        )
    )
