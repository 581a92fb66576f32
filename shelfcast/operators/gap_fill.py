"""Forward and backward filling of nulls in daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    isnull,
    last,
    lit,
)


def fill_gaps(
    value_col: str, date_col: str, partition_by: Sequence[str] = ()
) -> Column:
    """Forward-fill a series with one row per date, then backfill leading nulls with its first non-null value.

    A forward fill leaves only leading nulls, so one sort covers both directions. The result is null
    only if the entire series is null.
    """
    series_window = Window.partitionBy(*partition_by).orderBy(date_col)
    running = series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(
        last(value_col, ignorenulls=True).over(running),
        first(value_col, ignorenulls=True).over(unbounded),
    )


def fill_both_ways(
    df: DataFrame, value_col: str, date_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return each row's series keys, date and value, with its forward fill (`forward`) and backfill (`backward`).

    Dates may be duplicated or null. Null dates sort first, and ties are broken by value with nulls
    last, so the result is independent of input order. Only per-date aggregates are sorted, which bounds
    each task's work by the number of dates; rows with a non-null value aren't shuffled at all.
    """
    keys = [*partition_by, date_col]
    daily_stats = df.groupBy(*keys).agg(
        F.min(value_col).alias("_least"),
        F.max(value_col).alias("_greatest"),
        count_if(isnull(value_col)).alias("_gaps"),
    )
    window = Window.partitionBy(*partition_by)
    ffill_window = window.orderBy(asc_nulls_first(date_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes an unbounded-following frame for every row; reversing the sort keeps this linear.
    bfill_window = window.orderBy(desc_nulls_last(date_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fill_values = daily_stats.select(
        *keys,
        "_gaps",
        last("_greatest", ignorenulls=True).over(ffill_window).alias("forward"),
        last("_least", ignorenulls=True).over(bfill_window).alias("backward"),
    )
    nulls = array_repeat(
        lit(None).cast(df.schema[value_col].dataType), col("_gaps").cast("int")
    )
    null_rows = fill_values.select(
        *keys, explode(nulls).alias(value_col), "forward", "backward"
    )
    return null_rows.union(
        df.filter(isnotnull(value_col)).select(*keys, value_col, value_col, value_col)
    )
