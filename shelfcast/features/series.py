"""Daily sales time series per store and family, with lag and rolling-window features.

Rows are aggregated by day before any window is applied, so each window partition has at most one row
per calendar day, regardless of the store's input volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    row_number,
    stddev_samp,
    unix_date,
)

from shelfcast.functions.numbers import is_finite

SERIES_KEYS = ["store_nbr", "family"]


def filter_valid_series_rows(sales: DataFrame) -> DataFrame:
    """Keep rows with non-null series keys, a non-null date and finite sales."""
    has_keys = (
        col("store_nbr").isNotNull()
        & col("family").isNotNull()
        & col("date").isNotNull()
    )
    return sales.filter(has_keys & is_finite("sales"))


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per series and reported date.

    `sales` is the sum over `row_count` input rows. `promoted` flags whether any of them had a
    promotion, and `sold` whether any had positive sales.
    """
    return (
        filter_valid_series_rows(sales)
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            F.sum("sales").alias("sales"),
            count("*").alias("row_count"),
            bool_or(col("onpromotion") > 0).alias("promoted"),
            bool_or(col("sales") > 0).alias("sold"),
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("day")


def _daily_totals_with_day_index(sales: DataFrame) -> DataFrame:
    return compute_daily_totals(sales).withColumn("day", unix_date("date"))


def compute_sales_lags(
    sales: DataFrame, lags: Sequence[int] = (1, 7, 14, 28, 364)
) -> DataFrame:
    """Return daily totals with calendar-day lag features. A lag is null if that day is missing."""
    window = _series_window()
    return _daily_totals_with_day_index(sales).select(
        *SERIES_KEYS,
        "date",
        "sales",
        *[
            F.max("sales").over(window.rangeBetween(-lag, -lag)).alias(f"lag_{lag}")
            for lag in lags
        ],
        (col("day") - F.lag("day").over(window)).alias("days_since_previous"),
    )


def compute_rolling_statistics(sales: DataFrame) -> DataFrame:
    """Return daily totals with rolling statistics over the preceding 7 and 28 days.

    The current day is excluded to avoid target leakage. Missing days are ignored.
    """
    window_7d, window_28d = (
        _series_window().rangeBetween(-days, -1) for days in (7, 28)
    )
    return _daily_totals_with_day_index(sales).select(
        *SERIES_KEYS,
        "date",
        "sales",
        count("sales").over(window_7d).cast("int").alias("days_7"),
        avg("sales").over(window_7d).alias("mean_7"),
        count("sales").over(window_28d).cast("int").alias("days_28"),
        avg("sales").over(window_28d).alias("mean_28"),
        F.max("sales").over(window_28d).alias("max_28"),
        stddev_samp("sales").over(window_28d).alias("std_28"),
        count_if("promoted").over(window_28d).cast("int").alias("promo_days_28"),
    )


def find_sales_gaps(sales: DataFrame) -> DataFrame:
    """Find the gaps between selling days in each series, and count their reported and missing days."""
    window = _series_window()
    selling_days = (
        _daily_totals_with_day_index(sales)
        .withColumn("report_no", row_number().over(window))
        .filter("sold")
    )
    gaps = selling_days.select(
        *SERIES_KEYS,
        date_add(F.lag("date").over(window), 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (col("day") - F.lag("day").over(window) - 1).alias("gap_days"),
        (col("report_no") - F.lag("report_no").over(window) - 1).alias("reported_days"),
    )
    return gaps.filter(col("gap_days") > 0).withColumn(
        "missing_days", col("gap_days") - col("reported_days")
    )
