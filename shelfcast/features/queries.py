"""Feature table queries over the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.features import holidays, oil, receipts, series
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import HOLIDAYS, OIL, SALES, STORES, TRANSACTIONS


def oil_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill oil prices, and include the result of each fill direction."""
    return oil.build_fill_report(read_feed(spark, data_dir, OIL))


def oil_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with the latest oil price as of its date, including weekends."""
    sales = read_feed(spark, data_dir, SALES).select(
        "id", "date", "store_nbr", "family"
    )
    return oil.with_latest_price(sales, read_feed(spark, data_dir, OIL))


def transactions_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled receipt counts per store and day, including days the mart would report as 0."""
    return receipts.fill_receipt_gaps(read_feed(spark, data_dir, TRANSACTIONS))


def store_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's national, regional and local holidays."""
    return holidays.build_store_calendar(
        read_feed(spark, data_dir, STORES), read_feed(spark, data_dir, HOLIDAYS)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store and family with lags of 1, 7, 14, 28 and 364 days."""
    return series.compute_sales_lags(read_feed(spark, data_dir, SALES))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store and family with rolling statistics over the preceding 7 and 28 days."""
    return series.compute_rolling_statistics(read_feed(spark, data_dir, SALES))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no sales for each store and family."""
    return series.find_sales_gaps(read_feed(spark, data_dir, SALES))
