"""Data quality reports on the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.features.mart import mart_of_archive
from shelfcast.operators.profiling import profile_columns
from shelfcast.quality import joins, keys, labels, lateness, sketches, type_drift
from shelfcast.sources.archive import (
    read_deliveries,
    read_feed,
    read_feeds,
    read_raw_feed,
)
from shelfcast.sources.feeds import SALES, TRANSACTIONS


def mart_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales rows left unmatched by the mart's lookup joins, per store."""
    return joins.lookup_coverage(
        read_raw_feed(spark, data_dir, SALES), read_feeds(spark, data_dir)
    )


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out that gives the mart more rows than the sales feed, by store-day and lookup."""
    return joins.fanout(read_feeds(spark, data_dir))


def sales_transactions_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with transactions per store and day."""
    return joins.reconcile_receipts(
        read_feed(spark, data_dir, SALES), read_feed(spark, data_dir, TRANSACTIONS)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates of each feed's expected unique key and report whether the rows conflict."""
    return keys.audit_keys(read_feeds(spark, data_dir))


def mart_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every mart column, as a health check before training."""
    return profile_columns(mart_of_archive(spark, data_dir))


def promotion_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales file's `onpromotion` formats and how many promotions a standard load would lose."""
    return type_drift.promotion_formats(read_deliveries(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find family, location and locale labels that differ only in case, padding or Unicode form."""
    return labels.spelling_variants(read_feeds(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival delays, in days, for sales and transactions."""
    return lateness.lateness_profile(read_deliveries(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quantiles per family and month."""
    return sketches.monthly_quantiles(read_feed(spark, data_dir, SALES))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records, stores and series per month."""
    return sketches.monthly_coverage(read_feed(spark, data_dir, SALES))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stores, families and dates account for at least 1% of the sales rows."""
    return sketches.hot_keys(
        read_feed(spark, data_dir, SALES), ["store_nbr", "family", "date"]
    )
