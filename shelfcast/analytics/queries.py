"""Sales analytics queries over the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics import demand, effects, hierarchy, segments
from shelfcast.features.mart import mart_of_archive
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import SALES, STORES, TRANSACTIONS


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's promotion lift, measured against a per-store baseline."""
    return effects.compute_promotion_lift(read_feed(spark, data_dir, SALES))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's sales on national, regional and local holidays with non-holiday sales."""
    return effects.compute_holiday_effect(mart_of_archive(spark, data_dir))


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's sales seasonality by weekday, month and year."""
    return effects.compute_seasonal_indices(read_feed(spark, data_dir, SALES))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate promotions, receipts, oil price and holidays with each family's log sales."""
    return effects.compute_target_correlations(mart_of_archive(spark, data_dir))


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for the chain and each state, city and store, with prior-year sales."""
    return hierarchy.build_monthly_rollup(
        read_feed(spark, data_dir, SALES), read_feed(spark, data_dir, STORES)
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by their weekly receipt profiles."""
    return segments.segment_profiles(
        segments.build_weekly_profiles(read_feed(spark, data_dir, TRANSACTIONS))
    )


def adjusted_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand and the promotion effect, adjusted for the mix of reporting stores and families."""
    return demand.demand_index(read_feed(spark, data_dir, SALES))
