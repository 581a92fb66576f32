"""Monitoring reports on the run log, model features and sales of the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.features.mart import mart_of_archive
from shelfcast.monitoring.anomalies import detect_anomalous_days
from shelfcast.monitoring.drift import monthly_drift
from shelfcast.monitoring.runs import check_run_log_integrity, metric_trend
from shelfcast.sources.archive import read_feed, read_importances, read_runs
from shelfcast.sources.feeds import SALES


def run_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every run has one complete set of feature importances and that no set is orphaned."""
    return check_run_log_integrity(
        read_runs(spark, data_dir), read_importances(spark, data_dir)
    )


def run_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's RMSE and hyperparameters, flagging degradation relative to recent runs."""
    return metric_trend(read_runs(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month distribution drift of each model feature."""
    return monthly_drift(mart_of_archive(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a store's sales of a family were outliers relative to the previous four weeks."""
    return detect_anomalous_days(read_feed(spark, data_dir, SALES))
