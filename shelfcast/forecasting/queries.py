"""Forecast queries over the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.backtest import backtest_weekday_mean
from shelfcast.forecasting.lagged import LagForecast, default_origin
from shelfcast.forecasting.publishing import publish_forecast
from shelfcast.forecasting.smoothing import smooth_series
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import SALES
from shelfcast.sources.warehouse import Warehouse


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-family errors of the same-weekday mean baseline over the last four 14-day folds."""
    return backtest_weekday_mean(read_feed(spark, data_dir, SALES))


def series_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best smoothing factor and the one-step-ahead forecast per store and family."""
    return smooth_series(read_feed(spark, data_dir, SALES))


def lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last two weeks and forecast them from earlier sales, per store and family."""
    sales = read_feed(spark, data_dir, SALES)
    return LagForecast.fit(sales, default_origin(sales)).series()


def future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a forecast per active store and family for the two weeks after the latest sales date."""
    return publish_forecast(Warehouse.scratch(spark), read_feed(spark, data_dir, SALES))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `lag_forecast` with 80% prediction intervals for inventory planning."""
    sales = read_feed(spark, data_dir, SALES)
    return LagForecast.fit(sales, default_origin(sales)).intervals()


def hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciled forecasts of the last two weeks at series, store, family and chain level."""
    sales = read_feed(spark, data_dir, SALES)
    return LagForecast.fit(sales, default_origin(sales)).hierarchy()
