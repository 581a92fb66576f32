"""Publish forecasts of future sales to a table partitioned by forecast origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.features.series import SERIES_KEYS
from shelfcast.forecasting.lagged import LagForecast, last_date
from shelfcast.sources.warehouse import Warehouse

FORECAST_TABLE = "sales_forecasts"


def publish_forecast(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write and return each active series' forecast for the two weeks after `origin`, the latest sales date.

    Only this origin's partition is overwritten. Earlier forecasts are retained for comparison with actuals.
    """
    origin = last_date(sales)
    predictions = LagForecast.fit(sales, origin).series()
    forecast = predictions.select(
        *SERIES_KEYS,
        "date",
        lit(origin).cast("date").alias("origin"),
        "horizon",
        "forecast",
    )
    warehouse.create(FORECAST_TABLE, forecast, ["origin"])
    if origin:
        warehouse.replace_partitions(FORECAST_TABLE, forecast, [origin.isoformat()])
    return (
        warehouse.read(FORECAST_TABLE)
        .filter(col("origin") == origin)
        .select(forecast.columns)
    )
