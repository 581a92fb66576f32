"""Anomaly detection for daily sales far from a series' recent level, such as stock-outs, bulk orders or bad data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    stddev_pop,
    unix_date,
    when,
)

from shelfcast.features.series import SERIES_KEYS, compute_daily_totals
from shelfcast.functions.numbers import log_units

# On the log scale. Without this floor, any change in a constant series would be flagged as an anomaly.
_MIN_STDDEV = 0.1


def detect_anomalous_days(
    sales: DataFrame, threshold: float = 4.0, lookback: int = 28
) -> DataFrame:
    """Return daily totals more than `threshold` standard deviations from the mean of the previous `lookback` days.

    `score` is the z-score on the log scale, and `usual_sales` is the rolling mean converted back to sales units.
    A day is scored only if at least half of the lookback days have a total; `promoted` may explain a spike.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("day").rangeBetween(-lookback, -1)
    mean = avg("y").over(window)
    stddev = greatest(stddev_pop("y").over(window), lit(_MIN_STDDEV))
    z_score = when(count("y").over(window) >= lookback / 2, (col("y") - mean) / stddev)
    return (
        compute_daily_totals(sales)
        .withColumns({"day": unix_date("date"), "y": log_units("sales")})
        .select(
            *SERIES_KEYS,
            "date",
            "sales",
            "promoted",
            expm1(mean).alias("usual_sales"),
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )
