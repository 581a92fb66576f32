"""Rolling-origin backtest of a same-weekday mean, the baseline for other forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from shelfcast.features.series import (
    SERIES_KEYS,
    compute_daily_totals,
    filter_valid_series_rows,
)
from shelfcast.models.metrics import root_mean_square
from shelfcast.session import small_splits, stored


def backtest_weekday_mean(
    sales: DataFrame, folds: int = 4, horizon: int = 14, lookback: int = 28
) -> DataFrame:
    """Compute the MAE and RMSE of a same-weekday mean forecast per fold and family.

    Fold 1 tests the last `horizon` days, fold 2 the period before that, and so on. Each forecast uses only
    the `lookback` days up to its origin; totals with no same-weekday history in that window are not scored.
    """
    last_date = lit(filter_valid_series_rows(sales).agg(F.max("date")).first()[0]).cast(
        "date"
    )
    days_ahead = datediff("date", "origin")
    fold_totals = (
        compute_daily_totals(
            sales.filter(col("date") > date_sub(last_date, folds * horizon + lookback))
        )
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .withColumn("origin", date_sub(last_date, col("fold") * horizon))
        .filter((days_ahead > -lookback) & (days_ahead <= horizon))
    )
    weekday_window = Window.partitionBy(*SERIES_KEYS, "fold", dayofweek("date"))
    forecast = avg(when(days_ahead <= 0, col("sales"))).over(weekday_window)
    error_metrics = (
        fold_totals.withColumn("error", col("sales") - forecast)
        .filter((days_ahead > 0) & isnotnull("error"))
        .groupBy("fold", "family", "origin")
        .agg(
            count("*").alias("n"),
            avg(F.abs("error")).alias("mae"),
            root_mean_square(col("error")).alias("rmse"),
        )
    )
    with small_splits(sales.sparkSession):
        return stored(error_metrics)
