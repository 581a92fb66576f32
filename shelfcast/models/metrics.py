"""Regression metrics and residuals for predictions of `sales`, given in sales units."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop

from shelfcast.functions.numbers import has_log_target, log_sales, ratio


class Metrics(NamedTuple):
    """Regression metrics. `rmse` is in sales units; `rmse_log`, `r2` and `target_std` use the ln(1 + sales) scale."""

    n: int
    rmse: float | None
    rmse_log: float | None
    r2: float | None
    target_std: float | None


def residual(prediction_col: str = "predicted_sales") -> Column:
    """Return actual minus predicted sales, in sales units."""
    return col("sales") - col(prediction_col)


def log_residual(prediction_col: str = "predicted_sales") -> Column:
    """Return actual minus predicted sales, on the log scale."""
    return log_sales() - log_sales(prediction_col)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of `error`."""
    return sqrt(avg(F.pow(error, 2)))


def compute_metrics(
    predictions: DataFrame, prediction_col: str = "predicted_sales"
) -> Metrics:
    """Compute metrics over the rows with a valid target. R2 is 1 - SSE/SST, or None for a constant target."""
    variance = var_pop(log_sales())
    metrics_df = predictions.filter(has_log_target()).agg(
        count("*"),
        root_mean_square(residual(prediction_col)),
        root_mean_square(log_residual(prediction_col)),
        1 - ratio(avg(F.pow(log_residual(prediction_col), 2)), variance),
        sqrt(variance),
    )
    return Metrics(*metrics_df.first())


def residual_table(predictions: DataFrame) -> DataFrame:
    """Return each row's actual sales, fitted sales and residual, for a residual plot."""
    return predictions.select(
        "id",
        "date",
        "store_nbr",
        "family",
        col("sales").alias("actual"),
        col("predicted_sales").alias("fitted"),
        residual().alias("residual"),
    )
