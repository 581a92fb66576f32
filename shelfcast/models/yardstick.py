"""The series-mean baseline that models must beat: predict the mean log sales of each row's store and family."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    var_pop,
    when,
)

from shelfcast.features.series import SERIES_KEYS
from shelfcast.functions.numbers import has_log_target, ratio
from shelfcast.models.metrics import log_residual, residual, root_mean_square
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.reshaping import stack_columns

SEGMENT_COLUMNS = ("family", "store_type", "cluster", "day_of_week", "holiday_type")


def predict_series_mean(df: DataFrame) -> DataFrame:
    """Return the rows with a valid target, adding the series mean as `log_prediction` and `predicted_sales`."""
    labelled = df.filter(has_log_target())
    means = labelled.groupBy(*SERIES_KEYS).agg(
        avg(log1p("sales")).alias("log_prediction")
    )
    return join_null_safe(
        labelled,
        means.withColumn("predicted_sales", expm1("log_prediction")),
        SERIES_KEYS,
    )


def series_mean_metrics(df: DataFrame) -> DataFrame:
    """Return the baseline's `n`, `rmse`, `rmse_log` and `r2` as one row, or no rows if no target is valid.

    The squared error of a constant prediction can be derived from each series' mean and variance, so this
    takes one scan and avoids joining predictions back to the rows.
    """
    y, n = log1p("sales"), col("n")
    series_stats = (
        df.filter(has_log_target())
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            (var_pop("sales") + F.pow(avg("sales") - expm1(avg(y)), 2)).alias(
                "squared_error"
            ),
            avg(y).alias("mean"),
            var_pop(y).alias("variance"),
            F.min(y).alias("least"),
            F.max(y).alias("greatest"),
        )
    )
    mse, within_var, mean, mean_square = (
        ratio(F.sum(n * value), F.sum(n))
        for value in (
            col("squared_error"),
            col("variance"),
            col("mean"),
            F.pow("mean", 2),
        )
    )
    between_var = greatest(mean_square - F.pow(mean, 2), lit(0.0))
    return series_stats.agg(
        F.sum(n).alias("n"),
        sqrt(mse).alias("rmse"),
        sqrt(within_var).alias("rmse_log"),
        when(
            F.min("least") < F.max("greatest"),
            ratio(between_var, between_var + within_var),
        ).alias("r2"),
    ).filter(n > 0)


def errors_by_segment(
    predictions: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the bias, MAE and RMSE of any model's `predicted_sales` for each value of each of `columns`."""
    errors = {
        "bias": residual(),
        "mae": F.abs(residual()),
        "mse": F.pow(residual(), 2),
        "mse_log": F.pow(log_residual(), 2),
    }
    # Pre-aggregate before unpivoting to avoid duplicating every input row once per column.
    partial_sums = predictions.groupBy(*columns).agg(
        count("*").alias("rows"),
        *[F.sum(error).alias(name) for name, error in errors.items()],
    )
    segments = {
        column: coalesce(col(column).cast("string"), lit("(null)"))
        for column in columns
    }
    bias, mae, mse, mse_log = (F.sum(name) / F.sum("rows") for name in errors)
    return (
        stack_columns(partial_sums, ["rows", *errors], segments, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("rows").alias("n"),
            bias.alias("bias"),
            mae.alias("mae"),
            sqrt(mse).alias("rmse"),
            sqrt(mse_log).alias("rmse_log"),
        )
    )


def residual_bands(predictions: DataFrame, band_width: float = 0.5) -> DataFrame:
    """Summarize residuals per band of `log_prediction`, as a scalable alternative to a scatter plot."""
    banded = predictions.select(
        floor(col("log_prediction") / band_width).cast("int").alias("band"),
        "predicted_sales",
        residual().alias("residual"),
    )
    moments = banded.groupBy("band").agg(
        count("*").alias("n"),
        avg("predicted_sales").alias("mean_fitted"),
        avg("residual").alias("mean_residual"),
        root_mean_square(col("residual")).alias("rmse"),
    )
    return moments.join(
        exact_quantiles(
            banded, ["band"], "residual", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
        ),
        "band",
    )
