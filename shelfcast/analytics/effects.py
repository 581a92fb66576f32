"""Effects of the model's predictors on sales, by family.

Each report pre-aggregates the input once and works on the small result, which avoids joining means back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    isnotnull,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from shelfcast.features.holidays import HOLIDAY_FLAGS
from shelfcast.features.series import SERIES_KEYS, filter_valid_series_rows
from shelfcast.functions.dates import calendar_fields
from shelfcast.functions.numbers import finite_or_null, has_log_target, is_finite, ratio
from shelfcast.models.encoding import NUMERIC_PREDICTORS
from shelfcast.operators.reshaping import stack_columns


def _sales_where(condition: Column) -> Column:
    return when(condition, col("sales"))


def compute_promotion_lift(sales: DataFrame) -> DataFrame:
    """Compute each family's ratio of promoted sales to the same stores' non-promoted baseline.

    Using a per-store baseline prevents large stores, which promote more, from inflating the lift.
    """
    is_promoted = col("onpromotion") > 0
    series = (
        sales.dropna(subset=SERIES_KEYS)
        .filter(is_finite("sales"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if(is_promoted).alias("promoted_rows"),
            count_if(~is_promoted).alias("plain_rows"),
            F.sum(_sales_where(is_promoted)).alias("promoted_sales"),
            (count_if(is_promoted) * avg(_sales_where(~is_promoted))).alias(
                "expected_sales"
            ),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("promoted_rows", "plain_rows", "promoted_sales", "expected_sales")
    ]
    return (
        series.filter((col("promoted_rows") > 0) & (col("plain_rows") > 0))
        .groupBy("family")
        .agg(count("*").alias("stores"), *sums)
        .withColumn("lift", ratio("promoted_sales", "expected_sales"))
    )


def compute_holiday_effect(mart: DataFrame) -> DataFrame:
    """Compute the ratio of holiday to non-holiday sales per family and locale, matched on store and weekday."""
    flags = {locale: col(flag) for locale, flag in HOLIDAY_FLAGS.items()}
    holiday_aggs = [
        struct(
            count_if(flag).alias("rows"), F.sum(_sales_where(flag)).alias("sales")
        ).alias(locale)
        for locale, flag in flags.items()
    ]
    weekday_stats = (
        filter_valid_series_rows(mart)
        .groupBy(*SERIES_KEYS, "day_of_week")
        .agg(
            avg(_sales_where(~greatest(*flags.values()))).alias("ordinary"),
            *holiday_aggs,
        )
    )
    return (
        weekday_stats.unpivot(["family", "ordinary"], list(flags), "locale", "holidays")
        .filter(isnotnull("ordinary") & (col("holidays.rows") > 0))
        .groupBy("family", "locale")
        .agg(
            F.sum("holidays.rows").alias("holiday_rows"),
            F.sum("holidays.sales").alias("holiday_sales"),
            F.sum(col("holidays.rows") * col("ordinary")).alias("expected_sales"),
        )
        .withColumn("ratio", ratio("holiday_sales", "expected_sales"))
    )


def compute_seasonal_indices(sales: DataFrame) -> DataFrame:
    """Compute each family's mean sales by weekday, month and year, and their ratio to its overall mean."""
    daily_totals = (
        sales.filter(isnotnull("family") & isnotnull("date") & is_finite("sales"))
        .groupBy("family", "date")
        .agg(count("*").alias("rows"), F.sum("sales").alias("sales"))
    )
    period_window = Window.partitionBy("family", "period")
    family_mean = F.sum("sales").over(period_window) / F.sum("row_count").over(
        period_window
    )
    return (
        stack_columns(
            daily_totals,
            ["family", "rows", "sales"],
            calendar_fields("date"),
            "period",
            "period_value",
        )
        .groupBy("family", "period", "period_value")
        .agg(F.sum("rows").alias("row_count"), F.sum("sales").alias("sales"))
        .withColumn("mean_sales", col("sales") / col("row_count"))
        .withColumn("seasonal_index", ratio("mean_sales", family_mean))
        .drop("sales")
    )


def _linear_fit_stats(x: Column, target: Column) -> Column:
    """Build an aggregate of `n`, `correlation` and `slope` for `target` regressed on `x`, ignoring rows with null `x`."""
    y = when(x.isNotNull(), target)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = when(both_vary, covar_pop(x, y))
    return struct(
        count(x).alias("n"),
        ratio(covariance, sqrt(var_pop(x) * var_pop(y))).alias("correlation"),
        ratio(covariance, var_pop(x)).alias("slope"),
    )


def compute_target_correlations(mart: DataFrame) -> DataFrame:
    """Compute each numeric predictor's correlation with log sales and its least-squares slope, per family."""
    valid_df = mart.filter(isnotnull("family") & has_log_target()).withColumn(
        "y", log1p("sales")
    )
    predictors = {
        name: finite_or_null(col(name).cast("double")) for name in NUMERIC_PREDICTORS
    }
    return (
        stack_columns(valid_df, ["family", "y"], predictors, "feature", "x")
        .groupBy("family", "feature")
        .agg(_linear_fit_stats(col("x"), col("y")).alias("fit"))
        .select("family", "feature", "fit.*")
    )
