"""Month-over-month distribution drift of the model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.reshaping import stack_columns

# Bin widths used to discretize the continuous features.
RECEIPT_BAND = 500
OIL_PRICE_BAND = 5


def _monitored_inputs() -> dict[str, Column]:
    return {
        **{
            name: col(name)
            for name in ("family", "cluster", "onpromotion", "is_national_holiday")
        },
        "store_transactions": floor(col("store_transactions") / RECEIPT_BAND),
        "oil_price": floor(finite_or_null("oil_price") / OIL_PRICE_BAND),
    }


def monthly_drift(mart: DataFrame) -> DataFrame:
    """Compute the total variation distance from the previous month for each month and feature.

    The distance is 0 for identical distributions and 1 for disjoint ones; null is its own category. The mart is
    scanned once, and all later steps operate on counts per month and category.
    """
    features = {
        name: value.cast("string") for name, value in _monitored_inputs().items()
    }
    dated_df = mart.filter(isnotnull("date")).withColumn(
        "month_start", month_start("date")
    )
    counts = (
        stack_columns(dated_df, ["month_start"], features, "feature", "value")
        .groupBy("month_start", "feature", "value")
        .agg(count("*").alias("rows"))
    )
    # Emit each count twice: for its own month, and as the baseline for the next month.
    row_count = col("rows")
    is_current_month = col("months_on") == 0
    paired_counts = (
        counts.withColumn("months_on", explode(lit([0, 1])))
        .groupBy(
            add_months("month_start", col("months_on")).alias("month_start"),
            "feature",
            "value",
        )
        .agg(
            F.sum(when(is_current_month, row_count).otherwise(0)).alias("now"),
            F.sum(when(is_current_month, 0).otherwise(row_count)).alias("before"),
        )
    )
    window = Window.partitionBy("month_start", "feature")
    abs_diff = F.abs(
        try_divide("now", "row_count") - try_divide("before", "previous_row_count")
    )
    return (
        paired_counts.withColumns(
            {
                "row_count": F.sum("now").over(window),
                "previous_row_count": F.sum("before").over(window),
            }
        )
        .filter((col("row_count") > 0) & (col("previous_row_count") > 0))
        .groupBy("month_start", "feature", "row_count", "previous_row_count")
        .agg(least(F.sum(abs_diff) / 2, lit(1.0)).alias("distance"))
    )
