"""Daily oil price features. Prices are quoted on weekdays only, and some weekdays are missing too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff

from shelfcast.functions.numbers import is_finite
from shelfcast.operators.gap_fill import fill_both_ways
from shelfcast.operators.joins import join_as_of

_PRICE = "dcoilwtico"


def build_fill_report(oil: DataFrame) -> DataFrame:
    """Return the raw, forward-filled, backward-filled and final price for each oil row."""
    return fill_both_ways(oil, _PRICE, "date").select(
        "date",
        col(_PRICE).alias("raw_price"),
        col("forward").alias("forward_price"),
        col("backward").alias("backward_price"),
        coalesce("forward", "backward").alias("oil_price"),
    )


def fill_missing_prices(oil: DataFrame) -> DataFrame:
    """Return `date` and the gap-filled `oil_price` for each oil row. Missing dates are not added."""
    return build_fill_report(oil).select("date", "oil_price")


def with_latest_price(df: DataFrame, oil: DataFrame) -> DataFrame:
    """As-of join the latest finite oil price on or before each row's date, and add its age in days."""
    quotes = (
        oil.filter(col("date").isNotNull() & is_finite(_PRICE))
        .groupBy(col("date").alias("price_date"))
        .agg(F.max(_PRICE).alias("oil_price"))
    )
    return join_as_of(df, quotes, "date", "price_date").withColumn(
        "price_age_days", datediff("date", "price_date")
    )
