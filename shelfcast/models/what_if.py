"""Promotion uplift, estimated by scoring each promoted row as observed and under a no-promotion counterfactual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import finite_sum
from shelfcast.models.sales_model import SalesModel

WHAT_IF_SCHEMA = (
    "family string, month_start date, promoted_rows bigint, actual_sales double, "
    "with_promotion double, without_promotion double, added_units double"
)


def promotion_effect(model: SalesModel, df: DataFrame) -> DataFrame:
    """Return actual sales, both scenarios' predictions and the uplift of promoted mart rows, by family and month.

    All other features are held constant, including transaction counts, so extra store traffic caused by a promotion
    isn't attributed to it. Both scenarios are scored in one pass.
    """
    is_promoted = col("onpromotion") > 0
    scenarios = df.filter(is_promoted).withColumn(
        "onpromotion", explode(array("onpromotion", lit(0)))
    )
    return (
        model.predict(scenarios)
        .groupBy("family", month_start("date").alias("month_start"))
        .agg(
            count_if(is_promoted).alias("promoted_rows"),
            finite_sum(when(is_promoted, col("sales"))).alias("actual_sales"),
            F.sum(when(is_promoted, col("predicted_sales"))).alias("with_promotion"),
            F.sum(when(~is_promoted, col("predicted_sales"))).alias(
                "without_promotion"
            ),
        )
        .withColumn("added_units", col("with_promotion") - col("without_promotion"))
    )
