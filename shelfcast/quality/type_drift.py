"""Type drift detection for sales files whose promotion counts are no longer written as integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lower, when

from shelfcast.functions.text import parse_field
from shelfcast.sources.deliveries import HEADER_OK, text_records
from shelfcast.sources.feeds import INT, SALES

_KINDS = ("empty", "integer", "boolean", "decimal", "other")


def promotion_formats(deliveries: DataFrame) -> DataFrame:
    """Count each sales file's `onpromotion` values by format.

    A standard load parses `True` and `1.0` as null and then fills in 0; `lost_promotions` counts the promotions
    lost this way. A file is flagged as `drifted` if its boolean and decimal values outnumber its integers.
    """
    raw_value = col("onpromotion")
    value_format = (
        when(raw_value.isNull(), "empty")
        .when(parse_field(raw_value, INT).isNotNull(), "integer")
        .when(lower(raw_value).isin("true", "false"), "boolean")
        .when(raw_value.rlike(r"^[0-9]+\.[0-9]+\z"), "decimal")
        .otherwise("other")
    )
    is_lost = (lower(raw_value) == "true") | (
        (col("kind") == "decimal") & raw_value.rlike("[1-9]")
    )
    return (
        text_records(deliveries, SALES)
        .filter(col("status") == HEADER_OK)
        .withColumn("kind", value_format)
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            *[count_if(col("kind") == name).alias(f"{name}_values") for name in _KINDS],
            count_if(is_lost).alias("lost_promotions"),
        )
        .withColumn(
            "drifted",
            col("boolean_values") + col("decimal_values") > col("integer_values"),
        )
    )
