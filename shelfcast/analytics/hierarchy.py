"""Monthly sales rollup by chain, state, city and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, month, struct, when, year

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.joins import Lookup, star_join

UNKNOWN_LOCATION = "Unknown"
_HIERARCHY_COLUMNS = ["state", "city", "store_nbr"]


def _deduplicate_store_locations(stores: DataFrame) -> DataFrame:
    """Keep the first location per store, ordered by state and then city, with nulls last."""
    sort_key = struct(isnull("state"), "state", isnull("city"), "city")
    locations = stores.groupBy("store_nbr").agg(F.min(sort_key).alias("place"))
    return locations.select("store_nbr", "place.state", "place.city")


def build_monthly_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate monthly row counts and sales at every hierarchy level, with each node's sales twelve months earlier.

    Each store maps to exactly one location, so within a month all levels sum to the same totals.
    """
    store_months = (
        sales.filter(isnotnull("store_nbr") & isnotnull("date") & is_finite("sales"))
        .groupBy(month_start("date").alias("month_start"), "store_nbr")
        .agg(count("*").alias("rows"), F.sum("sales").alias("sales"))
    )
    with_location = star_join(
        store_months, [Lookup(_deduplicate_store_locations(stores), ["store_nbr"])]
    )
    level = (
        when(isnull("state"), "chain")
        .when(isnull("city"), "state")
        .when(isnull("store_nbr"), "city")
        .otherwise("store")
    )
    rollup = (
        with_location.fillna(UNKNOWN_LOCATION, ["state", "city"])
        .groupingSets(
            [
                ["month_start", *_HIERARCHY_COLUMNS[:depth]]
                for depth in range(len(_HIERARCHY_COLUMNS) + 1)
            ],
            "month_start",
            *_HIERARCHY_COLUMNS,
        )
        .agg(F.sum("rows").alias("row_count"), F.sum("sales").alias("sales"))
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_sales = F.max("sales").over(
        Window.partitionBy(*_HIERARCHY_COLUMNS)
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    return rollup.select(
        "month_start",
        level.alias("level"),
        *_HIERARCHY_COLUMNS,
        "row_count",
        "sales",
        prior_year_sales.alias("sales_year_before"),
    )
