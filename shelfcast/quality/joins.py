"""Join quality checks for the mart's lookups: coverage, fan-out and reconciliation.

Sales are aggregated per store and day before any join, so high-volume stores don't cause skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfcast.features.holidays import get_national_holidays
from shelfcast.features.receipts import STORE_DAY
from shelfcast.functions.dates import parse_date
from shelfcast.functions.numbers import finite_sum, ratio
from shelfcast.operators.joins import Lookup, star_join
from shelfcast.sources.feeds import Feeds


def _with_match_counts(store_days: DataFrame, lookups: dict[str, Lookup]) -> DataFrame:
    """Add a column per named lookup with the number of its rows that match each store-day."""
    count_lookups = [
        Lookup(
            lookup.rows.groupBy(*lookup.keys).agg(count("*").alias(name)), lookup.keys
        )
        for name, lookup in lookups.items()
    ]
    return star_join(store_days, count_lookups).fillna(0, list(lookups))


def lookup_coverage(raw_sales: DataFrame, feeds: Feeds) -> DataFrame:
    """Count the sales rows that get a default or a null in the mart, by store and missing input.

    Uses raw sales, because normalisation hides missing promotion counts.
    """
    store_days = raw_sales.groupBy(
        parse_date(col("date")).alias("date"), "store_nbr"
    ).agg(
        count("*").alias("rows"), count_if(isnull("onpromotion")).alias("no_promotion")
    )
    lookups = {
        "store": Lookup(feeds.stores, ["store_nbr"]),
        "transactions": Lookup(
            feeds.transactions.filter(isnotnull("transactions")), STORE_DAY
        ),
        "oil": Lookup(feeds.oil, ["date"]),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        _with_match_counts(store_days, lookups)
        .groupBy("store_nbr")
        .agg(
            F.sum("rows").alias("sales_rows"),
            count_rows_where(isnull("date")).alias("no_date"),
            *[count_rows_where(col(name) == 0).alias(f"no_{name}") for name in lookups],
            F.sum("no_promotion").alias("no_promotion"),
        )
    )


def fanout(feeds: Feeds) -> DataFrame:
    """Return the store-days that have more mart rows than sales rows, with each lookup's match count."""
    store_days = feeds.sales.groupBy(*STORE_DAY).agg(count("*").alias("sales_rows"))
    lookups = {
        "store_matches": Lookup(feeds.stores, ["store_nbr"]),
        "transaction_matches": Lookup(feeds.transactions, STORE_DAY),
        "oil_matches": Lookup(feeds.oil, ["date"]),
        "national_matches": Lookup(get_national_holidays(feeds.holidays), ["date"]),
    }
    mart_rows = math.prod(
        (greatest(name, lit(1)) for name in lookups), start=col("sales_rows")
    )
    return (
        _with_match_counts(store_days, lookups)
        .select(*STORE_DAY, "sales_rows", *lookups, mart_rows.alias("mart_rows"))
        .filter(col("mart_rows") > col("sales_rows"))
    )


def reconcile_receipts(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return a `status` for every store-day in either feed, and units per transaction where the feeds reconcile."""
    daily_sales = (
        sales.dropna(subset=STORE_DAY)
        .groupBy(*STORE_DAY)
        .agg(count("*").alias("sales_rows"), finite_sum("sales").alias("sales"))
    )
    daily_transactions = (
        transactions.dropna()
        .groupBy(*STORE_DAY)
        .agg(
            F.max("transactions").alias("transactions"),
            F.min("transactions").alias("lowest"),
        )
    )
    status = (
        when(col("sales_rows") == 0, "no_sales")
        .when(isnull("transactions"), "no_transactions")
        .when(col("lowest") < col("transactions"), "conflict")
        .otherwise("ok")
    )
    return (
        daily_sales.join(daily_transactions, STORE_DAY, "full")
        .fillna(0, ["sales_rows", "sales"])
        .withColumn("status", status)
        .withColumn(
            "units_per_transaction",
            when(col("status") == "ok", ratio("sales", "transactions")),
        )
        .drop("lowest")
    )
