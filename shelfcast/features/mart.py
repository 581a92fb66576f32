"""The feature mart: sales rows enriched with store, receipt, oil price, calendar and holiday features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from shelfcast.features.holidays import (
    HOLIDAY_FLAGS,
    get_local_holidays,
    get_national_holidays,
    get_regional_holidays,
    build_store_calendar,
)
from shelfcast.features.oil import fill_missing_prices
from shelfcast.features.receipts import STORE_DAY, STORE_THEN_DAY, get_daily_receipts
from shelfcast.functions.dates import calendar_fields
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.joins import (
    NO_HINT,
    Lookup,
    broadcast_if_small,
    shuffle_hash_if_small,
    star_join,
    with_known_size,
)
from shelfcast.operators.sampling import sample_by_random_key
from shelfcast.sources.archive import read_feeds
from shelfcast.sources.feeds import Feeds

# The mart's columns in output order, and the default values for unmatched lookups.
MART_COLUMNS = [
    "id",
    "date",
    "store_nbr",
    "family",
    "onpromotion",
    "sales",
    "store_type",
    "cluster",
    "store_transactions",
    "oil_price",
    "day_of_week",
    "month",
    "year",
    "is_national_holiday",
    "holiday_type",
    "is_regional_holiday",
    "is_local_holiday",
]
MART_DEFAULTS = {
    "store_transactions": 0,
    "holiday_type": "None",
    **dict.fromkeys(HOLIDAY_FLAGS.values(), False),
}
# Lets a join reuse inputs that are co-partitioned on a subset of the join keys.
PARTIAL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition", "false"


def _build_receipt_lookup(transactions: DataFrame) -> Lookup:
    # Receipts grow with sales volume, so they never get a broadcast hint.
    receipts = shuffle_hash_if_small(
        transactions.withColumnRenamed("transactions", "store_transactions")
    )
    return Lookup(receipts, STORE_THEN_DAY, NO_HINT)


def build_mart_lookups(feeds: Feeds) -> list[Lookup]:
    """Return the six lookups in join order.

    Receipts are joined first so that sales are shuffled while their rows are still narrow. The stores table
    grows with the chain and may become too large to broadcast; skewed keys such as the web shop are then
    salted by date. Regional and local holidays need the store's state and city.
    """
    holidays = with_known_size(feeds.holidays)
    return [
        _build_receipt_lookup(feeds.transactions),
        Lookup(
            feeds.stores.withColumnRenamed("type", "store_type"),
            ["store_nbr"],
            salt_by="date",
        ),
        Lookup(fill_missing_prices(feeds.oil), ["date"]),
        Lookup(get_national_holidays(holidays), ["date"]),
        Lookup(get_regional_holidays(holidays), ["date", "state"]),
        Lookup(get_local_holidays(holidays), ["date", "city"]),
    ]


def _enrich_sales(sales: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    return (
        star_join(sales, lookups)
        .withColumns(calendar_fields("date"))
        .fillna(MART_DEFAULTS)
    )


def build_mart(feeds: Feeds) -> DataFrame:
    """Build the mart with one row per sales row and combination of lookup matches. Supports streaming sales.

    All sales rows are preserved. Duplicate lookup keys, or two national holiday types on the same date,
    fan out rows. Store type, cluster and oil price stay null when unknown.
    """
    return _enrich_sales(feeds.sales, build_mart_lookups(feeds)).select(MART_COLUMNS)


def build_mart_by_date(feeds: Feeds, rows_per_task: int = 1_000_000) -> DataFrame:
    """Like `build_mart`, but co-locate each date's rows in as few partitions as its size allows.

    The receipts join reuses the same shuffle if the plan is run with `PARTIAL_KEYS_SETTING`.
    """
    row_counts = (
        feeds.sales.groupBy("date").count().agg(F.sum("count"), F.max("count")).first()
    )
    n_partitions, n_buckets = (
        math.ceil((count or 1) / rows_per_task) for count in row_counts
    )
    # With fewer partitions than the shuffle setting, the join would reshuffle on all of its keys.
    n_partitions = max(
        n_partitions,
        int(feeds.sales.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def repartition_by_date(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("_part", pmod(xxhash64("store_nbr"), lit(n_buckets)))
        return bucketed.repartition(n_partitions, "date", "_part")

    receipts, stores, *other_lookups = build_mart_lookups(feeds)
    receipts = replace(
        receipts,
        rows=repartition_by_date(receipts.rows),
        keys=["date", "_part", "store_nbr"],
    )
    mart = _enrich_sales(
        repartition_by_date(feeds.sales), [receipts, stores, *other_lookups]
    ).select(MART_COLUMNS)
    # If the stores table is too large to broadcast, its shuffle join breaks the date partitioning.
    return (
        mart.hint("rebalance", "date")
        if broadcast_if_small(stores.rows) is stores.rows
        else mart
    )


def sample_mart(feeds: Feeds, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly `sample_size` mart rows uniformly without replacement, or all rows if there are fewer.

    Rows are sampled in the same pass that builds them, keyed by a hash of their source rows' positions in the feeds.
    Duplicate rows are therefore sampled independently, and the same files with the same input splits give
    the same sample regardless of how the joins shuffle them.
    """
    row_id_cols = ["_in_sales", "_in_receipts", "_in_stores", "_in_oil"]
    lookups = build_mart_lookups(feeds)
    for index, row_id_col in enumerate(row_id_cols[1:]):
        with_row_id = lookups[index].rows.withColumn(
            row_id_col, monotonically_increasing_id()
        )
        lookups[index] = replace(lookups[index], rows=with_row_id)
    mart = _enrich_sales(
        feeds.sales.withColumn(row_id_cols[0], monotonically_increasing_id()), lookups
    )
    random_key = xxhash64(lit(seed), *row_id_cols, "holiday_type") / 2.0**64 + 0.5
    return sample_by_random_key(
        mart, random_key, sample_size, at_least=feeds.sales.count()
    ).select(MART_COLUMNS)


def mart_of_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart on the fly from the archived feeds."""
    return build_mart(read_feeds(spark, data_dir))


def build_daily_mart(feeds: Feeds) -> DataFrame:
    """Build a mart with exactly one row per date, store and family.

    Redelivered sales rows are deduplicated, and totals are aggregated before any lookup join can fan out rows.
    Conflicting lookup values are resolved by taking the maximum.
    """
    grain = [*STORE_DAY, "family"]
    totals = (
        feeds.sales.dropna(subset=grain)
        .distinct()
        .groupBy(*grain)
        .agg(
            F.count("*").alias("source_rows"),
            F.sum(finite_or_null("sales")).alias("sales"),
            F.sum("onpromotion").alias("onpromotion"),
        )
    )
    store_attributes = feeds.stores.groupBy("store_nbr").agg(
        F.max("type").alias("store_type"), F.max("cluster").alias("cluster")
    )
    prices = (
        fill_missing_prices(feeds.oil)
        .groupBy("date")
        .agg(F.max("oil_price").alias("oil_price"))
    )
    non_national_holidays = build_store_calendar(
        feeds.stores, feeds.holidays.filter(col("locale") != "National")
    )
    lookups = [
        Lookup(store_attributes, ["store_nbr"]),
        _build_receipt_lookup(
            get_daily_receipts(feeds.transactions.fillna({"transactions": 0}))
        ),
        Lookup(prices, ["date"]),
        Lookup(
            get_national_holidays(feeds.holidays).drop("holiday_type").distinct(),
            ["date"],
        ),
        Lookup(
            non_national_holidays.select(
                *STORE_DAY, "is_regional_holiday", "is_local_holiday"
            ),
            STORE_DAY,
            NO_HINT,
        ),
    ]
    return star_join(totals, lookups).fillna(0, ["store_transactions"]).fillna(False)
