"""Maintain the latest rolling features of each series for the next forecast.

A series' latest date never decreases, so a day that falls outside the 28-day window can be safely
evicted. State is therefore bounded to one row per series with at most 28 daily totals, regardless
of how long the stream runs or how late data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.features.series import SERIES_KEYS, compute_daily_totals
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sinks import (
    BUCKET,
    create_for_batches,
    fold_batch,
    start_batches,
)

SERIES_FEATURES_TABLE = "series_features"
WINDOW_DAYS = 28


def _summarise(daily_totals: DataFrame) -> DataFrame:
    """Aggregate daily totals into one state row per series."""
    is_recent = (
        datediff(F.max("date").over(Window.partitionBy(*SERIES_KEYS)), "date")
        < WINDOW_DAYS
    )
    return (
        daily_totals.withColumn("recent", when(is_recent, struct("date", "sales")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("date").alias("last_date"),
            max_by("sales", "date").alias("last_sales"),
            count("recent").cast("int").alias("days_28"),
            avg("recent.sales").alias("mean_28"),
            F.max("last_promo_date").alias("last_promo_date"),
            collect_list("recent").alias("recent_totals"),
        )
    )


def _build_series_state(sales: DataFrame) -> DataFrame:
    return _summarise(
        compute_daily_totals(sales).withColumn(
            "last_promo_date", when(col("promoted"), col("date"))
        )
    )


def _merge_states(states: DataFrame) -> DataFrame:
    # Every state has an entry for its last date, so assign the row count to that entry to count it only once.
    state_row_count = when(col("date") == col("last_date"), col("row_count"))
    daily_totals = (
        states.select("*", inline("recent_totals"))
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(state_row_count).alias("row_count"),
            F.max("last_promo_date").alias("last_promo_date"),
        )
    )
    return _summarise(daily_totals)


def start_series_features(
    warehouse: Warehouse,
    sales: DataFrame,
    trigger_interval: str | None = None,
    n_buckets: int = 32,
) -> StreamingQuery:
    """Upsert rolling features for each series affected by a stream of normalised sales.

    The table is hash-partitioned by store into `n_buckets` buckets, and each batch rewrites only the buckets
    of the stores it contains. `n_buckets` must not change for the lifetime of the table.
    """

    def add_bucket(states: DataFrame) -> DataFrame:
        return states.withColumn(BUCKET, pmod(F.hash("store_nbr"), lit(n_buckets)))

    def merge_and_bucket(states: DataFrame) -> DataFrame:
        return add_bucket(_merge_states(states))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        fold_batch(
            warehouse,
            SERIES_FEATURES_TABLE,
            add_bucket(_build_series_state(batch)),
            batch_id,
            SERIES_KEYS,
            merge_and_bucket,
        )

    create_for_batches(
        warehouse,
        SERIES_FEATURES_TABLE,
        add_bucket(_build_series_state(sales)),
        [BUCKET],
    )
    return start_batches(
        sales, warehouse, SERIES_FEATURES_TABLE, trigger_interval, upsert_batch
    )


def series_features(warehouse: Warehouse) -> DataFrame:
    """Read the current features for each series."""
    feature_cols = [
        "row_count",
        "last_date",
        "last_sales",
        "days_28",
        "mean_28",
        "last_promo_date",
    ]
    return warehouse.read(SERIES_FEATURES_TABLE).select(*SERIES_KEYS, *feature_cols)
