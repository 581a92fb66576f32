"""Running totals per store and day, with deduplication of resent rows and support for late-arriving data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.features.receipts import STORE_DAY
from shelfcast.functions.numbers import finite_sum
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import run_together, stored
from shelfcast.sources.warehouse import Warehouse, distinct_dates
from shelfcast.streaming.sinks import recall, remember, start_batches

TOTALS_TABLE = "store_day_totals"
_SALES_SEEN_TABLE = "store_day_totals_seen_sales"
_REOPENED_BYTES = 4 * 2**20


def _aggregate_totals(distinct_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    return distinct_sales.groupBy(*STORE_DAY).agg(
        count("*").alias("row_count"),
        finite_sum("sales").alias("sales"),
        count_if(col("onpromotion") > 0).alias("promoted_rows"),
        *extra_aggs,
    )


def _store_days(df: DataFrame) -> DataFrame:
    return df.select(STORE_DAY).distinct()


def _deduplicate_and_flag_new(batch: DataFrame, seen_sales: DataFrame) -> DataFrame:
    """Deduplicate both inputs and flag unseen rows as `is_new`, in one shuffle that also clusters by store and day."""
    combined_df = batch.withColumn("is_new", lit(True)).unionByName(
        seen_sales.withColumn("is_new", lit(False))
    )
    return (
        combined_df.repartitionByRange(*STORE_DAY, "id")
        .groupBy(batch.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _upsert_batch_totals(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Fully recompute the totals of store-days with new rows, so that replaying a batch is idempotent."""
    seen_sales = recall(
        warehouse, _SALES_SEEN_TABLE, batch, batch_id, distinct_dates(batch)
    )
    warehouse.recover(TOTALS_TABLE)
    # Only late-arriving rows match a store-day that already has a total, so this set is usually small.
    existing_keys = stored(
        warehouse.read(TOTALS_TABLE)
        .select(STORE_DAY)
        .join(_store_days(batch), STORE_DAY, "left_semi")
    )
    seen_sales = seen_sales.join(
        broadcast_if_small(existing_keys, _REOPENED_BYTES), STORE_DAY, "left_semi"
    )
    distinct_sales = stored(_deduplicate_and_flag_new(batch, seen_sales))
    new_sales = distinct_sales.filter("is_new").drop("is_new")
    if dates := distinct_dates(new_sales):
        totals = stored(
            _aggregate_totals(distinct_sales, bool_or("is_new").alias("gains"))
            .filter("gains")
            .drop("gains")
        )
        run_together(
            batch.sparkSession,
            lambda: warehouse.replace_matching(
                TOTALS_TABLE, totals.select(STORE_DAY), totals, dates
            ),
            lambda: remember(warehouse, _SALES_SEEN_TABLE, new_sales, batch_id, dates),
        )


def start_totals(
    warehouse: Warehouse, sales: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert totals from a stream of normalised sales, rewriting only the date partitions with new rows."""
    valid_sales = sales.dropna(subset=STORE_DAY)
    warehouse.create(TOTALS_TABLE, _aggregate_totals(valid_sales), ["date"])
    return start_batches(
        valid_sales,
        warehouse,
        TOTALS_TABLE,
        trigger_interval,
        partial(_upsert_batch_totals, warehouse),
    )


def store_day_totals(warehouse: Warehouse) -> DataFrame:
    """Read the current totals per store and day."""
    return warehouse.read(TOTALS_TABLE).select(
        *STORE_DAY, "row_count", "sales", "promoted_rows"
    )
