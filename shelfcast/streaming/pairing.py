"""Stream-stream join of sales and receipt counts on store and day, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.features.receipts import STORE_DAY, STORE_THEN_DAY
from shelfcast.functions.numbers import finite_or_null, ratio
from shelfcast.models.encoding import SALE_COLUMNS
from shelfcast.session import run_together
from shelfcast.sources.warehouse import Warehouse, distinct_dates
from shelfcast.streaming.sinks import (
    BATCH_ID,
    create_for_batches,
    recall,
    remember,
    start_batches,
    write_batch,
)

PAIRS_TABLE = "sales_with_receipts"
_SALES_SEEN_TABLE = "sales_with_receipts_seen_sales"
_RECEIPTS_SEEN_TABLE = "sales_with_receipts_seen_receipts"

_COUNT = "store_transactions"


def _join_sales_receipts(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    units_per_transaction = ratio(finite_or_null("sales"), _COUNT).alias(
        "units_per_transaction"
    )
    return sales.join(receipts, STORE_THEN_DAY).select(
        *SALE_COLUMNS, _COUNT, units_per_transaction
    )


def _pair_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    new_sales = batch.filter(isnull(_COUNT)).select(SALE_COLUMNS)
    new_receipts = batch.filter(isnotnull(_COUNT)).select(*STORE_DAY, _COUNT)
    sales_dates = distinct_dates(new_sales)
    receipt_dates = distinct_dates(new_receipts)
    seen_sales = recall(
        warehouse, _SALES_SEEN_TABLE, new_sales, batch_id, receipt_dates
    )
    seen_receipts = recall(
        warehouse, _RECEIPTS_SEEN_TABLE, new_receipts, batch_id, sales_dates
    )
    joined_df = _join_sales_receipts(
        new_sales, new_receipts.union(seen_receipts)
    ).union(_join_sales_receipts(seen_sales, new_receipts))
    run_together(
        batch.sparkSession,
        lambda: write_batch(warehouse, PAIRS_TABLE, joined_df, batch_id),
        lambda: remember(
            warehouse, _SALES_SEEN_TABLE, new_sales, batch_id, sales_dates
        ),
        lambda: remember(
            warehouse, _RECEIPTS_SEEN_TABLE, new_receipts, batch_id, receipt_dates
        ),
    )


def start_pairing(
    warehouse: Warehouse,
    sales: DataFrame,
    transactions: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the inner join of two normalised streams. Each match is written once both sides have arrived."""
    # Read both feeds in one query so that a single checkpoint records each batch's offsets for both.
    receipts = transactions.select(
        *STORE_DAY, coalesce("transactions", lit(0)).alias(_COUNT)
    )
    combined_df = (
        sales.select(SALE_COLUMNS)
        .unionByName(receipts, allowMissingColumns=True)
        .dropna(subset=STORE_DAY)
    )
    create_for_batches(
        warehouse, PAIRS_TABLE, _join_sales_receipts(sales, receipts), [BATCH_ID]
    )
    return start_batches(
        combined_df,
        warehouse,
        PAIRS_TABLE,
        trigger_interval,
        partial(_pair_batch, warehouse),
    )


def sales_with_receipts(warehouse: Warehouse) -> DataFrame:
    """Read the joined sales and receipt counts written so far."""
    return warehouse.read(PAIRS_TABLE).drop(BATCH_ID)
