"""Stateless streaming jobs that turn incoming sales into mart rows and predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfcast.features.mart import build_mart
from shelfcast.functions.numbers import finite_or_null
from shelfcast.models.encoding import SALE_COLUMNS
from shelfcast.models.metrics import residual
from shelfcast.models.sales_model import SalesModel
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.sinks import start_appending

LIVE_MART_TABLE = "sales_features_mart_live"
SCORED_SALES_TABLE = "scored_sales"


def start_mart(
    warehouse: Warehouse, feeds: Feeds, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append mart rows built from the `feeds.sales` stream, using the same logic as the daily run."""
    return start_appending(
        build_mart(feeds), warehouse, LIVE_MART_TABLE, trigger_interval
    )


def start_scoring(
    warehouse: Warehouse,
    feeds: Feeds,
    model_path: str,
    trigger_interval: str | None = None,
    cutoff: date | None = None,
) -> StreamingQuery:
    """Score mart rows from the `feeds.sales` stream with a saved model, appending predictions and residuals.

    If `cutoff` is set, only later dates are scored, since in-sample residuals would overstate model accuracy.
    """
    mart = build_mart(feeds)
    scored = SalesModel.load(warehouse.spark, model_path).predict(
        mart.filter(col("date") > cutoff) if cutoff else mart
    )
    output_df = scored.select(
        *SALE_COLUMNS, "predicted_sales", finite_or_null(residual()).alias("residual")
    )
    return start_appending(output_df, warehouse, SCORED_SALES_TABLE, trigger_interval)
