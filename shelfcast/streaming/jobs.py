"""Streaming entry points that ingest new files from the sales and receipts subdirectories of an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.plans.run_log import RunLog
from shelfcast.plans.training import serving_run
from shelfcast.sources.csv_files import read_csv, stream_csv
from shelfcast.sources.feeds import SALES, TRANSACTIONS, Feed, Feeds
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.enrichment import start_mart, start_scoring
from shelfcast.streaming.pairing import start_pairing
from shelfcast.streaming.series_state import start_series_features
from shelfcast.streaming.totals import start_totals


def _stream_feed(warehouse: Warehouse, input_dir: str, feed: Feed) -> DataFrame:
    return feed.normalise(stream_csv(warehouse.spark, feed, feed.path_in(input_dir)))


def _with_streaming_sales(warehouse: Warehouse, input_dir: str) -> Feeds:
    feeds = Feeds.load(
        lambda feed: feed.normalise(
            read_csv(warehouse.spark, feed, feed.path_in(input_dir))
        )
    )
    return feeds._replace(sales=_stream_feed(warehouse, input_dir, SALES))


def live_mart(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Build mart rows from incoming sales, using the other four feeds as of stream start."""
    return start_mart(warehouse, _with_streaming_sales(warehouse, input_dir), every)


def live_scores(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Score incoming sales with the serving model as of stream start."""
    run_log = RunLog.inside(warehouse)
    model_path = run_log.model_path(serving_run(run_log))
    return start_scoring(
        warehouse, _with_streaming_sales(warehouse, input_dir), model_path, every
    )


def live_totals(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming sales by store and day."""
    return start_totals(warehouse, _stream_feed(warehouse, input_dir, SALES), every)


def live_series(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest rolling features for each series."""
    return start_series_features(
        warehouse, _stream_feed(warehouse, input_dir, SALES), every
    )


def live_pairs(
    warehouse: Warehouse, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Join incoming sales with incoming receipt counts."""
    sales, transactions = (
        _stream_feed(warehouse, input_dir, feed) for feed in (SALES, TRANSACTIONS)
    )
    return start_pairing(warehouse, sales, transactions, every)


LIVE_TABLES = {
    "mart": live_mart,
    "scores": live_scores,
    "totals": live_totals,
    "series": live_series,
    "pairs": live_pairs,
}
