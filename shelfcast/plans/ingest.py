"""Ingestion stage: load the five CSV feeds into staging tables that are kept for a single run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelfcast.functions.dates import is_unreadable_date
from shelfcast.operators.profiling import profile_table
from shelfcast.operators.reshaping import stack_frames
from shelfcast.session import materialize, run_concurrently
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.feeds import ALL_FEEDS, SALES, STAGING_TABLES, Feed, Feeds
from shelfcast.sources.table_store import TableStore

log = logging.getLogger(__name__)


class UnreadableDatesError(ValueError):
    """Raised when a strict load encounters unparseable dates."""


def stage_feed(
    store: TableStore, feed: Feed, raw_df: DataFrame, partition_by_date: bool = False
) -> None:
    """Normalise a feed's rows and overwrite its staging table.

    `partition_by_date` partitions the sales table by date, so that later merges rewrite only the affected partitions.
    """
    store.replace(
        feed.staging_table,
        feed.normalise(raw_df),
        ["date"] if partition_by_date and feed == SALES else [],
    )
    log.info("Staged %s in %s", feed.name, feed.staging_table)


def stage_feed_strict(
    store: TableStore, feed: Feed, raw_df: DataFrame, partition_by_date: bool = False
) -> DataFrame:
    """Stage a dated feed only if all its date strings parse; otherwise leave its staging table unchanged.

    Returns each invalid `date_text` with its `row_count`.
    """
    invalid_dates = materialize(
        raw_df.groupBy(col("date").alias("date_text"))
        .agg(count("*").alias("row_count"))
        .filter(is_unreadable_date(col("date_text")))
    )
    if invalid_dates.isEmpty():
        stage_feed(store, feed, raw_df, partition_by_date)
    else:
        log.warning("Refused %s: it has unreadable dates", feed.name)
    return invalid_dates


def ingest_feed(
    store: TableStore,
    feed: Feed,
    path: str,
    strict: bool = False,
    partition_by_date: bool = False,
) -> None:
    """Load the CSV file or directory at `path` into the feed's staging table.

    A header mismatch fails the load. Unparseable dates become null, or fail the load if `strict` is set.
    """
    raw_df = read_csv(store.spark, feed, path)
    if not (strict and feed.is_dated):
        stage_feed(store, feed, raw_df, partition_by_date)
    elif example := stage_feed_strict(store, feed, raw_df, partition_by_date).first():
        raise UnreadableDatesError(
            f"{feed.name} has unreadable dates, such as {example.date_text!r}"
        )


def ingest_all(
    store: TableStore,
    input_dir: str,
    strict: bool = False,
    partition_by_date: bool = False,
) -> None:
    """Load the five feeds in `input_dir` concurrently; the stage fails if any load fails."""

    def load_feed(feed: Feed) -> None:
        ingest_feed(store, feed, feed.path_in(input_dir), strict, partition_by_date)

    run_concurrently(store.spark, load_feed, ALL_FEEDS)


def read_staged(store: TableStore, feed: Feed) -> DataFrame:
    """Read the feed's columns from its staging table."""
    return store.read(feed.staging_table).select(feed.columns)


def staged_feeds(store: TableStore) -> Feeds:
    """Read all five staging tables."""
    return Feeds.load(lambda feed: read_staged(store, feed))


def staging_report(store: TableStore) -> DataFrame:
    """Return one row per staging table with its size, null count and date range."""
    profiles = {
        feed.staging_table: profile_table(read_staged(store, feed))
        for feed in ALL_FEEDS
    }
    return stack_frames(profiles, "table_name")


def drop_staging(store: TableStore) -> None:
    """Drop any existing staging tables and their data, leaving other tables untouched."""
    for table in STAGING_TABLES:
        store.drop(table)
    log.info("Dropped the staging tables")
