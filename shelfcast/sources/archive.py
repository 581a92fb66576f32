"""Access to the archive, a directory of `<table>.parquet` tables for the feeds, the deliveries and the run log.

Feeds are archived raw, before normalisation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import run_concurrently, repartition_for_parallelism
from shelfcast.sources.deliveries import DELIVERY_SCHEMA, LINES_BEFORE
from shelfcast.sources.feeds import Feed, Feeds
from shelfcast.sources.run_tables import (
    HISTORY_TABLE,
    IMPORTANCE_SCHEMA,
    IMPORTANCE_TABLE,
    RUN_SCHEMA,
)

DELIVERY_TABLE = "csv_files"
CHANGE_TABLE = "lookup_changes"
CHANGE_SCHEMA = (
    "change_id bigint, received_at timestamp, feed string, action string, date string, store_nbr bigint, "
    "transactions int, dcoilwtico double, city string, state string, type string, cluster int, locale string, "
    "locale_name string, description string, transferred string"
)


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def write_tables(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the named tables to the archive. An existing table raises an error and is left unchanged."""
    run_concurrently(
        spark,
        lambda table: tables[table].write.parquet(f"{data_dir}/{table}.parquet"),
        tables,
    )


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed as it was delivered, with dates still as strings."""
    return _read(spark, data_dir, feed.name, feed.schema)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and normalise a feed."""
    return feed.normalise(read_raw_feed(spark, data_dir, feed))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read and normalise all five feeds."""
    return Feeds.load(lambda feed: read_feed(spark, data_dir, feed))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed deliveries, with one row per file or per part of a large file."""
    has_parts = (
        LINES_BEFORE
        in spark.read.parquet(f"{data_dir}/{DELIVERY_TABLE}.parquet").columns
    )
    schema = (
        f"{DELIVERY_SCHEMA}, {LINES_BEFORE} bigint" if has_parts else DELIVERY_SCHEMA
    )
    return repartition_for_parallelism(_read(spark, data_dir, DELIVERY_TABLE, schema))


def read_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup change log, with one row per upsert or delete, using the source feed's column names."""
    return _read(spark, data_dir, CHANGE_TABLE, CHANGE_SCHEMA)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training run history, with one row per run."""
    return _read(spark, data_dir, HISTORY_TABLE, RUN_SCHEMA)


def read_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature importances of previous training runs."""
    return _read(spark, data_dir, IMPORTANCE_TABLE, IMPORTANCE_SCHEMA)
