"""Run the retail feature mart's jobs, as a whole day or one stage at a time."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shelfcast.forecasting.publishing import publish_forecast
from shelfcast.models.baseline import DAILY_BASELINE, Baseline
from shelfcast.models.learners import Forest
from shelfcast.models.shapley import explain_rows
from shelfcast.plans import training
from shelfcast.plans.daily import DailyRun, DailySettings
from shelfcast.plans.ingest import drop_staging, ingest_all, read_staged, staging_report
from shelfcast.plans.lookup_changes import apply_lookup_changes
from shelfcast.plans.merge import merge_deliveries
from shelfcast.plans.quarantine import QUARANTINE_TABLE, load_validated
from shelfcast.plans.run_log import RunLog
from shelfcast.plans.transform import (
    MART_TABLE,
    mart_report,
    read_mart,
    rebuild_mart,
    refresh_mart,
)
from shelfcast.reports import all_reports
from shelfcast.session import build_session, small_frame
from shelfcast.sources.archive import (
    CHANGE_SCHEMA,
    CHANGE_TABLE,
    DELIVERY_TABLE,
    write_tables,
)
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.database import Database
from shelfcast.sources.deliveries import read_landing_folder
from shelfcast.sources.feeds import ALL_FEEDS, SALES, STAGING_TABLES
from shelfcast.sources.run_tables import HISTORY_TABLE, IMPORTANCE_TABLE
from shelfcast.sources.table_store import TABLE_STATE_SCHEMA, inventory
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.enrichment import LIVE_MART_TABLE
from shelfcast.streaming.ingest import landed_sales, start_ingest
from shelfcast.streaming.jobs import LIVE_TABLES
from shelfcast.streaming.landing import landing_report, start_following

# Maps JDBC properties to environment variables, which keeps secrets off the command line.
CREDENTIAL_VARIABLES = {
    "user": "SHELFCAST_DB_USER",
    "password": "SHELFCAST_DB_PASSWORD",
}

_PROCESS_SETTINGS = {
    # Use a Hive metastore so that table definitions persist across processes.
    "spark.sql.catalogImplementation": "hive",
    # For local mode. Under `spark-submit`, the driver heap is sized before this setting is read.
    "spark.driver.memory": "8g",
}


def _create_run_log(spark: SparkSession, options: Namespace) -> RunLog:
    run_log = RunLog.inside(Warehouse(spark, options.warehouse))
    if not options.jdbc_url:
        return run_log
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    driver = {"driver": options.jdbc_driver} if options.jdbc_driver else {}
    return RunLog(
        Database(spark, options.jdbc_url, credentials | driver, options.connections),
        run_log.artifact_dir,
    )


def _create_baseline(options: Namespace) -> Baseline:
    split_params = {
        "features_per_split": options.features_per_split,
        "min_leaf_rows": options.min_leaf_rows,
    }
    return Baseline(
        Forest(options.trees, options.max_depth, **split_params), options.sample_size
    )


def _read_lookup_changes(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.changes is None:
        return small_frame(spark, [], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(options.changes)


def daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, transform, train and clean up. A failed run resumes when given the same --run-time."""
    settings = DailySettings(
        _create_baseline(options), options.strict_dates, options.by_date
    )
    return DailyRun(
        options.input, _create_run_log(spark, options), options.run_time, settings
    ).run()


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the five staging tables from the CSV feeds."""
    store = _create_run_log(spark, options).store
    ingest_all(store, options.input, options.strict_dates, options.by_date)
    return staging_report(store)


def transform(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the mart from the staging tables."""
    store = _create_run_log(spark, options).store
    landed = (
        landed_sales(Warehouse(spark, options.warehouse))
        if options.with_landed
        else None
    )
    rebuild_mart(store, options.by_date, landed)
    return mart_report(store).orderBy(desc("date"))


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit the baseline on a sample of the mart and log the run."""
    run_log = _create_run_log(spark, options)
    return run_log.record(
        training.train(
            run_log, options.run_time, _create_baseline(options), options.mart_table
        )
    )


def cleanup(spark: SparkSession, options: Namespace) -> None:
    """Drop the staging tables."""
    drop_staging(_create_run_log(spark, options).store)


def status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show which tables of the daily run exist, and their sizes."""
    tables = [*STAGING_TABLES, MART_TABLE, HISTORY_TABLE, IMPORTANCE_TABLE]
    return small_frame(
        spark,
        inventory(_create_run_log(spark, options).store, tables),
        TABLE_STATE_SCHEMA,
    )


def score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict every row of the mart with the model of a logged run."""
    return training.score_mart(
        _create_run_log(spark, options), options.run_id, options.mart_table
    )


def explain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute Shapley feature attributions for every row of the mart using a logged forest."""
    run_log = _create_run_log(spark, options)
    return explain_rows(
        read_mart(run_log.store, options.mart_table), run_log.model_path(options.run_id)
    )


def retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit a challenger for each recent month that has none, and promote it if it beats the serving model."""
    run_log = _create_run_log(spark, options)
    training.retrain_monthly(run_log, read_mart(run_log.store, options.mart_table))
    return training.serving_decisions(run_log)


def forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish a forecast per store and family for the two weeks after the last staged sale."""
    warehouse = Warehouse(spark, options.warehouse)
    return publish_forecast(warehouse, read_staged(warehouse, SALES))


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load delivered files line by line, and quarantine the lines that an unvalidated load would corrupt."""
    warehouse = Warehouse(spark, options.warehouse)
    load_validated(warehouse, read_landing_folder(spark, options.landing))
    return warehouse.read(QUARANTINE_TABLE)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge delivered sales files into staging and rebuild the affected mart dates."""
    warehouse = Warehouse(spark, options.warehouse)
    merge_deliveries(warehouse, read_landing_folder(spark, options.landing))
    refresh_mart(warehouse)


def amend(spark: SparkSession, options: Namespace) -> None:
    """Apply changes to the staged receipts, stores, oil prices and holidays, and rebuild the affected mart rows."""
    warehouse = Warehouse(spark, options.warehouse)
    apply_lookup_changes(warehouse, _read_lookup_changes(spark, options))
    refresh_mart(warehouse)


def follow(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge files for all five feeds from a landing folder into staging, and keep the mart up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    start_following(warehouse, options.landing, options.every).awaitTermination()
    return landing_report(warehouse)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Append each sales file that lands in a folder to staging, exactly once."""
    start_ingest(
        Warehouse(spark, options.warehouse), options.landing, options.every
    ).awaitTermination()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from new CSV files in the sales and receipts folders."""
    warehouse = Warehouse(spark, options.warehouse)
    LIVE_TABLES[options.table](
        warehouse, options.input, options.every
    ).awaitTermination()


def archive(spark: SparkSession, options: Namespace) -> None:
    """Copy the feeds, the delivered files and the run log into a new archive for reporting."""
    feeds = {
        feed.name: read_csv(spark, feed, feed.path_in(options.input))
        for feed in ALL_FEEDS
    }
    deliveries = {DELIVERY_TABLE: read_landing_folder(spark, options.landing)}
    changes = {CHANGE_TABLE: _read_lookup_changes(spark, options)}
    write_tables(
        spark,
        options.archive,
        feeds | deliveries | changes | _create_run_log(spark, options).tables(),
    )


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the predefined queries over an archive."""
    return all_reports()[options.name](spark, options.archive)


def _utc_time(text: str) -> datetime:
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "name": {
        "choices": sorted(all_reports()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {
        "choices": list(LIVE_TABLES),
        "help": "what to keep current; 'scores' uses the serving model",
    },
    "--input": {"required": True, "help": "folder with the five CSV feeds"},
    "--landing": {"required": True, "help": "folder in which delivered files land"},
    "--archive": {"required": True, "help": "folder with one <table>.parquet per feed"},
    "--warehouse": {"required": True, "help": "folder for tables and model artifacts"},
    "--jdbc-url": {"help": "keep the tables in this SQL database instead"},
    "--jdbc-driver": {"help": "class name of its JDBC driver"},
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "parallel ones per table (%(default)s)",
    },
    "changes": {"help": "Parquet table of upserts and deletes for the lookups"},
    "--changes": {"help": "Parquet table of upserts and deletes for the lookups"},
    "--with-landed": {
        "action": "store_true",
        "help": "add the sales that 'watch' has loaded",
    },
    "--live": {
        "action": "store_const",
        "dest": "mart_table",
        "const": LIVE_MART_TABLE,
        "default": MART_TABLE,
        "help": "use the mart that 'stream mart' appends to",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "refuse a feed that has unreadable dates",
    },
    "--by-date": {
        "action": "store_true",
        "help": "partition new tables by date, which makes merges cheap",
    },
    "--run-time": {
        "type": _utc_time,
        "default": "now",
        "help": "ISO time that names the run; UTC unless stated",
    },
    "--trees": {
        "type": int,
        "default": Forest.trees,
        "help": "trees in the forest (%(default)s)",
    },
    "--max-depth": {
        "type": int,
        "default": Forest.max_depth,
        "help": "their greatest depth (%(default)s)",
    },
    "--features-per-split": {
        "default": Forest.features_per_split,
        "help": "'all', 'sqrt' or a share (%(default)s)",
    },
    "--min-leaf-rows": {
        "type": int,
        "default": Forest.min_leaf_rows,
        "help": "fewest rows in a leaf (%(default)s)",
    },
    "--sample-size": {
        "type": int,
        "default": DAILY_BASELINE.sample_size,
        "help": "mart rows drawn (%(default)s)",
    },
    "--run-id": {"required": True, "help": "the run whose model to use"},
    "--every": {
        "help": "keep looking for files at this interval, such as '10 minutes'; else stop when caught up"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "--conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}
_STORAGE_OPTIONS = ["--warehouse", "--jdbc-url", "--jdbc-driver", "--connections"]
_LOAD_OPTIONS = ["--input", "--strict-dates", "--by-date"]
_FIT_OPTIONS = [
    "--run-time",
    "--trees",
    "--max-depth",
    "--features-per-split",
    "--min-leaf-rows",
    "--sample-size",
]
_COMMANDS = {
    daily: [*_STORAGE_OPTIONS, *_LOAD_OPTIONS, *_FIT_OPTIONS],
    ingest: [*_STORAGE_OPTIONS, *_LOAD_OPTIONS],
    transform: [*_STORAGE_OPTIONS, "--by-date", "--with-landed"],
    train: [*_STORAGE_OPTIONS, *_FIT_OPTIONS, "--live"],
    cleanup: _STORAGE_OPTIONS,
    status: _STORAGE_OPTIONS,
    score: [*_STORAGE_OPTIONS, "--run-id", "--live", "--output"],
    explain: [*_STORAGE_OPTIONS, "--run-id", "--live", "--output"],
    retrain: [*_STORAGE_OPTIONS, "--live"],
    forecast: ["--warehouse", "--output"],
    validate: ["--warehouse", "--landing"],
    merge: ["--warehouse", "--landing"],
    amend: ["changes", "--warehouse"],
    follow: ["--warehouse", "--landing", "--every", "--output"],
    watch: ["--warehouse", "--landing", "--every"],
    stream: ["table", "--warehouse", "--input", "--every"],
    archive: [*_STORAGE_OPTIONS, "--input", "--landing", "--changes", "--archive"],
    report: ["name", "--archive", "--output"],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's `command` attribute is the subcommand's handler."""
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for name in [*option_names, "--conf"]:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser.parse_args(argv)


def run_command(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command and write or print its result, if any."""
    result = options.command(spark, options)
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark session."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    with build_session(
        f"shelfcast {options.command.__name__}", _PROCESS_SETTINGS | dict(options.conf)
    ) as spark:
        run_command(spark, options)
