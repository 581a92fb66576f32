"""Jobs that run on the archive in `data_dir`. Each uses a new temporary warehouse and returns the data it wrote."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.mart import mart_of_archive
from shelfcast.features.receipts import STORE_DAY
from shelfcast.functions.predicates import on_dates
from shelfcast.models.baseline import FULL_MART_BASELINE
from shelfcast.models.encoding import SALE_COLUMNS, select_model_columns, no_sales
from shelfcast.models.learners import FULL_DATA_FOREST, Boosting
from shelfcast.models.metrics import residual_table
from shelfcast.models.validation import (
    HOLD_OUT,
    History,
    compare_models,
    max_months_spanned,
)
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.sampling import TEST, TRAIN, filter_split
from shelfcast.plans.ingest import read_staged, stage_feed, stage_feed_strict
from shelfcast.session import run_concurrently, stored, repartition_for_parallelism
from shelfcast.sources.archive import (
    read_deliveries,
    read_feeds,
    read_lookup_changes,
    read_raw_feed,
)
from shelfcast.sources.feeds import ALL_FEEDS, SALES, TRANSACTIONS, Feed
from shelfcast.sources.warehouse import Warehouse
