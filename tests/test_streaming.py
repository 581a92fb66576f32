"""Tests that streaming jobs converge to the batch result despite late-arriving data and crashes."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.features.series import compute_daily_totals
from shelfcast.models.encoding import SALE_COLUMNS
from shelfcast.sources.archive import read_feeds
from shelfcast.sources.feeds import ALL_FEEDS, SALES, TRANSACTIONS
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import jobs
from shelfcast.streaming.enrichment import LIVE_MART_TABLE
from shelfcast.streaming.pairing import sales_with_receipts
from shelfcast.streaming.series_state import SERIES_FEATURES_TABLE, series_features
from shelfcast.streaming.totals import TOTALS_TABLE, store_day_totals
from tests.comparison import assert_rows
from tests.inspection import crash_after, on_table
from tests.samples import edge_case_tables, day, write_csv_file

MONTH_IN_SECONDS = 30 * 24 * 3600


@pytest.fixture
def feeds(spark, awkward_archive):
    return read_feeds(spark, awkward_archive)


@pytest.fixture
def replay(warehouse, tmp_path):
    """Return a function that writes feeds in three randomly ordered batches and runs a job after each.

    Each batch's modification time is a month earlier than the previous one's. Optional crashes are
    injected into the first attempt at the second and third batches.
    """
    input_dir = tmp_path / "input"
    tables = edge_case_tables()

    def run(job, streaming_feeds=(SALES,), crashes=(None, None)):
        for feed in ALL_FEEDS:
            random.Random(4).shuffle(tables[feed.name])
            if feed not in streaming_feeds:
                write_csv_file(
                    input_dir / feed.file_name, feed.columns, tables[feed.name]
                )
        for batch_index, crash in enumerate([None, *crashes]):
            for feed in streaming_feeds:
                path = input_dir / feed.file_name / f"{batch_index}.csv"
                write_csv_file(path, feed.columns, tables[feed.name][batch_index::3])
                os.utime(path, (0, (600 - batch_index) * MONTH_IN_SECONDS))
            if crash:
                with crash, pytest.raises(StreamingQueryException, match="Interrupted"):
                    job(warehouse, str(input_dir)).awaitTermination()
            job(warehouse, str(input_dir)).awaitTermination()

    return run


def is_finite(value):
    return value is not None and math.isfinite(value)


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.live_totals, TOTALS_TABLE), (jobs.live_series, SERIES_FEATURES_TABLE)],
)
def test_one_late_row_rewrites_one_partition(warehouse, tmp_path, job, table):
    def ingest_and_list_files(file_name, rows):
        write_csv_file(
            tmp_path / "input" / SALES.file_name / file_name, SALES.columns, rows
        )
        job(warehouse, str(tmp_path / "input")).awaitTermination()
        return set(warehouse.read(table).inputFiles())

    files_before = ingest_and_list_files(
        "first.csv", [(i, day(i % 5), i % 7, "TEA", 1.0, 0) for i in range(35)]
    )
    files_after = ingest_and_list_files("late.csv", [(99, day(1), 3, "TEA", 1.0, 0)])
    assert len(files_before) >= 5
    assert len(files_before - files_after) == len(files_after - files_before) == 1


def test_streaming_mart_matches_batch_mart(replay, warehouse, awkward_mart):
    replay(jobs.live_mart)
    assert_rows(warehouse.read(LIVE_MART_TABLE), awkward_mart)


def test_totals_deduplicate_redelivered_rows(replay, warehouse, feeds):
    mid_write_crash = crash_after(Warehouse, "drop_partitions", on_table(TOTALS_TABLE))
    replay(
        jobs.live_totals,
        crashes=(mid_write_crash, crash_after(Warehouse, "replace_matching")),
    )
    rows_by_store_day = defaultdict(list)
    for row in feeds.sales.dropna(subset=["date", "store_nbr"]).distinct().collect():
        rows_by_store_day[row.date, row.store_nbr].append(row)
    expected = [
        (
            *key,
            len(rows),
            math.fsum(r.sales for r in rows if is_finite(r.sales)),
            sum(r.onpromotion > 0 for r in rows),
        )
        for key, rows in rows_by_store_day.items()
    ]
    assert_rows(store_day_totals(warehouse), expected)


def test_sales_and_transactions_are_joined_regardless_of_arrival_order(
    replay, warehouse, feeds
):
    crashes = crash_after(Warehouse, "overwrite_partition"), crash_after(
        Warehouse, "drop_partitions"
    )
    replay(jobs.live_pairs, (SALES, TRANSACTIONS), crashes)
    joined_df = feeds.sales.join(feeds.transactions, ["date", "store_nbr"]).select(
        *SALE_COLUMNS, "transactions"
    )
    expected = [
        (*sale, count, sale[-1] / count if is_finite(sale[-1]) and count > 0 else None)
        for *sale, count in joined_df.fillna({"transactions": 0}).collect()
    ]
    assert_rows(sales_with_receipts(warehouse), expected)


def test_series_features_include_late_arriving_rows(replay, warehouse, feeds):
    replay(
        jobs.live_series,
        crashes=(
            crash_after(Warehouse, "append"),
            crash_after(Warehouse, "replace_matching"),
        ),
    )
    rows_by_series, expected = defaultdict(list), []
    for row in compute_daily_totals(feeds.sales).orderBy("date").collect():
        rows_by_series[row.store_nbr, row.family].append(row)
    for key, daily_rows in rows_by_series.items():
        last, last_promotion = daily_rows[-1], max(
            (row.date for row in daily_rows if row.promoted), default=None
        )
        recent = [row.sales for row in daily_rows if (last.date - row.date).days < 28]
        n_rows = sum(row.row_count for row in daily_rows)
        expected.append(
            (
                *key,
                n_rows,
                last.date,
                last.sales,
                len(recent),
                sum(recent) / len(recent),
                last_promotion,
            )
        )
    assert_rows(series_features(warehouse), expected)
