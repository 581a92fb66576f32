"""Tests for loading feeds into staging tables and dropping those tables. The malformed feeds are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from shelfcast.plans.ingest import (
    UnreadableDatesError,
    drop_staging,
    ingest_all,
    ingest_feed,
    read_staged,
    staging_report,
)
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import ALL_FEEDS, OIL, SALES, STORES
from tests.comparison import assert_rows
from tests.samples import edge_case_tables, day, write_csv_file, write_feeds


def test_reingest_overwrites_staging_and_preserves_edge_case_rows(
    spark, warehouse, awkward_archive, tmp_path
):
    ingest_all(
        warehouse,
        write_feeds(tmp_path / "yesterday", {"oil_prices": [("2020-01-01", 1.0)]}),
    )
    ingest_all(warehouse, write_feeds(tmp_path / "today", edge_case_tables()))
    for feed in ALL_FEEDS:
        assert_rows(
            read_staged(warehouse, feed), read_feed(spark, awkward_archive, feed)
        )


def test_staging_report_profiles_normalised_tables(warehouse, tmp_path):
    sales = [
        (1, "2024-01-03", 1, "TEA", 1.0, None),
        (2, "2024-1-1", 1, "", 1.0, 0),
        (3, "n/a", 1, "TEA", 1.0, 0),
    ]
    ingest_all(warehouse, write_feeds(tmp_path / "input", {"daily_sales": sales}))
    report = {row.table_name: row[1:] for row in staging_report(warehouse).collect()}
    assert report[SALES.staging_table] == (3, 6, 2, day(0), day(2))
    assert report[STORES.staging_table] == (0, 5, 0, None, None)


def test_ingest_fails_on_missing_feed(warehouse, tmp_path):
    write_csv_file(tmp_path / "input" / OIL.file_name, OIL.columns, [])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_all(warehouse, str(tmp_path / "input"))


def test_feed_with_invalid_header_is_not_staged(warehouse, tmp_path):
    path = write_csv_file(
        tmp_path / "oil.csv", ["dcoilwtico", "date"], [(70.0, "2024-01-01")]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        ingest_feed(warehouse, OIL, path)
    assert not warehouse.exists(OIL.staging_table)


def test_invalid_header_leaves_staged_data_unchanged(warehouse, tmp_path):
    ingest_feed(
        warehouse,
        OIL,
        write_csv_file(tmp_path / "good.csv", OIL.columns, [("2024-01-01", 70.0)]),
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        ingest_feed(
            warehouse,
            OIL,
            write_csv_file(
                tmp_path / "bad.csv", ["dcoilwtico", "date"], [(1.0, "2024-01-02")]
            ),
        )
    assert_rows(read_staged(warehouse, OIL), [(day(0), 70.0)])


def test_strict_ingest_rejects_unparseable_dates_and_preserves_staged_data(
    warehouse, tmp_path
):
    valid_csv = write_csv_file(
        tmp_path / "readable.csv", OIL.columns, [("2024-1-1", 70.0), (None, 71.0)]
    )
    invalid_csv = write_csv_file(
        tmp_path / "unreadable.csv",
        OIL.columns,
        [("2024-01-02", 1.0), ("2024-02-30", 2.0)],
    )
    ingest_feed(warehouse, OIL, valid_csv, strict=True)
    with pytest.raises(UnreadableDatesError, match="2024-02-30"):
        ingest_feed(warehouse, OIL, invalid_csv, strict=True)
    assert_rows(read_staged(warehouse, OIL), [(day(0), 70.0), (None, 71.0)])


def test_cleanup_ignores_missing_tables_and_preserves_unrelated_tables(
    warehouse, frame
):
    for table in (SALES.staging_table, "weather_staging"):
        warehouse.append(table, frame([[1]], "id int"))
    drop_staging(warehouse)
    drop_staging(warehouse)
    assert not warehouse.exists(SALES.staging_table)
    assert warehouse.read("weather_staging").count() == 1
