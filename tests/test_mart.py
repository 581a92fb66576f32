"""Tests for the feature mart's business rules and physical plan."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.features.mart import (
    MART_COLUMNS,
    PARTIAL_KEYS_SETTING,
    build_mart,
    build_mart_by_date,
    mart_of_archive,
)
from shelfcast.models import queries as models
from shelfcast.sources.archive import read_feeds
from shelfcast.sources.feeds import Feeds
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.samples import write_archive


@pytest.fixture(scope="module")
def rows_by_id(spark, tmp_path_factory):
    tables = {
        "daily_sales": [
            (1, "2024-01-01", 1, "TEA", 3.0, None),
            (2, "2024-01-02", 1, "TEA", 4.0, 7),
            (3, "2024-01-02", 9, "TEA", 5.0, 0),
            (4, "2024-01-06", 1, "TEA", 6.0, 0),
            (5, "n/a", 1, "TEA", None, 0),
        ],
        "daily_transactions": [("2024-1-2", 1, 300), (None, 1, 999)],
        "stores": [(1, "Ash", "North", "A", 4)],
        "oil_prices": [
            ("2024-01-01", None),
            ("2024-01-02", 93.1),
            ("2024-01-08", 95.0),
        ],
        "holidays_events": [
            ("2024-01-01", "Holiday", "National", "Land", "New Year", "True"),
            ("2024-01-01", "Event", "National", "Land", "Final", "False"),
            ("2024-01-01", "Event", "National", "Land", "Replay", "False"),
            ("2024-01-02", "Holiday", "Regional", "North", "Founding", "True"),
            (
                "2024-01-02",
                "Holiday",
                "Local",
                "North",
                "A city named like the state",
                "False",
            ),
            ("2024-01-06", "Holiday", "Local", "Ash", "Fair", "False"),
        ],
    }
    rows = mart_of_archive(
        spark, write_archive(tmp_path_factory.mktemp("mart"), tables)
    ).collect()
    return {
        sale_id: [row for row in rows if row.id == sale_id] for sale_id in range(1, 6)
    }


def test_matched_row_is_fully_enriched_including_transferred_holidays(rows_by_id):
    [row] = rows_by_id[2]
    assert list(row.asDict()) == MART_COLUMNS
    assert row[3:] == (
        "TEA",
        7,
        4.0,
        "A",
        4,
        300,
        93.1,
        3,
        1,
        2024,
        False,
        "None",
        True,
        False,
    )


def test_emits_one_row_per_national_holiday_type(rows_by_id):
    assert sorted(row.holiday_type for row in rows_by_id[1]) == ["Event", "Holiday"]


def test_null_counts_default_to_zero_and_leading_null_price_is_backfilled(rows_by_id):
    assert {
        (row.onpromotion, row.store_transactions, row.oil_price)
        for row in rows_by_id[1]
    } == {(0, 0, 93.1)}


def test_unknown_store_has_null_attributes_and_no_regional_or_local_holiday(rows_by_id):
    [row] = rows_by_id[3]
    assert (
        row.store_type,
        row.cluster,
        row.is_regional_holiday,
        row.is_local_holiday,
    ) == (None, None, False, False)


def test_oil_price_is_null_for_unmatched_date(rows_by_id):
    [row] = rows_by_id[4]
    assert (row.oil_price, row.is_local_holiday) == (None, True)


def test_row_with_invalid_date_is_kept_and_joins_only_to_stores(rows_by_id):
    [row] = rows_by_id[5]
    assert (row.cluster, row.store_transactions, row.day_of_week, row.year) == (
        4,
        0,
        None,
        None,
    )


def test_sales_are_shuffled_once_when_transactions_cannot_be_broadcast(
    spark, small_archive, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(mart_of_archive(spark, small_archive))
    assert plan.count("BroadcastHashJoin") == 5
    assert len(re.findall(r"Exchange hashpartitioning\(store_nbr#\w+, date", plan)) == 2
    assert "Python" not in plan


def test_small_lookups_without_statistics_are_broadcast(
    spark, awkward_archive, awkward_mart
):
    # RDD-backed DataFrames have no size statistics, like tables read from a database.
    feeds = Feeds(
        *(
            spark.createDataFrame(df.rdd, df.schema)
            for df in read_feeds(spark, awkward_archive)
        )
    )
    mart = build_mart(feeds)
    plan = physical_plan(mart)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (5, 1)
    assert len(re.findall(r"Exchange hashpartitioning\(store_nbr#\w+, date", plan)) == 2
    assert_rows(mart, awkward_mart)


@pytest.mark.parametrize(
    "name",
    ["training_sample", "one_hot_drop_first", "feature_vectors", "error_by_segment"],
)
def test_query_joins_transactions_once(spark, awkward_archive, name):
    with patch.object(models, "stored", wraps=models.stored) as stored_spy:
        result = getattr(models, name)(spark, awkward_archive)
    plans = [
        physical_plan(df, "formatted")
        for df in (result, *(call.args[0] for call in stored_spy.call_args_list))
    ]
    assert sum(plan.count("daily_transactions.parquet") for plan in plans) == 1


def test_mart_is_unchanged_when_no_lookup_can_be_broadcast(
    spark, awkward_archive, awkward_mart, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.sources.fileCompressionFactor": "1e9",
        }
    )
    mart = mart_of_archive(spark, awkward_archive)
    assert "Broadcast" not in physical_plan(mart)
    assert "_salt" in physical_plan(mart)
    assert_rows(mart, awkward_mart)


def test_unused_columns_are_pruned(spark, small_archive):
    plan = physical_plan(
        mart_of_archive(spark, small_archive).select("sales", "cluster"), "formatted"
    )
    assert "ReadSchema: struct<date:string,store_nbr:bigint,sales:double>" in plan
    assert "description" not in plan


def test_hot_store_date_key_triggers_aqe_skew_join(spark, small_archive, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    sales = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "date_add(DATE '2023-01-01', CAST(IF(id % 3 = 0, 0, id % 400) AS INT)) AS date",
        "1L AS store_nbr",
        "'TEA' AS family",
        "sqrt(id) AS sales",
        "0 AS onpromotion",
    )
    mart = build_mart(read_feeds(spark, small_archive)._replace(sales=sales))
    mart.toArrow()
    assert "skew=true" in physical_plan(mart)


def test_transactions_join_shuffle_also_partitions_by_date(
    spark, awkward_archive, awkward_mart, configure
):
    configure(
        dict([PARTIAL_KEYS_SETTING, ("spark.sql.autoBroadcastJoinThreshold", "-1")])
    )
    feeds = read_feeds(spark, awkward_archive)
    mart = build_mart_by_date(feeds)
    date_partitions = {
        (row.date, row.task)
        for row in mart.withColumn("task", spark_partition_id()).collect()
    }
    assert len(date_partitions) == len(dict(date_partitions))
    assert_rows(mart, awkward_mart)
    assert_rows(build_mart_by_date(feeds, rows_per_task=15), awkward_mart)
