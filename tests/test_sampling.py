"""Tests for deterministic, exact-size sampling and train/test splits."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shelfcast.features.mart import mart_of_archive, sample_mart
from shelfcast.models.queries import train_test_split, training_sample
from shelfcast.operators import sampling
from shelfcast.operators.sampling import (
    TEST,
    repartition_by_value,
    sample_in_place,
    sample_rows,
    split_rows,
)
from shelfcast.sources.archive import read_feed, read_feeds
from shelfcast.sources.feeds import SALES
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.samples import write_archive

DUPLICATED_ROW = (None, None)


@pytest.fixture
def rows(spark, monkeypatch):
    """Return 9,001 rows, a third of them identical, with the per-task row limit patched to far below that."""
    monkeypatch.setattr(sampling, "ROWS_PER_TASK", 500)
    number = when(col("id") >= 3000, col("id"))
    return spark.range(9001).select(
        number.alias("number"), (number % 2).alias("parity")
    )


@pytest.mark.parametrize("sample", [sample_in_place, sample_rows])
def test_sample_has_exact_size_and_treats_duplicates_as_separate_rows(rows, sample):
    sample_counts = Counter(sample(rows, 3000, seed=1).collect())
    assert sample_counts.total() == 3000
    assert sample_counts <= Counter(rows.collect())
    assert sample_counts[DUPLICATED_ROW] == pytest.approx(1000, abs=100)
    assert sum(row.parity == 1 for row in sample_counts) == pytest.approx(1000, abs=100)


def test_sample_in_place_does_not_shuffle(rows):
    assert "Exchange" not in physical_plan(sample_in_place(rows, 200, seed=1))


def test_sample_depends_on_seed_but_not_row_order(rows):
    sample_counts = Counter(sample_rows(rows, 200, seed=1).collect())
    assert (
        Counter(sample_rows(rows.repartition(7), 200, seed=1).collect())
        == sample_counts
    )
    assert Counter(sample_rows(rows, 200, seed=2).collect()) != sample_counts


def test_split_has_exact_sizes_and_treats_duplicates_as_separate_rows(rows):
    split = split_rows(rows, 0.2, seed=1).collect()
    holdout_counts = Counter(row[:2] for row in split if row.split == TEST)
    assert Counter(row[:2] for row in split) == Counter(rows.collect())
    assert holdout_counts.total() == 1801
    assert holdout_counts[DUPLICATED_ROW] == pytest.approx(600, abs=80)


def test_split_is_independent_of_row_order(rows):
    assert_rows(
        split_rows(rows.repartition(7), 0.2, seed=1), split_rows(rows, 0.2, seed=1)
    )


def test_split_rebalances_skewed_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(1000).withColumn("key", col("id") >= 0).repartition("key")
    partition_sizes = (
        split_rows(skewed_df, 0.2, seed=1)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 400


@pytest.mark.parametrize(
    ("size", "share", "n_test"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (4, 0, 0), (4, 1, 4)],
)
def test_holdout_size_is_rounded_up_without_float_error(spark, size, share, n_test):
    assert (
        split_rows(spark.range(size), share, seed=1)
        .filter(col("split") == TEST)
        .count()
        == n_test
    )


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_rows(spark.range(5), 20, seed=1)


def test_small_mart_sample_contains_all_rows(spark, awkward_archive, awkward_mart):
    assert_rows(training_sample(spark, awkward_archive), awkward_mart)


def test_large_mart_sample_is_deterministic_and_representative(
    spark, medium_archive, configure
):
    mart, sample = (
        query(spark, medium_archive).toArrow()
        for query in (mart_of_archive, training_sample)
    )

    def count_by(table, columns):
        return Counter(
            zip(*(table[column].to_pylist() for column in columns), strict=True)
        )

    assert len(mart) > len(sample) == 80_000
    assert count_by(sample, mart.column_names) <= count_by(mart, mart.column_names)
    for columns in (["family"], ["store_nbr"], ["year", "month"]):
        sampled = count_by(sample, columns)
        assert all(
            abs(n / len(mart) - sampled[key] / 80_000) < 0.01
            for key, n in count_by(mart, columns).items()
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    second_sample = training_sample(spark, medium_archive).toArrow()
    assert count_by(second_sample, mart.column_names) == count_by(
        sample, mart.column_names
    )


def test_mart_rows_from_join_fan_out_are_sampled_separately(spark, tmp_path):
    sales = [
        (store, "2024-01-01", store, "TEA", 1.0, 0)
        for store in (1, 2)
        for _ in range(50 * store)
    ]
    archive = write_archive(
        tmp_path,
        {"daily_sales": sales, "daily_transactions": [("2024-01-01", 1, 5)] * 38},
    )
    sample_counts = Counter(
        row.id for row in sample_mart(read_feeds(spark, archive), 400, seed=1).collect()
    )
    assert (sample_counts.total(), sample_counts[2]) == (400, pytest.approx(20, abs=12))


def test_repartition_by_value_distributes_duplicates_and_ignores_row_order(rows):
    first, second = (
        repartition_by_value(df, 5).select("*", spark_partition_id())
        for df in (rows, rows.repartition(7))
    )
    assert_rows(first, second)
    assert_rows(first.select(rows.columns), rows)
    assert len({row[2] for row in first.collect() if row[:2] == DUPLICATED_ROW}) > 1


def test_train_test_split_preserves_edge_case_rows(spark, awkward_archive):
    sales = read_feed(spark, awkward_archive, SALES)
    split = train_test_split(spark, awkward_archive)
    assert_rows(split.drop("split"), sales)
    assert split.filter(col("split") == TEST).count() == math.ceil(sales.count() / 5)
