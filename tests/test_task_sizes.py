"""Tests that jobs whose tasks buffer most of an input split use small splits and restore the session config."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_add, lit, sqrt

from shelfcast.forecasting.backtest import backtest_weekday_mean
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.sampling import split_rows
from tests.samples import day

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def sales(spark):
    columns = {
        "date": date_add(lit(day(0)), col("id").cast("int")),
        "sales": sqrt("id"),
    }
    return spark.range(90).withColumns(
        {"store_nbr": lit(1), "family": lit("TEA"), "onpromotion": lit(0)} | columns
    )


@pytest.fixture
def split_sizes(spark, sales, monkeypatch):
    """Record the configured input split size at each Parquet write or checkpoint."""
    sizes = []
    original_size = spark.conf.get(SPLIT_SETTING)

    def record_split_size(action):
        def wrapper(*args, **kwargs):
            sizes.append(spark.conf.get(SPLIT_SETTING))
            return action(*args, **kwargs)

        return wrapper

    for cls, method_name in ((DataFrameWriter, "parquet"), (type(sales), "checkpoint")):
        monkeypatch.setattr(
            cls, method_name, record_split_size(getattr(cls, method_name))
        )
    yield sizes
    assert spark.conf.get(SPLIT_SETTING) == original_size


def test_exact_quantiles_counts_values_using_small_input_splits(sales, split_sizes):
    exact_quantiles(sales, ["family"], "sales", {"median": 0.5})
    assert split_sizes == [str(16 * 2**20)]


def test_backtest_computes_daily_totals_using_small_input_splits(sales, split_sizes):
    assert backtest_weekday_mean(sales).count() == 4
    assert split_sizes == [str(16 * 2**20)]


def test_split_rows_counts_duplicates_using_small_input_splits(sales, split_sizes):
    split_rows(sales, 0.2, seed=1)
    assert split_sizes == [str(16 * 2**20)]
