"""Queries for training data, model fitting and diagnostics over the archive in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.features.mart import mart_of_archive, sample_mart
from shelfcast.functions.numbers import has_log_target
from shelfcast.models import validation, yardstick
from shelfcast.models.baseline import DAILY_BASELINE
from shelfcast.models.encoding import (
    CATEGORICAL_PREDICTORS,
    Encoding,
    extract_features_and_target,
    select_model_columns,
    select_model_columns_without_ids,
)
from shelfcast.models.fitting import fit_model
from shelfcast.models.learners import FULL_DATA_FOREST
from shelfcast.models.permutation import PERMUTATION_SCHEMA, rank_predictors
from shelfcast.models.what_if import WHAT_IF_SCHEMA, promotion_effect
from shelfcast.operators.indicators import Indicators
from shelfcast.operators.sampling import split_rows
from shelfcast.session import small_frame, stored, repartition_for_parallelism
from shelfcast.sources.archive import read_feed, read_feeds
from shelfcast.sources.feeds import SALES
from shelfcast.sources.warehouse import Warehouse

INDICATOR_TABLE = "model_indicators"


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven model columns of the full mart, with the log-scale target."""
    return extract_features_and_target(mart_of_archive(spark, data_dir))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 80,000 mart rows, for quick training."""
    return sample_mart(
        read_feeds(spark, data_dir), DAILY_BASELINE.sample_size, DAILY_BASELINE.seed
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows, with exactly 20% randomly assigned to the test set."""
    return split_rows(
        read_feed(spark, data_dir, SALES),
        DAILY_BASELINE.test_share,
        DAILY_BASELINE.seed,
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart row's categorical columns and active indicator names, and save all indicator names in order."""
    df = stored(mart_of_archive(spark, data_dir).select("id", *CATEGORICAL_PREDICTORS))
    indicators = Indicators.fit(df, CATEGORICAL_PREDICTORS)
    Warehouse.scratch(spark).replace(INDICATOR_TABLE, indicators.table)
    return indicators.locate(df).select(
        "id",
        *CATEGORICAL_PREDICTORS,
        indicators.active_names().alias("active"),
        lit(len(indicators)).alias("n_indicators"),
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix of the full mart as labels and sparse vectors."""
    df = stored(select_model_columns(mart_of_archive(spark, data_dir)))
    return Encoding.fit(df).sparse_matrix(df)


def eval_rmse_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 for the series-mean baseline, which predicts the mean of each store and family."""
    return yardstick.series_mean_metrics(read_feed(spark, data_dir, SALES))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series-mean baseline's errors by family, store type, cluster, weekday and holiday type."""
    df = stored(
        mart_of_archive(spark, data_dir).select(
            "store_nbr", "sales", *yardstick.SEGMENT_COLUMNS
        )
    )
    return yardstick.errors_by_segment(yardstick.predict_series_mean(df))


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the series-mean baseline's residuals per band of fitted values."""
    return yardstick.residual_bands(
        yardstick.predict_series_mean(read_feed(spark, data_dir, SALES))
    )


def forest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the last three four-week periods, each from a forest trained on earlier rows."""
    return validation.rolling_origin(mart_of_archive(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forests with four different maximum depths on the most recent four weeks."""
    return validation.tune_depth(mart_of_archive(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily baseline model's predictors by the drop in holdout R2 when each is permuted."""
    trial = DAILY_BASELINE.fit(mart_of_archive(spark, data_dir))
    return (
        rank_predictors(trial) if trial else small_frame(spark, [], PERMUTATION_SCHEMA)
    )


def promotion_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion uplift in units per family and month, using a forest trained on the full mart."""
    df = stored(select_model_columns_without_ids(mart_of_archive(spark, data_dir)))
    model = fit_model(df.filter(has_log_target()), FULL_DATA_FOREST)
    return (
        promotion_effect(model, repartition_for_parallelism(df))
        if model
        else small_frame(spark, [], WHAT_IF_SCHEMA)
    )
