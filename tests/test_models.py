"""Tests for feature encoding and for model training, evaluation and persistence."""

import math

import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, collect_set, lit, when

from shelfcast.models.baseline import Baseline
from shelfcast.models.encoding import (
    PREDICTORS,
    Encoding,
    select_model_columns,
    select_labelled_rows,
)
from shelfcast.models.fitting import TrainingSet, fit_model
from shelfcast.models.learners import FULL_DATA_FOREST, Boosting, Forest
from shelfcast.models.metrics import compute_metrics
from shelfcast.models.sales_model import SalesModel
from tests.comparison import assert_rows

TWO_SUBFORESTS = Forest(trees=30, max_depth=3)
STUMP = Forest(trees=1, max_depth=1)


@pytest.fixture(
    scope="module",
    params=[TWO_SUBFORESTS, Boosting(trees=2, max_depth=3)],
    ids=["forest", "boosting"],
)
def model(request, awkward_mart):
    return fit_model(select_labelled_rows(awkward_mart), request.param)


def test_default_forest_has_200_trees_and_distinct_subforest_seeds(spark):
    subforests = Forest().estimators()
    assert sum(subforest.getNumTrees() for subforest in subforests) == 200
    assert {subforest.getMaxDepth() for subforest in subforests} == {16}
    assert len({subforest.getSeed() for subforest in subforests}) == len(subforests)


def test_feature_vectors_match_sparse_matrix(awkward_mart):
    encoding = Encoding.fit(awkward_mart)
    vectors = (
        encoding.with_features(select_labelled_rows(awkward_mart))
        .select("id", "features")
        .collect()
    )
    assert all(isinstance(vector, SparseVector) for _, vector in vectors)
    expected = [
        (sale_id, vector.indices.tolist(), vector.values.tolist())
        for sale_id, vector in vectors
    ]
    assert_rows(
        encoding.sparse_matrix(awkward_mart).select("id", "positions", "entries"),
        expected,
    )


def test_dense_scoring_features_match_sparse_features(awkward_mart):
    encoding = Encoding.fit(awkward_mart)
    sparse_df = encoding.with_features(
        select_model_columns(awkward_mart)
    ).withColumnRenamed("features", "sparse")
    for row in encoding.with_fast_features(sparse_df).collect():
        assert row.features.values.tolist() == row.sparse.toArray().tolist()


def test_every_row_is_scored_within_training_range(model, awkward_mart):
    unseen_df = awkward_mart.withColumns({"family": lit("NEW"), "cluster": lit(99)})
    predictions = (
        model.predict(awkward_mart.union(unseen_df))
        .groupBy(PREDICTORS)
        .agg(collect_set("predicted_sales"))
    )
    min_sales, max_sales = model.sales_range
    assert all(
        len(row[-1]) == 1 and min_sales <= row[-1][0] <= max_sales
        for row in predictions.collect()
    )


def test_save_load_round_trip_preserves_predictions(
    spark, model, awkward_mart, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = SalesModel.load(spark, str(tmp_path / "model"))
    df = select_model_columns(awkward_mart)
    assert loaded_model.encoding == model.encoding
    assert_rows(loaded_model.predict(df), model.predict(df))


def test_importances_cover_all_features_and_sum_to_one(model):
    importances = dict(model.importances())
    assert sorted(importances) == sorted(model.encoding.names)
    assert sum(importances.values()) == pytest.approx(1)
    assert min(importances.values()) >= 0


def test_training_is_deterministic_for_same_data_and_seed(awkward_mart):
    first, second = (
        Baseline(TWO_SUBFORESTS, sample_size=501).fit(awkward_mart) for _ in range(2)
    )
    assert (first.model.n_train, first.metrics.n) == (400, 101)
    assert_rows(first.held_out, second.held_out)


def test_model_is_independent_of_partitioning_and_parallelism(
    awkward_mart, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.fitting._MIN_PARTITION_ROWS", 100)
    df = select_labelled_rows(awkward_mart)
    learner = Forest(trees=3, max_depth=3)
    reference_model = fit_model(df.coalesce(1), learner)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 11)
    assert_rows(
        fit_model(df.repartition(7), learner).predict(df), reference_model.predict(df)
    )


def test_large_training_set_preserves_all_rows_and_values(spark):
    n_rows, is_tea = 100_001, col("id") % 2 == 0
    column_overrides = {
        "family": when(is_tea, "TEA").otherwise("SOAP"),
        "sales": when(is_tea, 1.0).otherwise(1000.0),
        "oil_price": 60 + col("id") % 273 / 100,
    }
    df = spark.range(n_rows).withColumns(
        {name: lit(0) for name in PREDICTORS} | column_overrides
    )
    training_set = TrainingSet.of(df)
    assert training_set.matrix.count() == training_set.n_rows == n_rows
    assert training_set.matrix.distinct().count() == 2 * 273
    assert compute_metrics(training_set.fit(FULL_DATA_FOREST).predict(df)).r2 > 0.7


def test_constant_sales_yield_zero_importances_and_undefined_r2(awkward_mart):
    result = Baseline(STUMP).fit(awkward_mart.withColumn("sales", lit(0.0)))
    assert {importance for _, importance in result.model.importances()} == {0}
    assert (result.metrics.rmse, result.metrics.r2) == (0, None)


def test_fit_returns_none_when_only_row_is_held_out(awkward_mart):
    assert Baseline(STUMP).fit(awkward_mart.filter("sales = 2").limit(1)) is None


def test_rmse_uses_sales_units_and_r2_uses_log_scale(frame):
    rows = [
        (0.0, 1.0),
        (3.0, 3.0),
        (15.0, 7.0),
        (-1.0, 5.0),
        (None, 5.0),
        (math.nan, 5.0),
    ]
    metrics = compute_metrics(frame(rows, "sales double, predicted_sales double"))
    assert metrics[:4] == pytest.approx(
        (3, math.sqrt(65 / 3), math.log(2) * math.sqrt(2 / 3), 1 - 2 / 8)
    )
