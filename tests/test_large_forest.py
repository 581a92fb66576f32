"""Tests comparing forests trained on aggregated cells with Spark ML's trees and models."""

import time
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expm1, expr, lit, nullif, raise_error

from shelfcast.models import large_forest, queries
from shelfcast.models.baseline import run_trials
from shelfcast.models.encoding import PREDICTORS, Axis, Encoding
from shelfcast.models.fitting import TrainingSet, fit_model
from shelfcast.models.forest_files import build_forest_model
from shelfcast.models.learners import Forest
from shelfcast.models.metrics import compute_metrics
from shelfcast.models.sales_model import SalesModel
from shelfcast.models.tallies import aggregate_encoded_cells, quantile_grid
from shelfcast.session import (
    matching_paths,
    run_concurrently,
    ship_library,
    stored,
    stored_result,
)
from tests.comparison import assert_rows

N_ROWS = 4000
FOREST = Forest(trees=2, max_depth=4, features_per_split="all")


@pytest.fixture(scope="module")
def rows(spark):
    overrides = {
        "date": expr("date_add(DATE'2024-01-01', INT(id % 90))"),
        "store_nbr": lit(1).cast("long"),
        "family": expr("array('BREAD', 'SOAP', 'TEA', NULL)[pmod(hash(id, 1), 4)]"),
        "onpromotion": expr("pmod(hash(id, 2), 5)"),
        "oil_price": expr("array(NULL, 60D, 70D, 80D)[pmod(hash(id, 3), 4)]"),
        "cluster": expr("pmod(hash(id, 4), 3)"),
        "is_local_holiday": expr("pmod(hash(id, 5), 6) = 0"),
    }
    log_sales_sql = (
        "3 * INT(family <=> 'TEA') + sqrt(onpromotion) + coalesce(oil_price, 110) / 30 + 0.8 * INT(cluster = 1)"
        " + INT(is_local_holiday) + id % 11 / 40"
    )
    features = spark.range(N_ROWS).withColumns(
        {name: lit(0) for name in PREDICTORS} | overrides
    )
    return stored(features.withColumn("sales", expm1(expr(log_sales_sql))))


@pytest.fixture(scope="module", autouse=True)
def every_set_is_large():
    with patch("shelfcast.models.fitting._TALLY_FROM_ROWS", 1):
        yield


@pytest.fixture(scope="module")
def model(rows):
    with patch.object(
        RandomForestRegressor,
        "fit",
        side_effect=AssertionError("caches a vector per cell"),
    ):
        return fit_model(rows, FOREST)


def test_large_forest_fits_and_predicts_without_feature_vectors(rows, model):
    with patch.object(Encoding, "with_fast_features", side_effect=AssertionError):
        assert compute_metrics(model.predict(rows)).r2 > 0.9
    assert [
        (ensemble.getNumTrees, ensemble.trees[0].depth) for ensemble in model.ensembles
    ] == [(2, 4)]
    assert [tree.sums.weight for tree in model.trees] == pytest.approx(
        [N_ROWS] * 2, rel=0.06
    )


def test_tree_predictions_match_spark_model(rows, model):
    edge_cases = {
        "family": lit("UNSEEN"),
        "oil_price": expr("IF(id % 2 = 0, 65D, DOUBLE('NaN'))"),
    }
    combined_df = rows.union(
        rows.withColumns(edge_cases | {"onpromotion": nullif("onpromotion", lit(3))})
    )
    assert_rows(
        model.predict(combined_df), replace(model, trees=()).predict(combined_df)
    )


def test_tree_matches_spark_estimator_without_bootstrap(spark, frame, rows):
    training_set = TrainingSet.of(rows)
    encoding = training_set.encoding
    estimator = replace(FOREST, trees=1, min_leaf_rows=60).estimators()[0]
    axes = encoding.axes(quantile_grid(rows, encoding, FOREST.max_bins))
    codes, weights, labels = map(
        np.array,
        zip(*aggregate_encoded_cells(rows, encoding, axes, 500).collect(), strict=True),
    )
    parts = [
        (codes[span].T, weights[None, span], labels[span])
        for span in (slice(300), slice(300, None))
    ]
    blocks = frame(
        [map(large_forest._as_bytes, part) for part in parts],
        "codes binary, draws binary, labels binary",
    )
    ship_library(spark)
    custom = build_forest_model(
        spark,
        estimator,
        large_forest._grow(blocks, axes, 1, FOREST.max_depth, 60),
        encoding.size,
    )
    reference = estimator.setBootstrap(False).fit(training_set.matrix)
    actual, expected = (
        SalesModel(encoding, [rf], N_ROWS, training_set.sales_range)
        for rf in (custom, reference)
    )
    assert_rows(actual.predict(rows), expected.predict(rows))
    assert dict(actual.importances()) == pytest.approx(dict(expected.importances()))


def test_seeded_fit_is_independent_of_partitioning_and_block_size(
    rows, model, monkeypatch
):
    monkeypatch.setattr(large_forest, "_BLOCK_CELLS", 70)
    assert_rows(
        fit_model(rows.repartition(3), FOREST).predict(rows), model.predict(rows)
    )


@pytest.mark.parametrize("n_rows", [1, 7, 130, 50_000_000])
def test_bootstrap_counts_have_poisson_mean_and_variance(n_rows):
    uniform_samples = (np.arange(20_000)[None] + 0.5) / 20_000
    counts = large_forest.draw_bootstrap_counts(
        np.full(20_000, n_rows), uniform_samples
    )
    assert (counts.mean(), counts.var()) == pytest.approx((n_rows, n_rows), rel=0.01)


def test_codes_that_overflow_one_key_do_not_collide(rows, model):
    axes = model.encoding.axes(quantile_grid(rows, model.encoding, FOREST.max_bins))
    wide_axes = [
        Axis(axis.name, axis.position, 2**30) if axis.is_categorical else axis
        for axis in axes
    ]
    single_key_df, multi_key_df = (
        aggregate_encoded_cells(rows, model.encoding, dims, 500).select(
            "codes", "weight"
        )
        for dims in (axes, wide_axes)
    )
    assert sorted(multi_key_df.collect()) == sorted(single_key_df.collect())


def test_promotion_what_if_does_not_read_id_or_store_columns(spark, rows, monkeypatch):
    failing_columns = dict.fromkeys(
        ["id", "store_nbr"], raise_error("read in vain").cast("long")
    )
    monkeypatch.setattr(
        queries, "mart_of_archive", lambda *_: rows.withColumns(failing_columns)
    )
    totals = (
        queries.promotion_what_if(spark, "")
        .agg(*map(F.sum, ["promoted_rows", "with_promotion"]))
        .first()
    )
    n_promoted, promoted_sales = (
        rows.filter("onpromotion > 0").agg(count("*"), F.sum("sales")).first()
    )
    assert totals == (n_promoted, pytest.approx(promoted_sales, rel=0.1))


def test_large_fit_cleans_up_temp_tables_and_checkpoints(
    spark, rows, tmp_path, monkeypatch
):
    def list_temp_paths() -> set[str]:
        folders = tmp_path, spark.sparkContext.getCheckpointDir()
        return {
            path for folder in folders for path in matching_paths(spark, f"{folder}/*")
        }

    training_set = TrainingSet.of(rows)
    # Use an isolated directory because other applications may write to the shared one concurrently.
    monkeypatch.setattr("shelfcast.session.shared_folder", lambda _: str(tmp_path))
    paths_before = list_temp_paths()
    training_set.fit(replace(FOREST, max_depth=1))
    assert list_temp_paths() <= paths_before


def test_trials_with_different_depths_train_once_and_match_separate_fits(rows, model):
    with patch.object(large_forest, "_grow", wraps=large_forest._grow) as grow_spy:
        shallow, deep = run_trials(rows, rows, [FOREST, replace(FOREST, max_depth=6)])
    assert grow_spy.call_count == 1
    assert_rows(shallow.held_out, model.predict(rows))
    assert deep.metrics.r2 > shallow.metrics.r2


def test_concurrent_fits_materialise_blocks_sequentially_with_zstd_compression(
    spark, rows, monkeypatch
):
    training_set = TrainingSet.of(rows)
    events = []
    files = []

    def stored_result_spy(*args):
        events.append("start")
        time.sleep(1)
        blocks = stored_result(*args)
        files.extend(blocks.inputFiles())
        events.append("end")
        return blocks

    monkeypatch.setattr(large_forest, "stored_result", stored_result_spy)
    run_concurrently(
        spark,
        training_set.fit,
        [replace(FOREST, max_depth=1, seed=seed) for seed in (1, 2)],
    )
    assert events == ["start", "end"] * 2
    assert {path.split(".")[-2] for path in files} == {"zstd"}
