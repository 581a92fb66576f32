"""Tests for the output rows and holdout accuracy of the full-size models."""

import json
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from shelfcast.features.holidays import HOLIDAY_FLAGS
from shelfcast.models import queries as models
from shelfcast.models.encoding import PREDICTORS, SALE_COLUMNS, select_labelled_rows

pytestmark = pytest.mark.slow

FOUR_WEEKS = timedelta(days=28)


@pytest.fixture(scope="module")
def usable(small_mart):
    return select_labelled_rows(small_mart).select(SALE_COLUMNS).collect()


@pytest.fixture(scope="module")
def last_date(usable):
    return max(row.date for row in usable if row.date)


@pytest.fixture
def run(spark, small_archive, empty_archive):
    """Return a query runner that also checks that empty input yields an empty result with the same schema."""

    def run_query(query):
        empty_result = query(spark, empty_archive)
        result = query(spark, small_archive)
        assert empty_result.isEmpty()
        assert empty_result.dtypes == result.dtypes
        return result

    return run_query


def r2(rows, prediction_col="predicted_sales", label_col="sales"):
    pairs = [
        (r[label_col], r[prediction_col])
        for r in rows
        if r[label_col] is not None and -1 < r[label_col] < math.inf
    ]
    y_true, y_pred = np.log1p(pairs).T
    return 1 - np.mean((y_true - y_pred) ** 2) / y_true.var()


def n_held_out(usable):
    return math.ceil(min(len(usable), 80_000) / 5)


def test_rolling_origin_folds_cover_last_twelve_weeks(run, usable, last_date):
    rows = run(models.forest_rolling_origin).collect()
    recent_rows = [
        row for row in usable if row.date and row.date > last_date - 3 * FOUR_WEEKS
    ]
    assert Counter(row[2:7] for row in rows) == Counter(recent_rows)
    assert all(
        last_date - row.fold * FOUR_WEEKS
        == row.origin
        < row.date
        <= row.origin + FOUR_WEEKS
        for row in rows
    )
    assert r2(rows) >= 0.6


def test_tuning_selects_deeper_trees(run, usable):
    rows = run(models.forest_tuning).orderBy("max_depth").collect()
    [best] = [row for row in rows if row.is_best]
    assert [row.max_depth for row in rows] == [4, 8, 12, 16]
    assert best.n_train + best.n_test == sum(row.date is not None for row in usable)
    assert best.r2 == max(row.r2 for row in rows) > max(rows[0].r2, 0.65)


def test_family_has_highest_permutation_importance(run, usable):
    rows = run(models.permutation_importance).orderBy("rank").collect()
    scores = {row.predictor: row.mean_drop for row in rows}
    assert sorted(scores) == sorted(PREDICTORS)
    assert (rows[0].predictor, rows[0].n_test) == ("family", n_held_out(usable))
    assert min(scores["onpromotion"], scores["store_transactions"]) > max(
        scores[flag] for flag in HOLIDAY_FLAGS.values()
    )


def test_promotions_roughly_double_predicted_sales_of_promoted_rows(run, small_mart):
    rows = run(models.promotion_what_if).collect()
    n_rows, actual, with_promotion, without_promotion = (
        sum(row[index] for row in rows) for index in range(2, 6)
    )
    assert n_rows == small_mart.filter("onpromotion > 0").count()
    assert 0.6 <= with_promotion / actual <= 1.2
    assert 1.6 <= with_promotion / without_promotion <= 2.8
