"""Tests for materialising the history used in time-based validation, one period at a time."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfcast.features.mart import mart_of_archive
from shelfcast.models import validation
from shelfcast.models.encoding import (
    PREDICTORS,
    select_model_columns_without_ids,
    select_labelled_rows,
)
from shelfcast.models.validation import History, max_months_spanned
from shelfcast.session import stored
from tests.comparison import assert_rows


@pytest.mark.parametrize("tested_months", [None, 0, 1, 99])
def test_labelled_rows_with_dates_are_materialised_once(
    spark, awkward_archive, monkeypatch, tested_months
):
    monkeypatch.setattr(validation, "_PERIOD_ROWS", 1)
    mart = mart_of_archive(spark, awkward_archive)
    history = History.of(mart, tested_months)
    expected = select_labelled_rows(mart).dropna(subset="date")
    assert_rows(
        select_model_columns_without_ids(history.rows),
        select_model_columns_without_ids(expected),
    )
    assert history.last_date == expected.agg(F.max("date")).first()[0]


@pytest.mark.parametrize(
    ("period_rows", "past"), [(1000, [366]), (200, [182, 184]), (1, [121, 123, 122])]
)
def test_long_history_is_split_into_balanced_periods_despite_outlier_dates(
    spark, monkeypatch, period_rows, past
):
    date_sql = "CASE id WHEN 0 THEN DATE'0023-05-01' WHEN 1 THEN NULL ELSE date_add(DATE'2023-01-01', INT(id) - 2) END"
    constant_columns = dict.fromkeys([*PREDICTORS, "store_nbr", "sales"], lit(1))
    mart = spark.range(2 + 365 + 31).withColumns(
        constant_columns | {"date": expr(date_sql)}
    )
    row_counts = []

    def stored_spy(df, *args):
        row_counts.append(df.count())
        return stored(df, *args)

    monkeypatch.setattr(validation, "stored", stored_spy)
    monkeypatch.setattr(validation, "_PERIOD_ROWS", period_rows)
    History.of(mart, tested_months=1)
    assert row_counts == [31, *past]


@pytest.mark.parametrize("days", [1, 2, 28, 30, 84, 365])
def test_holdout_never_exceeds_max_months_spanned(days):
    end_dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
    months_spanned = [
        {(end_date - timedelta(lag)).replace(day=1) for lag in range(days)}
        for end_date in end_dates
    ]
    assert max(map(len, months_spanned)) <= max_months_spanned(timedelta(days))
