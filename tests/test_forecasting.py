"""Tests for the two-week forecast: output rows, accuracy, prediction intervals and hierarchical totals."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from shelfcast.features.series import compute_daily_totals
from shelfcast.forecasting import queries
from shelfcast.forecasting.lagged import LagForecast, default_origin
from shelfcast.forecasting.publishing import FORECAST_TABLE, publish_forecast
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import SALES
from shelfcast.sql_definitions import with_shared_views
from tests.comparison import assert_rows, connect
from tests.samples import NORMALISED_SALES, day


@pytest.fixture(scope="module")
def last_totals(spark, small_archive):
    """Return the latest daily total per series within the four weeks ending at the forecast origin."""
    totals = (
        compute_daily_totals(read_feed(spark, small_archive, SALES))
        .orderBy("date")
        .collect()
    )
    origin = totals[-1].date - timedelta(days=14)
    return {
        (row.store_nbr, row.family): row.sales
        for row in totals
        if 0 <= (origin - row.date).days < 28
    }


def assert_beats_naive_forecast(rows, last_totals):
    labelled_rows = [row for row in rows if row.actual is not None]
    totals = [
        (row.actual, row.forecast, last_totals[row.store_nbr, row.family])
        for row in labelled_rows
    ]
    actual, forecast, naive = np.log1p(np.maximum(totals, 0)).T
    assert np.mean((actual - forecast) ** 2) < np.mean((actual - naive) ** 2)


def test_lag_forecast_covers_two_weeks_per_active_series_and_beats_naive_baseline(
    spark, small_archive, last_totals
):
    rows = queries.lag_forecast(spark, small_archive).collect()
    expected = [
        (*series, horizon) for series in last_totals for horizon in range(1, 15)
    ]
    assert sorted((row.store_nbr, row.family, row.horizon) for row in rows) == sorted(
        expected
    )
    assert_beats_naive_forecast(rows, last_totals)


def test_hierarchical_totals_equal_sum_of_series_forecasts(
    spark, small_archive, last_totals
):
    forecast = queries.hierarchical_forecast(spark, small_archive)
    series_rows = forecast.filter("level = 'series'").collect()
    sums = defaultdict(float)
    for row in series_rows:
        for node in [
            ("store", row.store_nbr, None),
            ("family", None, row.family),
            ("chain", None, None),
        ]:
            sums[*node, row.date] += row.forecast
    assert_rows(
        forecast.filter("level != 'series'").drop("actual"),
        [(*node, total) for node, total in sums.items()],
    )
    assert_beats_naive_forecast(series_rows, last_totals)


def test_prediction_intervals_have_about_80_percent_holdout_coverage(
    spark, small_archive
):
    rows = queries.forecast_intervals(spark, small_archive).collect()
    covered = [
        row.lower <= max(row.actual, 0) <= row.upper
        for row in rows
        if row.actual is not None
    ]
    assert all(0 <= row.lower <= row.forecast <= row.upper for row in rows)
    assert np.mean(covered) == pytest.approx(0.8, abs=0.07)


def test_sales_after_origin_do_not_leak_into_forecast(spark, awkward_archive):
    sales = read_feed(spark, awkward_archive, SALES)
    origin = default_origin(sales)
    with_future, without_future = (
        LagForecast.fit(df, origin).series().drop("actual")
        for df in (sales, sales.filter(col("date") <= origin))
    )
    assert_rows(with_future, without_future)
    assert all(0 <= row.forecast < math.inf for row in with_future.collect())


@pytest.mark.parametrize("days", [1, 60])
def test_short_or_constant_history_is_carried_forward(frame, days):
    sales = frame(
        [(offset, day(offset), 1, "TEA", 5.0, 0) for offset in range(days)],
        NORMALISED_SALES,
    )
    forecast = LagForecast.fit(sales, day(days - 1)).intervals()
    assert_rows(
        forecast.select("actual", "lower", "forecast", "upper"),
        [(None, 5.0, 5.0, 5.0)] * 14,
    )


@pytest.mark.parametrize(
    "query",
    [queries.lag_forecast, queries.hierarchical_forecast, queries.forecast_intervals],
)
def test_forecast_is_empty_without_sales(spark, empty_archive, query):
    assert query(spark, empty_archive).isEmpty()


def test_future_forecast_beats_naive_baseline(spark, small_archive):
    totals = (
        compute_daily_totals(read_feed(spark, small_archive, SALES))
        .orderBy("date")
        .collect()
    )
    sql = "SELECT store_nbr, family, date, sum(s.sales) FROM merged_sales s WHERE isfinite(s.sales) GROUP BY ALL"
    with connect(small_archive) as connection:
        actuals = {
            row[:3]: row[3] for row in connection.sql(with_shared_views(sql)).fetchall()
        }
    forecasts = queries.future_forecast(spark, small_archive).collect()
    assert {row.origin for row in forecasts} == {totals[-1].date}
    rows = [Row(**row.asDict(), actual=actuals.get(row[:3])) for row in forecasts]
    assert_beats_naive_forecast(
        rows, {(row.store_nbr, row.family): row.sales for row in totals}
    )


def test_publish_writes_active_series_once_per_origin(warehouse, frame):
    sales = [
        (1, day(0), 1, "SOAP", 5.0, 0),
        (2, day(1), 1, "TEA", -3.0, 0),
        (3, day(28), 2, "TEA", 8.0, 0),
    ]
    assert publish_forecast(warehouse, frame([], NORMALISED_SALES)).isEmpty()
    for history in (sales[:1], sales, sales):
        latest_df = publish_forecast(warehouse, frame(history, NORMALISED_SALES))
    expected = {1: 0.0, 2: 8.0}
    assert_rows(
        latest_df,
        [
            (s, "TEA", day(28 + n), day(28), n, expected[s])
            for s in expected
            for n in range(1, 15)
        ],
    )
    assert_rows(
        warehouse.read(FORECAST_TABLE).groupBy("origin").count(),
        [(day(0), 14), (day(28), 28)],
    )
