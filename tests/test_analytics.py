"""Tests for the demand index against an OLS reference, and for store segments against k-means invariants."""

import math

import numpy as np
import pytest

from shelfcast.analytics.demand import demand_index
from shelfcast.analytics.queries import adjusted_demand_index, store_segments
from shelfcast.analytics.segments import segment_profiles, build_weekly_profiles
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import SALES
from tests.comparison import assert_rows
from tests.samples import NORMALISED_SALES, day


def least_squares_index(sales):
    rows = [row for row in sales if None not in row[1:] and -1 < row.sales < math.inf]
    dates = sorted({row.date for row in rows})
    series = sorted({row[2:4] for row in rows})
    design = np.array(
        [
            [
                row.onpromotion > 0,
                *[row.date == date for date in dates],
                *[row[2:4] == s for s in series],
            ]
            for row in rows
        ]
    )
    promotion_coef, *effects = np.linalg.lstsq(
        design.astype(float), np.log1p([row.sales for row in rows])
    )[0]
    indices = np.exp(effects[: len(dates)] - np.mean(effects[: len(dates)])).tolist()
    counts = design[:, 1 : len(dates) + 1].sum(axis=0).tolist()
    return [
        (*values, math.exp(promotion_coef))
        for values in zip(dates, counts, indices, strict=True)
    ]


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_demand_index_matches_least_squares_solution(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    expected = least_squares_index(read_feed(spark, data_dir, SALES).collect())
    assert_rows(adjusted_demand_index(spark, data_dir), expected)


def test_underdetermined_fit_returns_a_least_squares_solution(frame):
    rows = [
        (1, day(0), 1, "TEA", 1.0, 0),
        (2, day(1), 1, "TEA", 7.0, 0),
        (3, day(2), 2, "TEA", 99.0, 0),
    ]
    first, second, third = (
        demand_index(frame(rows, NORMALISED_SALES)).orderBy("date").collect()
    )
    assert second.demand_index / first.demand_index == pytest.approx(4)
    assert (
        first.demand_index * second.demand_index * third.demand_index
        == pytest.approx(1)
    )
    assert first.promotion_factor == pytest.approx(1)


def test_demand_index_scales_to_many_dates(spark):
    n_days = 12_000
    sales = (
        spark.range(3 * n_days)
        .selectExpr(
            "id",
            "CAST(id div 3 AS INT) AS day",
            "id % 3 AS store_nbr",
            "INT(id % 7 = 0) AS onpromotion",
        )
        .filter("id % 11 != 0")
        .selectExpr(
            "*",
            "date_add(DATE '1990-01-01', day) AS date",
            "'TEA' AS family",
            "exp(store_nbr + IF(day % 2 = 0, 0.5, -0.5)) * IF(onpromotion > 0, 3, 1) - 1 AS sales",
        )
    )
    index = demand_index(sales).toArrow().sort_by("date")
    np.testing.assert_allclose(
        index["demand_index"], np.exp([0.5, -0.5] * (n_days // 2))
    )
    np.testing.assert_allclose(index["promotion_factor"], 3)


@pytest.mark.parametrize("query", [adjusted_demand_index, store_segments])
def test_empty_input_returns_empty_result(spark, empty_archive, query):
    assert query(spark, empty_archive).isEmpty()


def test_weekly_profile_requires_all_seven_days_and_starts_on_sunday(frame):
    weekdays = [(day(offset), store, 10) for offset in range(6) for store in (1, 2)]
    sundays = [
        (day(6), 1, 5),
        (day(6), 1, 30),
        (day(13), 1, 50),
        (day(20), 1, 0),
        (day(6), 2, 0),
        (None, 2, 10),
    ]
    profiles = build_weekly_profiles(
        frame(weekdays + sundays, "date date, store_nbr bigint, transactions int")
    )
    assert_rows(profiles, [(1, [0.4, *[0.1] * 6])])


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_segments_have_low_inertia_and_assign_stores_to_nearest_centroid(
    spark, request, archive
):
    rows = (
        store_segments(spark, request.getfixturevalue(archive))
        .orderBy("store_nbr")
        .collect()
    )
    profiles = np.array([row.profile for row in rows])
    segments = np.array([row.segment for row in rows])
    segment_ids = list(dict.fromkeys(segments))
    centroids = np.array(
        [profiles[segments == segment_id].mean(axis=0) for segment_id in segment_ids]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert segment_ids == list(range(1, min(len(rows), 4) + 1))
    np.testing.assert_allclose([row.distance for row in rows], min_distances, atol=1e-9)
    np.testing.assert_allclose(
        np.linalg.norm(profiles - centroids[segments - 1], axis=1),
        min_distances,
        atol=1e-9,
    )
    assert np.sum(min_distances**2) <= 0.15 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_get_their_own_segments(frame, distinct):
    profiles = [
        (store, np.eye(7)[store if store < distinct else 0].tolist())
        for store in range(200)
    ]
    segments = segment_profiles(
        frame(profiles, "store_nbr bigint, profile array<double>"), restarts=1
    )
    assert_rows(
        segments.drop("profile"),
        [(store, store + 1 if store < distinct else 1, 0.0) for store in range(200)],
    )
