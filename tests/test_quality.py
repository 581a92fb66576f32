"""Tests for sketch accuracy and for the label variant and delivery lateness audits."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from shelfcast.quality import queries
from shelfcast.quality.sketches import QUANTILES
from shelfcast.sources.archive import read_feed
from shelfcast.sources.feeds import SALES
from tests.comparison import assert_rows
from tests.samples import SALES_HEADER, delivery, write_archive


@pytest.fixture(scope="module")
def crowded_archive(spark, tmp_path_factory):
    """Write a multi-file archive that far exceeds every sketch's capacity, with a third of the rows in one store."""
    archive_dir = tmp_path_factory.mktemp("crowded")
    spark.range(90_000, numPartitions=6).selectExpr(
        "id",
        "concat('2024-', id % 2 + 1, '-', id % 23 + 1) AS date",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 66 = 1 THEN 2 WHEN id % 222 = 2 THEN 3 ELSE id END AS store_nbr",
        "'TEA' AS family",
        "exp(pmod(hash(id), 100000) / 1e4) AS sales",
        "0 AS onpromotion",
    ).write.parquet(f"{archive_dir}/{SALES.name}.parquet")
    return str(archive_dir)


@pytest.fixture(scope="module", params=["crowded", "awkward", "empty"])
def archive(request):
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture(scope="module")
def sales(spark, archive):
    return read_feed(spark, archive, SALES).collect()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, archive, sales
):
    groups = defaultdict(list)
    for row in sales:
        if (
            row.family
            and row.date
            and row.sales is not None
            and math.isfinite(row.sales)
        ):
            groups[row.family, row.date.replace(day=1)].append(row.sales)
    estimates = queries.approx_sales_quantiles(spark, archive).collect()
    assert {row[:2]: row.n for row in estimates} == {
        group: len(values) for group, values in groups.items()
    }
    for row in estimates:
        values, tolerance = sorted(groups[row[:2]]), 0.002 * row.n + 1
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * row.n <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, archive, sales):
    estimates = (
        queries.approx_distinct_series(spark, archive).orderBy("month_start").collect()
    )
    seen_series = set()
    assert sum(month.row_count for month in estimates) == sum(
        row.date is not None for row in sales
    )
    for month in estimates:
        rows = [
            row
            for row in sales
            if row.date and row.date.replace(day=1) == month.month_start
        ]
        series = {row[2:4] for row in rows if None not in row[2:4]}
        seen_series |= series
        exact = [
            {row.id for row in rows} - {None},
            {row.store_nbr for row in rows} - {None},
            series,
            seen_series,
        ]
        assert list(month[2:]) == pytest.approx(
            [len(values) for values in exact], rel=0.05, abs=2
        )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, archive, sales):
    columns = "store_nbr", "family", "date"
    exact = Counter(
        (column, str(row[column]))
        for row in sales
        for column in columns
        if row[column] is not None
    )
    hot_keys = queries.approx_hot_keys(spark, archive).collect()
    assert {key for key, count in exact.items() if count >= 0.01 * len(sales)} <= {
        row[:2] for row in hot_keys
    }
    for row in hot_keys:
        assert row.total_rows == len(sales)
        assert (
            abs(row.estimated_rows - exact[row[:2]])
            <= 0.005 * len(sales)
            <= exact[row[:2]]
        )


def test_label_variants_map_to_canonical_spelling(spark, tmp_path):
    # These spelling variants are synthetic test data.
    families = [
        "CAFÉ",
        "CAFÉ",
        "CAFE\u0301",
        " café ",
        "CAFE",
        "TEA",
        "\tTEA\u00a0",
        None,
    ]
    tables = {
        "daily_sales": [(1, None, 1, family, 1.0, 0) for family in families],
        "stores": [
            (1, "ASH", "Tea", "A", 1),
            (2, "Elm ", None, "A", 1),
            (3, "Elm", None, "A", 1),
        ],
        "holidays_events": [
            (None, None, locale, "Ash", None, None) for locale in ("Local", "LOCAL")
        ],
    }
    assert_rows(
        queries.label_variants(spark, write_archive(tmp_path, tables)),
        [
            ("family", "CAFE\u0301", 1, "CAFÉ", 2),
            ("family", " café ", 1, "CAFÉ", 2),
            ("family", "\tTEA\u00a0", 1, "TEA", 1),
            ("city", "ASH", 1, "Ash", 1),
            ("city", "Elm ", 1, "Elm", 1),
            ("locale", "LOCAL", 1, "Local", 1),
        ],
    )


def test_lateness_is_days_from_event_date_to_utc_delivery_date(spark, tmp_path):
    lines = [
        f"1,{date},1,TEA,1,0"
        for date in ("2024-03-31", "2024-03-31", "2024-3-31", "2024-03-02", "")
    ]
    archive = write_archive(
        tmp_path, {"csv_files": [delivery(1, SALES_HEADER, *lines)]}
    )
    assert_rows(
        queries.delivery_lateness(spark, archive),
        [(SALES.name, 1, 3, 0.75), (SALES.name, 30, 1, 1.0)],
    )
