"""Tests for forward and backward filling of nulls in daily series."""

import random
from itertools import groupby

from shelfcast.operators.gap_fill import fill_both_ways, fill_gaps
from tests.comparison import assert_rows
from tests.samples import day

SCHEMA = "series int, date date, value double"


def test_fills_leading_interior_and_trailing_gaps_per_series(frame):
    prices = [None, 93.1, None, 95.0, None]
    df = frame(
        [
            *[(1, day(offset), price) for offset, price in enumerate(prices)],
            (2, day(2), None),
        ],
        SCHEMA,
    )
    filled_df = df.withColumn("value", fill_gaps("value", "date", ["series"])).orderBy(
        "series", "date"
    )
    assert [row.value for row in filled_df.collect()] == [
        93.1,
        93.1,
        93.1,
        95.0,
        95.0,
        None,
    ]


def reference_fill_both_ways(rows):
    def sort_key(row):
        series, date, value = row
        return series, date or day(-1), value is None, value or 0

    for _, series in groupby(sorted(rows, key=sort_key), key=lambda row: row[0]):
        series = list(series)
        for i, row in enumerate(series):
            non_null = [
                [value for *_, value in window if value is not None]
                for window in (series[i::-1], series[i:])
            ]
            yield *row, *[values[0] if values else None for values in non_null]


def test_fill_matches_reference_with_duplicate_and_null_dates(frame):
    rng = random.Random(2)
    dates = [None, *map(day, range(8))]
    values = [None, None, 1.0, 2.0, 3.0]
    rows = [
        (rng.randrange(30), rng.choice(dates), rng.choice(values)) for _ in range(300)
    ]
    filled_df = fill_both_ways(
        frame(rows, SCHEMA).repartition(3), "value", "date", ["series"]
    )
    assert_rows(filled_df, reference_fill_both_ways(rows))
