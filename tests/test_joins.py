"""Tests for star joins, null-safe joins and as-of joins."""

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from shelfcast.operators.joins import (
    NO_HINT,
    Lookup,
    shuffle_hash_if_small,
    join_as_of,
    join_null_safe,
    join_salted,
    star_join,
)
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.samples import day


@pytest.mark.parametrize(
    "strategy",
    [(), (NO_HINT,), (NO_HINT, "date")],
    ids=["broadcast", "shuffled", "salted"],
)
def test_star_join_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(frame, strategy):
    fact = frame([(1, None), (2, day(0)), (None, day(1))], "store int, date date")
    cities = frame([(1, "Ash"), (1, "Elm"), (None, "Oak")], "store int, city string")
    states = frame([("Ash", "North")], "city string, state string")
    lookups = [
        Lookup(cities, ["store"], *strategy),
        Lookup(states, ["city"], *strategy),
    ]
    joined_df = star_join(fact, lookups).select("store", "city", "state")
    assert_rows(
        joined_df,
        [(1, "Ash", "North"), (1, "Elm", None), (2, None, None), (None, None, None)],
    )


@pytest.mark.parametrize(
    ("lookup_rows", "is_broadcast"), [(10**3, True), (10**9, False)]
)
def test_star_join_broadcasts_only_small_lookups(
    spark, configure, lookup_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = star_join(
        spark.range(10**12), [Lookup(spark.range(lookup_rows), ["id"])]
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_salted_join_spreads_skewed_key_across_partitions(spark, frame, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    fact = spark.range(4000).withColumn("store", lit(1))
    cities = frame([(1, "Ash")], "store int, city string")
    counts = (
        join_salted(fact, cities, ["store"], "id")
        .groupBy(spark_partition_id())
        .agg(count("city"))
        .collect()
    )
    assert sum(n_matched for _, n_matched in counts) == 4000
    assert max(n_matched for _, n_matched in counts) < 2000


def test_null_safe_join_matches_null_keys(frame):
    left = frame([[1], [None]], "key int")
    right = frame([(None, "found")], "key int, note string")
    assert_rows(
        join_null_safe(left, right, ["key"], "left"), [(1, None), (None, "found")]
    )


def test_as_of_join_never_matches_future_rows(frame):
    quotes = frame([(day(1), 10.0), (day(4), 20.0)], "quoted date, price double")
    fact = frame(
        [[None], [day(0)], [day(1)], [day(3)], [day(3)], [day(4)], [day(9000)]],
        "date date",
    )
    prices = join_as_of(fact, quotes, "date", "quoted").orderBy("date").collect()
    assert [row.price for row in prices] == [None, None, 10.0, 10.0, 10.0, 20.0, 20.0]


def test_as_of_join_keeps_left_rows_when_right_is_empty(frame):
    joined_df = join_as_of(
        frame([[day(0)]], "date date"),
        frame([], "quoted date, price double"),
        "date",
        "quoted",
    )
    assert_rows(joined_df, [(day(0), None, None)])


@pytest.mark.parametrize(
    ("n_rows", "join"),
    [(10**3, "BroadcastHash"), (10**6, "ShuffledHash"), (10**9, "SortMerge")],
)
def test_shuffle_hash_join_is_used_only_for_medium_sized_inputs(spark, n_rows, join):
    joined_df = spark.range(10**10).join(
        shuffle_hash_if_small(spark.range(n_rows)), "id", "left"
    )
    assert f"{join}Join" in physical_plan(joined_df)
