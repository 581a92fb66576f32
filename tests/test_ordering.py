"""Tests for row numbering and exact quantiles over groups that span multiple partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from shelfcast.operators.ordering import (
    BLOCK,
    exact_quantiles,
    with_block_id,
    with_position,
)
from tests.comparison import assert_rows

SCHEMA = "key string, id int, value double"


@pytest.fixture
def rows(configure):
    """Return skewed rows with many ties. AQE coalescing is disabled so small partitions behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rng = random.Random(3)
    keys = rng.choices(["hot", "cold", None], [8, 1, 1], k=900)
    values = [rng.choice([0.0, None, rng.gauss(), rng.gauss()]) for _ in keys]
    return [*zip(keys, range(900), values, strict=True), ("single", 900, 4.0)]


def test_hot_key_is_distributed_across_blocks(frame, rows):
    block_sizes = (
        with_block_id(frame(rows, SCHEMA), ["key", "id"])
        .groupBy(BLOCK)
        .count()
        .collect()
    )
    assert max(size for _, size in block_sizes) < len(rows) / 5


def test_positions_match_window_row_numbers(frame, rows):
    df = frame(rows, SCHEMA)
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_rows(with_position(df, ["key"], ["value", "id"], "place"), expected)


def test_quantiles_are_exact(frame, rows):
    probabilities = {
        "least": 0.0,
        "low": 0.05,
        "median": 0.5,
        "high": 0.95,
        "greatest": 1.0,
    }
    expected = []
    for group in ("hot", "cold", "single", None):
        values = [value for key, _, value in rows if key == group and value is not None]
        expected.append(
            (group, *np.quantile(values, list(probabilities.values())).tolist())
        )
    assert_rows(
        exact_quantiles(frame(rows, SCHEMA), ["key"], "value", probabilities), expected
    )
