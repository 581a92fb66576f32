"""Tests for one-hot encoding."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, desc

from shelfcast.models.queries import feature_vectors, one_hot_drop_first
from shelfcast.operators.indicators import Indicators
from tests.inspection import physical_plan
from tests.samples import write_archive

SCHEMA = "size int, name string"


def test_drops_first_category_in_numeric_or_code_point_order(frame):
    df = frame(
        [(10, "b"), (2, "B"), (1, "\U0001f375"), (None, "Ａ"), (2, None)], SCHEMA
    )
    indicators = Indicators.fit(df, ["size", "name"])
    assert indicators.names == [
        "size_2",
        "size_10",
        "name_b",
        "name_Ａ",
        "name_\U0001f375",
    ]
    assert indicators.sources == ["size", "size", "name", "name", "name"]


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_null_dropped_and_unseen_categories_encode_as_zeros(
    frame, configure, is_broadcast
):
    indicators = Indicators.fit(
        frame([(1, "a"), (2, 'b "\\'), (10, None)], SCHEMA), ["size", "name"]
    )
    if not is_broadcast:
        configure({"spark.sql.sources.fileCompressionFactor": "1e9"})
    df = frame([(10, 'b "\\'), (2, "a"), (1, "new"), (None, None)], SCHEMA)
    indexed_df = indicators.locate(df).orderBy(desc("size"))
    assert ("Broadcast" in physical_plan(indexed_df)) == is_broadcast
    assert indexed_df.select(
        indicators.active_names(), array(*indicators.active_positions())
    ).collect() == [
        (["size_10", 'name_b "\\'], [1, 2]),
        (["size_2"], [0, None]),
        ([], [None, None]),
        ([], [None, None]),
    ]
    encoded_df, vector_columns = indicators.with_sparse_vectors(indexed_df)
    assert encoded_df.select(vector_columns).collect() == [
        (SparseVector(2, {1: 1}), SparseVector(1, {0: 1})),
        (SparseVector(2, {0: 1}), SparseVector(1, {})),
        *[(SparseVector(2, {}), SparseVector(1, {}))] * 2,
    ]


def test_column_with_at_most_one_category_has_no_indicator(frame):
    df = frame([(1, None)], SCHEMA)
    indicators = Indicators.fit(df, ["size", "name"])
    encoded_df, vector_columns = indicators.with_sparse_vectors(indicators.locate(df))
    assert (
        encoded_df.select(indicators.active_names()).first()[0],
        vector_columns,
    ) == ([], [])


def test_encodes_high_cardinality_family_column(spark, tmp_path):
    n_families = 100_500
    sales = [(i, "2024-01-01", 1, f"F{i:06d}", 1.0, 0) for i in range(n_families)]
    archive = write_archive(tmp_path, {"daily_sales": sales})
    encoded = one_hot_drop_first(spark, archive).toArrow().sort_by("id")
    assert encoded["active"].to_pylist() == [
        [],
        *([f"family_{sale[3]}"] for sale in sales[1:]),
    ]
    assert encoded["n_indicators"].unique().to_pylist() == [n_families - 1]
    positions = feature_vectors(spark, archive).toArrow().sort_by("id")["positions"]
    oil_missing_index = n_families + 5
    assert positions.to_pylist() == [
        [oil_missing_index],
        *([i + 5, oil_missing_index] for i in range(1, n_families)),
    ]
