"""Assertions that compare a DataFrame with expected rows or the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{table}/*.parquet" if table.is_dir() else str(table)
        ).create_view(table.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _assert_same(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    _assert_same(
        actual.collect(),
        expected.collect() if isinstance(expected, DataFrame) else expected,
    )


def _comparable_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of `statement` on the tables in `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    result = actual.toArrow()
    actual_schema, expected_schema = (
        [(field.name, _comparable_type(field.type)) for field in table.schema]
        for table in (result, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns are {actual_schema} instead of {expected_schema}"
    _assert_same(_tuples(result), _tuples(expected))
