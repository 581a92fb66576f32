"""Null-safe filter predicates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from shelfcast.functions.text import sql_literal


def is_in_values(column: str, values: Collection[str | None], data_type: str) -> Column:
    """Build a null-safe IN predicate from string `values` cast to `data_type`; None matches null.

    The predicate supports partition and row group pruning.
    """
    # Parse a single SQL expression: `isin` makes a JVM call per value, and there may be thousands.
    in_list = ", ".join(
        f"CAST({sql_literal(value)} AS {data_type})"
        for value in values
        if value is not None
    )
    is_listed = expr(f"`{column}` IN ({in_list})") if in_list else lit(False)
    return (
        is_listed | isnull(column) if None in values else is_listed & isnotnull(column)
    )


def on_dates(column: str, dates: Collection[str | None]) -> Column:
    """Apply `is_in_values` to a date column."""
    return is_in_values(column, dates, "date")
