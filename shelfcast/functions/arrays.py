"""Array helpers that avoid higher-order functions, which Spark interprets instead of compiling with codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, when


def array_where(candidates: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true, in order."""
    return concat(
        *[
            when(condition, array(value)).otherwise(array())
            for condition, value in candidates
        ]
    )
