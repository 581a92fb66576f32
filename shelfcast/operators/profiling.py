"""Exact column and key profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
)

from shelfcast.functions.numbers import finite_or_null, ratio
from shelfcast.session import small_frame


def _total(count: Column | str, where: Column | None = None) -> Column:
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))


def _to_common_type(field: StructField) -> Column:
    """Convert a column of any atomic type to a common struct type, keeping distinct values distinct."""
    value = col(field.name)
    long_value = double_value = string_value = lit(None)
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        long_value = value
    elif isinstance(field.dataType, DateType):
        long_value = unix_date(value)
    elif isinstance(field.dataType, FractionalType):
        double_value = value
    else:
        string_value = value
    return struct(
        long_value.cast("bigint").alias("whole"),
        double_value.cast("double").alias("real"),
        string_value.cast("string").alias("text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, and the min, max and mean of its finite values.

    Booleans count as 1 and 0; dates and strings have no min, max or mean. A single scan counts the
    values of all columns, so a frequent value is shuffled only once per task.
    """
    value_counts = (
        df.select([_to_common_type(field).alias(field.name) for field in df.schema])
        .unpivot([], df.columns, "column_name", "cell")
        .groupBy("column_name", "cell.whole", "cell.real", "cell.text")
        .agg(F.count("*").alias("rows"))
    )
    # A zero-count null placeholder gives each column an output row even when the table is empty.
    placeholders = small_frame(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, rows bigint",
    )
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    value = when(
        col("column_name").isin(numeric_cols),
        coalesce(finite_or_null("real"), col("whole").cast("double")),
    )
    is_null = isnull("whole") & isnull("real") & isnull("text")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _total(col("rows"), where=is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            ratio(
                F.sum(value * col("rows")), _total(col("rows"), where=value.isNotNull())
            ).alias("mean_value"),
        )
    )


def profile_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness statistics for the candidate key `key_cols`.

    Rows with a null in the key are counted but otherwise excluded. A key is repeated if it has
    multiple rows, and conflicting if those rows differ; `exact_repeats` counts harmless exact duplicates.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    is_complete = ~array_contains(array(*[isnull(column) for column in key_cols]), True)
    n_rows = col("_rows")
    n_versions = col("_versions")
    return key_counts.agg(
        _total(n_rows).alias("row_count"),
        _total(n_rows, where=~is_complete).alias("null_key_rows"),
        count_if(is_complete).alias("key_count"),
        count_if(is_complete & (n_rows > 1)).alias("repeated_keys"),
        count_if(is_complete & (n_versions > 1)).alias("conflicting_keys"),
        _total(n_rows - n_versions, where=is_complete).alias("exact_repeats"),
        coalesce(F.max(when(is_complete, n_rows)), lit(0)).alias("max_rows_per_key"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's row, column and null counts, and its date range if it has a `date` column."""
    date = col("date") if "date" in df.columns else lit(None).cast("date")
    return df.agg(
        F.count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        sum(count_if(isnull(column)) for column in df.columns).alias("null_cells"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
