"""One-hot encoding that drops each column's lowest level. Levels are kept in a DataFrame to support any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from shelfcast.functions.arrays import array_where
from shelfcast.operators.joins import Lookup, star_join
from shelfcast.operators.ordering import with_position
from shelfcast.session import stored


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a `count` row per non-null value of each column, with the other columns null, in a single scan."""
    counts = df.groupingSets([[column] for column in columns], *columns).count()
    return stored(counts.dropna(how="all", subset=list(columns)))


def _place(column: str) -> str:
    return f"_{column}_place"


class Indicators:
    """One-hot encoder for the integer or string levels of `columns`.

    `table` has one row per indicator, ordered by zero-based `position`, with its `source` column, its `level` as a
    string and its `name`, such as 'month_7'. Nulls, the dropped level and unseen levels encode as all zeros.
    """

    def __init__(self, columns: Sequence[str], table: DataFrame):
        self.columns, self.table = list(columns), table
        counts = dict(table.groupBy("source").count().collect())
        self.counts: dict[str, int] = {
            column: counts.get(column, 0) for column in columns
        }

    @classmethod
    def of(cls, levels: DataFrame, columns: Sequence[str]) -> Indicators:
        """Build an encoder from the output of `level_counts`; integers sort by value and strings by code point."""
        source = coalesce(*[when(isnotnull(column), column) for column in columns])
        levels = levels.select(
            source.alias("source"), struct(*columns).alias("value")
        ).dropna()
        reference_levels = levels.groupBy("source").agg(F.min("value").alias("value"))
        encoded_levels = levels.join(
            broadcast(reference_levels), ["source", "value"], "left_anti"
        ).select(
            "source",
            array_position(lit(list(columns)), col("source")).alias("source_no"),
            "value.*",
        )
        level = coalesce(*[col(column).cast("string") for column in columns])
        table = with_position(
            encoded_levels, [], ["source_no", *columns], "position"
        ).select(
            (col("position") - 1).cast("int").alias("position"),
            "source",
            level.alias("level"),
            concat_ws("_", "source", level).alias("name"),
        )
        return cls(columns, stored(table))

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Indicators:
        """Fit an encoder on the values of `columns` in `df`."""
        return cls.of(level_counts(df, columns), columns)

    def __len__(self) -> int:
        return sum(self.counts.values())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Indicators) and (self.counts, self.names) == (
            other.counts,
            other.names,
        )

    @cached_property
    def names(self) -> list[str]:
        """All indicator names in order, collected to the driver to label a model's feature importances."""
        return (
            self.table.select("position", "name")
            .toArrow()
            .sort_by("position")["name"]
            .to_pylist()
        )

    @property
    def sources(self) -> list[str]:
        """The source column of each entry in `names`."""
        return [column for column, count in self.counts.items() for _ in range(count)]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the level index columns that the methods below require; `df` may be a streaming DataFrame.

        Small level tables are broadcast. Otherwise adaptive query execution handles skew from frequent levels.
        """
        lookups = []
        for column, offset in self._first_positions().items():
            level = col("level").try_cast(df.schema[column].dataType).alias(column)
            index = (col("position") - offset).alias(_place(column))
            lookups.append(
                Lookup(
                    self.table.filter(col("source") == column).select(level, index),
                    [column],
                )
            )
        return star_join(df, lookups)

    def active_names(self) -> Column:
        """Return the names of a row's indicators that are 1, in order. Requires `locate`."""
        return array_where(
            (isnotnull(_place(name)), concat_ws("_", lit(name), name))
            for name in self.columns
        )

    def active_positions(self) -> list[Column]:
        """Return the position of each column's active indicator, or null if there is none. Requires `locate`."""
        return [
            col(_place(column)) + offset
            for column, offset in self._first_positions().items()
        ]

    def values(self) -> list[Column]:
        """Return all indicators in order, as columns of 0.0 or 1.0. Requires `locate`."""
        indices = [
            (_place(column), index)
            for column, count in self.counts.items()
            for index in range(count)
        ]
        return [expr(f"DOUBLE(`{column}` <=> {index})") for column, index in indices]

    def with_sparse_vectors(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a sparse Spark ML vector per column with indicators, and also return their names. Requires `locate`."""
        counts = {column: count for column, count in self.counts.items() if count}
        index_cols = [_place(column) for column in counts]
        vector_cols = [f"_{column}_indicators" for column in counts]
        for index_col, count in zip(index_cols, counts.values(), strict=True):
            # OneHotEncoder drops the last category, and skips its scan if the metadata gives the category count.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            df = df.withColumn(index_col, coalesce(index_col, lit(count))).withMetadata(
                index_col, metadata
            )
        return (
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
            .fit(df)
            .transform(df),
            vector_cols,
        )

    def _first_positions(self) -> dict[str, int]:
        counts = list(self.counts.values())
        return {column: sum(counts[:i]) for i, column in enumerate(self.columns)}
