"""Model input columns and the encoding of mart rows as feature vectors."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from shelfcast.features.holidays import HOLIDAY_FLAGS
from shelfcast.functions.arrays import array_where
from shelfcast.functions.numbers import finite_or_null, has_log_target, log_sales
from shelfcast.operators.indicators import Indicators, level_counts
from shelfcast.session import run_together, small_frame

# The mart columns used to predict sales.
CONTINUOUS_PREDICTORS = ["onpromotion", "oil_price", "store_transactions"]
NUMERIC_PREDICTORS = [*CONTINUOUS_PREDICTORS, *HOLIDAY_FLAGS.values()]
CATEGORICAL_PREDICTORS = ["cluster", "day_of_week", "month", "family"]
PREDICTORS = NUMERIC_PREDICTORS + CATEGORICAL_PREDICTORS

# The columns that identify a sales record in model output.
_SALE_TYPES = {
    "id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "family": "string",
    "sales": "double",
}
SALE_COLUMNS = list(_SALE_TYPES)

_MAX_DENSE_FEATURES = 128


def no_sales(spark: SparkSession, **extra_types: str) -> DataFrame:
    """Return an empty DataFrame with `SALE_COLUMNS` and the extra columns, for when there is no training data."""
    return small_frame(
        spark,
        [],
        ", ".join(
            f"{name} {dtype}" for name, dtype in (_SALE_TYPES | extra_types).items()
        ),
    )


def select_model_columns(mart: DataFrame) -> DataFrame:
    """Select the mart columns that models read or report."""
    return mart.select(*dict.fromkeys(SALE_COLUMNS + PREDICTORS))


def select_labelled_rows(mart: DataFrame) -> DataFrame:
    """Apply `select_model_columns` and keep the rows with a valid target: finite sales above -1."""
    return select_model_columns(mart).filter(has_log_target())


def select_model_columns_without_ids(mart: DataFrame) -> DataFrame:
    """Select the model columns except `id` and `store_nbr`, for jobs with no row-level output; IDs compress poorly."""
    return mart.select("date", "sales", *PREDICTORS)


def extract_features_and_target(mart: DataFrame) -> DataFrame:
    """Select sales, the ten predictors and the log-scale target for every mart row."""
    return mart.select(
        "sales",
        "onpromotion",
        "cluster",
        "oil_price",
        "day_of_week",
        "month",
        "store_transactions",
        *HOLIDAY_FLAGS.values(),
        "family",
        log_sales().alias("log_sales"),
    )


def cache_locality_order() -> list[Column | str]:
    """Return sort keys that make adjacent rows follow the same tree branches, improving CPU cache locality."""
    transactions_bin = floor(log1p("store_transactions") * 4)
    return [
        "family",
        "onpromotion",
        transactions_bin,
        "cluster",
        "day_of_week",
        "month",
    ]


def _lower_median(counts: DataFrame, column: str) -> float:
    """Return the lower median of `column` from `level_counts` output, or 0 if it has no non-null values."""
    # The unpartitioned window has one row per distinct value: for oil prices, at most about one per day.
    window = Window.orderBy(column)
    cum_count = F.sum("count").over(window)
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    upper_half_df = counts.dropna(subset=column).select(
        when(2 * cum_count >= total, col(column)).alias(column)
    )
    return upper_half_df.agg(coalesce(F.min(column), lit(0.0))).first()[0]


class Intervals(NamedTuple):
    """Right-closed bins defined by ascending `thresholds`, with a representative value per bin in `points`."""

    thresholds: Sequence[float]
    points: Sequence[float]

    def point_of(self, column: str) -> str:
        """Build a SQL expression that maps `column` to its bin's representative value by binary search."""
        if not self.thresholds:
            return f"{self.points[0]!r}D"
        mid = len(self.thresholds) // 2
        lower = Intervals(self.thresholds[:mid], self.points[: mid + 1])
        upper = Intervals(self.thresholds[mid + 1 :], self.points[mid + 1 :])
        return f"IF({column} <= {self.thresholds[mid]!r}D, {lower.point_of(column)}, {upper.point_of(column)})"


class Axis(NamedTuple):
    """A predictor encoded as integer codes from 0 to `top`; `position` is the index of its first feature.

    Numeric values use their bin index under `thresholds`. Categorical levels use their one-based indicator index.
    """

    name: str
    position: int
    top: int
    thresholds: Sequence[float] | None = None

    @property
    def is_categorical(self) -> bool:
        """Whether the codes represent categorical levels."""
        return self.thresholds is None

    def codes_on_right(self, code: int) -> tuple[int, int]:
        """Return the inclusive range of codes that a split at `code` sends to the right child."""
        return code, code if self.is_categorical else self.top

    def feature_and_threshold(self, code: int) -> tuple[int, float]:
        """Return the feature index and threshold for a split at `code`."""
        return (
            (self.position + code - 1, 0.5)
            if self.is_categorical
            else (self.position, self.thresholds[code - 1])
        )


@dataclass(frozen=True)
class Encoding:
    """The feature vector layout: numeric predictors, one-hot indicators, then `oil_price_missing`.

    Spark's trees don't support missing values, so a missing oil price is imputed with `oil_fill` and flagged.
    """

    indicators: Indicators
    oil_fill: float

    @classmethod
    def fit(cls, df: DataFrame) -> Encoding:
        """Compute the categorical levels and the median oil price in a single scan of `df`."""
        counts = level_counts(
            df.withColumn("oil_price", finite_or_null("oil_price")),
            ["oil_price", *CATEGORICAL_PREDICTORS],
        )
        indicators, oil_fill = run_together(
            df.sparkSession,
            lambda: Indicators.of(counts, CATEGORICAL_PREDICTORS),
            lambda: _lower_median(counts, "oil_price"),
        )
        return cls(indicators, oil_fill)

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(NUMERIC_PREDICTORS) + len(self.indicators) + 1

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*NUMERIC_PREDICTORS, *self.indicators.names, "oil_price_missing"]

    @property
    def sources(self) -> list[str]:
        """The source column of each feature."""
        return [*NUMERIC_PREDICTORS, *self.indicators.sources, "oil_price"]

    def with_features(
        self, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Add `features`, a sparse Spark ML vector, and sort each partition by `order` if one is given."""
        numeric = {
            f"_{name}": value
            for name, value in zip(NUMERIC_PREDICTORS, self._numbers(), strict=True)
        }
        indexed_df = self.indicators.locate(df)
        sorted_df = indexed_df.sortWithinPartitions(*order) if order else indexed_df
        encoded_df, indicator_cols = self.indicators.with_sparse_vectors(sorted_df)
        assembler = VectorAssembler(
            inputCols=[*numeric, *indicator_cols, "_oil_price_missing"],
            outputCol="features",
        )
        assembled_df = assembler.transform(
            encoded_df.withColumns(
                numeric | {"_oil_price_missing": self._oil_missing()}
            )
        )
        return assembled_df.select(*df.columns, self._as_features(col("features")))

    def with_fast_features(
        self, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Like `with_features`, for vectors that aren't persisted: short vectors are dense for faster tree lookups."""
        if self.size > _MAX_DENSE_FEATURES:
            return self.with_features(df, order)
        indexed_df = self.indicators.locate(df)
        sorted_df = indexed_df.sortWithinPartitions(*order) if order else indexed_df
        values = array(*self._numbers(), *self.indicators.values(), self._oil_missing())
        return sorted_df.select(*df.columns, self._as_features(array_to_vector(values)))

    def with_cell(self, df: DataFrame, grid: Mapping[str, Intervals]) -> DataFrame:
        """Add `cell`, a struct of the predictors with those in `grid` replaced by their bin's representative value."""
        imputed_df = df.withColumns({f"_{name}": self.number(name) for name in grid})
        bin_values = {
            name: expr(intervals.point_of(f"_{name}"))
            for name, intervals in grid.items()
        }
        fields = {name: bin_values.get(name, col(name)) for name in PREDICTORS}
        fields["oil_price"] = when(self._oil_missing() == 0, fields["oil_price"])
        return imputed_df.select(
            *df.columns,
            struct(*[fields[name].alias(name) for name in fields]).alias("cell"),
        )

    def axes(self, grid: Mapping[str, Intervals]) -> list[Axis]:
        """Return all feature axes, likely early splits first; numeric predictors not in `grid` are treated as binary."""
        axes, position = [], len(NUMERIC_PREDICTORS)
        for name, count in self.indicators.counts.items():
            axes.append(Axis(name, position, count))
            position += count
        for position, name in [
            *enumerate(NUMERIC_PREDICTORS),
            (self.size - 1, "oil_price_missing"),
        ]:
            thresholds = grid[name].thresholds if name in grid else [0.5]
            axes.append(Axis(name, position, len(thresholds), thresholds))
        priority = {"family": 0, "onpromotion": 1, "store_transactions": 2}
        return sorted(axes, key=lambda axis: priority.get(axis.name, len(priority)))

    def coded(self, df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
        """Return `label` and one integer code column per axis, named after that axis."""
        encoded_df = self.indicators.locate(df).select(
            log_sales().alias("label"), *self.inputs()
        )
        codes = []
        for name, position, max_code, thresholds in axes:
            if thresholds is None:
                code = greatest(
                    col(name) + (len(NUMERIC_PREDICTORS) - position + 1), lit(0)
                )
            elif max_code <= 1:
                code = col(name) > min(thresholds, default=math.inf)
            else:
                # Use Bucketizer: binary searches in SQL generate a method too large for the JVM to compile.
                splits = [
                    -math.inf,
                    *[math.nextafter(threshold, math.inf) for threshold in thresholds],
                    math.inf,
                ]
                encoded_df = Bucketizer(
                    splits=splits, inputCol=name, outputCol=f"_{name}"
                ).transform(encoded_df)
                code = col(f"_{name}")
            codes.append(code.cast("long").alias(name))
        return encoded_df.select("label", *codes)

    def inputs(self) -> list[Column]:
        """Return `PREDICTORS` and `oil_price_missing` columns for the output of `Indicators.locate`.

        Categorical levels are given as their indicator index, or -1 if they have none.
        """
        level_indices = [
            coalesce(position, lit(-1))
            for position in self.indicators.active_positions()
        ]
        values = [*self._numbers(), *level_indices, self._oil_missing()]
        return [
            value.alias(name)
            for name, value in zip(
                [*PREDICTORS, "oil_price_missing"], values, strict=True
            )
        ]

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add the non-zero features as two arrays: indices in `positions` and values in `entries`."""
        indicator_offset = len(NUMERIC_PREDICTORS)
        candidates = [
            *[
                (value != 0, lit(position), value)
                for position, value in enumerate(self._numbers())
            ],
            *[
                (idx.isNotNull(), idx + indicator_offset, lit(1.0))
                for idx in self.indicators.active_positions()
            ],
            (self._oil_missing() != 0, lit(self.size - 1), lit(1.0)),
        ]
        return self.indicators.locate(df).select(
            *df.columns,
            array_where(
                (is_nonzero, position) for is_nonzero, position, _ in candidates
            ).alias("positions"),
            array_where(
                (is_nonzero, entry) for is_nonzero, _, entry in candidates
            ).alias("entries"),
        )

    def sparse_matrix(self, mart: DataFrame) -> DataFrame:
        """Return each labelled row's `label` and the `positions` and `entries` of its non-zero features."""
        label = log_sales().alias("label")
        size = lit(self.size).alias("vector_size")
        return self.with_entries(select_labelled_rows(mart)).select(
            "id", label, size, "positions", "entries"
        )

    def number(self, name: str) -> Column:
        """Cast a numeric predictor to double, imputing null and non-finite values."""
        return coalesce(
            finite_or_null(col(name).cast("double")),
            lit(self.oil_fill if name == "oil_price" else 0.0),
        )

    def _numbers(self) -> list[Column]:
        return [self.number(name) for name in NUMERIC_PREDICTORS]

    def _as_features(self, vector: Column) -> Column:
        # Store only the feature count, so trees treat all features as continuous and plans carry no feature names.
        return vector.alias("features", metadata={"ml_attr": {"num_attrs": self.size}})

    @staticmethod
    def _oil_missing() -> Column:
        return finite_or_null("oil_price").isNull().cast("double")
