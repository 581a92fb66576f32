"""Daily demand index adjusted for the changing mix of stores and families.

The index comes from a least-squares fit of ln(1 + sales) = series effect + day effect + b * promoted. There are
too many series to solve for directly, but demeaning each series eliminates the series fixed effects
exactly (Frisch-Waugh-Lovell theorem), leaving one unknown per day and one for b. The normal equations
are never materialized: the conjugate gradient method needs only matrix-vector products, each of which takes one
Spark pass over the series. Memory is therefore linear in the number of dates, on both executors and the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    log1p,
    struct,
    unix_date,
    when,
)

from shelfcast.features.series import SERIES_KEYS, filter_valid_series_rows
from shelfcast.functions.numbers import has_log_target
from shelfcast.session import cached, small_frame, stored

_TOLERANCE = 1e-12


def _aggregate_series_days(sales: DataFrame) -> DataFrame:
    y = log1p("sales")
    is_promoted = col("onpromotion") > 0
    return (
        filter_valid_series_rows(sales.filter(has_log_target()))
        .groupBy(*SERIES_KEYS, unix_date("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            count_if(is_promoted).alias("promoted"),
            F.sum(y).alias("y"),
            F.sum(when(is_promoted, y).otherwise(0.0)).alias("promoted_y"),
        )
    )


@dataclass(frozen=True)
class _NormalEquations:
    """Normal equations for the effects of `days`, followed by b. `rows` and `promoted` are per-day row counts."""

    series: DataFrame
    days: np.ndarray
    rows: np.ndarray
    promoted: np.ndarray

    def series_means_part(self, effects: np.ndarray | None) -> np.ndarray:
        """Sum the series means over each equation's rows, using the values fitted by `effects`, or y if None."""
        broadcast_params = self.series.sparkSession.sparkContext.broadcast(
            (self.days, effects)
        )

        def accumulate_series_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            days, coefficients = broadcast_params.value
            sums = np.zeros(len(days) + 1)
            for batch in batches:
                day, row_counts = (
                    field.to_numpy() for field in batch["days"].flatten().flatten()
                )
                series_idx = pc.list_parent_indices(batch["days"]).to_numpy()
                day_idx = np.searchsorted(days, day)
                promoted = batch["promoted"].to_numpy()
                totals = batch["y"].to_numpy()
                if coefficients is not None:
                    totals = (
                        np.bincount(series_idx, row_counts * coefficients[day_idx])
                        + promoted * coefficients[-1]
                    )
                means = totals / batch["rows"].to_numpy()
                sums += np.append(
                    np.bincount(day_idx, row_counts * means[series_idx], len(days)),
                    promoted @ means,
                )
            yield pa.record_batch(
                [np.arange(len(sums)), sums], names=["place", "value"]
            )

        sums_df = (
            self.series.mapInArrow(
                accumulate_series_means, "place bigint, value double"
            )
            .groupBy("place")
            .sum("value")
        )
        equation_sums = sums_df.toArrow().sort_by("place")[1].to_numpy()
        broadcast_params.destroy()
        return equation_sums

    def times(self, effects: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product of the normal matrix and `effects`."""
        by_day = self.rows * effects[:-1] + self.promoted * effects[-1]
        return np.append(
            by_day, self.promoted @ (effects[:-1] + effects[-1])
        ) - self.series_means_part(effects)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with a diagonal preconditioner, until the squared residual is within `tolerance`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    residual_sq = residual @ direction
    while residual_sq > tolerance:
        product = matvec(direction)
        curvature = direction @ product
        # Day and series effects are identified only up to a constant, so any residual along
        # such a null-space direction is rounding error.
        if curvature <= _TOLERANCE * (direction @ (preconditioner * direction)):
            break
        solution = solution + residual_sq / curvature * direction
        residual = residual - residual_sq / curvature * product
        previous_residual_sq = residual_sq
        residual_sq = residual @ (residual / preconditioner)
        direction = (
            residual / preconditioner + residual_sq / previous_residual_sq * direction
        )
    return solution


def _fit_day_effects(
    series_days: DataFrame, daily: dict[str, np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return the zero-centred day effects and the promotion coefficient b."""
    series = series_days.groupBy(*SERIES_KEYS).agg(
        collect_list(struct("day", "rows")).alias("days"),
        *[F.sum(name).alias(name) for name in ("rows", "promoted", "y")],
    )
    preconditioner = np.maximum(np.append(daily["rows"], daily["promoted"].sum()), 1)
    totals = np.append(daily["y"], daily["promoted_y"].sum())
    with cached(series.drop(*SERIES_KEYS)) as cached_series:
        equations = _NormalEquations(
            cached_series, daily["day"], daily["rows"], daily["promoted"]
        )
        rhs = totals - equations.series_means_part(None)
        tolerance = _TOLERANCE**2 * max(
            totals @ (totals / preconditioner), rhs @ (rhs / preconditioner)
        )
        effects = _solve_conjugate_gradient(
            equations.times, rhs, preconditioner, tolerance
        )
    return effects[:-1] - effects[:-1].mean(), float(effects[-1])


def demand_index(sales: DataFrame) -> DataFrame:
    """Return each date's demand relative to an average day, and the promotion multiplier on 1 + sales."""
    series_days = stored(_aggregate_series_days(sales))
    sums = [F.sum(name).alias(name) for name in ("rows", "promoted", "y", "promoted_y")]
    table = series_days.groupBy("day").agg(*sums).toArrow().sort_by("day")
    rows = []
    if table.num_rows:
        daily = {name: table[name].to_numpy() for name in table.column_names}
        day_effects, promotion_effect = _fit_day_effects(series_days, daily)
        per_day = zip(
            daily["day"].tolist(),
            daily["rows"].tolist(),
            np.exp(day_effects).tolist(),
            strict=True,
        )
        rows = [(*values, math.exp(promotion_effect)) for values in per_day]
    schema = "date int, row_count bigint, demand_index double, promotion_factor double"
    return small_frame(sales.sparkSession, rows, schema).withColumn(
        "date", date_from_unix_date("date")
    )
