"""Simple exponential smoothing, with the smoothing factor (alpha) tuned per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from shelfcast.features.series import SERIES_KEYS, compute_daily_totals
from shelfcast.functions.numbers import ratio

WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

# Treat SSE values within this tolerance as tied, so that floating-point error doesn't determine alpha.
_TIE_TOLERANCE = 1e-9


def _smooth(totals: Column, alpha: Column) -> Column:
    """Return the final `level` and the sum of squared one-step errors (`sse`) for the given `alpha`."""

    def make_state(level: Column, sse: Column) -> Column:
        return struct(level.alias("level"), sse.alias("sse"))

    def update_state(acc: Column, total: Column) -> Column:
        error = total - acc.level
        return make_state(acc.level + alpha * error, acc.sse + error * error)

    return aggregate(
        totals,
        make_state(totals[0], lit(0.0)),
        update_state,
        lambda acc: acc.withField("alpha", alpha),
    )


def smooth_series(sales: DataFrame, alphas: Sequence[float] = WEIGHTS) -> DataFrame:
    """Select the alpha with the lowest one-step squared error per series, and return it with its forecast.

    Ties go to the smallest alpha, and missing days are skipped. Each series is collected into a single
    array with at most one element per calendar day.
    """
    series = (
        compute_daily_totals(sales)
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct("date", "sales")))["sales"].alias("totals"),
            count("*").cast("int").alias("days"),
            F.max("date").alias("last_date"),
        )
    )
    min_sse = array_min("fits.sse")
    best_fit = get(
        F.filter(
            "fits", lambda fit: fit.sse <= min_sse + _TIE_TOLERANCE * (1 + min_sse)
        ),
        0,
    )
    return (
        series.withColumn(
            "fits",
            transform(lit(sorted(alphas)), lambda alpha: _smooth(col("totals"), alpha)),
        )
        .withColumn("best", best_fit)
        .select(
            *SERIES_KEYS,
            "best.alpha",
            "days",
            "last_date",
            col("best.level").alias("forecast"),
            sqrt(ratio("best.sse", col("days") - 1)).alias("rmse"),
        )
    )
