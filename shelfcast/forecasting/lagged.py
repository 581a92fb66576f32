"""A global model across all series that forecasts two weeks ahead from four weeks of lagged sales.

History is split into 14-day periods counting back from the forecast origin. Each earlier cutoff acts as
its own origin, so training examples have the same structure as the inference input. Every horizon is
predicted directly rather than recursively. The model is a ridge regression on the log scale, which
Spark fits in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    expm1,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from shelfcast.features.series import SERIES_KEYS, filter_valid_series_rows
from shelfcast.functions.numbers import log_units, ratio
from shelfcast.session import materialize

HORIZON = 14
LOOKBACK = 2 * HORIZON

_RIDGE_PENALTY = 1e-4
# Prevents overflow in e^x and in large sums of the results.
_MAX_LOG_SALES = 600.0
# Added to the log-scale spread so that even a constant series gets an interval of nonzero width.
_BASE_SPREAD = 0.1


def last_date(sales: DataFrame) -> date | None:
    """Return the latest date with a valid sales row in any series."""
    return filter_valid_series_rows(sales).agg(F.max("date")).first()[0]


def default_origin(sales: DataFrame) -> date | None:
    """Return the date two weeks before `last_date`, leaving a holdout period for evaluation."""
    max_date = last_date(sales)
    return max_date and max_date - timedelta(days=HORIZON)


def _log_to_units(log_value: Column) -> Column:
    return expm1(least(greatest(log_value, lit(0.0)), lit(_MAX_LOG_SALES)))


def _mean(values: Column) -> Column:
    return ratio(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def _aggregate_fortnights(sales: DataFrame, origin: Column) -> DataFrame:
    """Collect date-ordered daily `totals` per series and `fortnight` back from the origin; missing days are null."""
    days_back = datediff(origin, "date")
    period_cols = {
        "fortnight": floor(days_back / HORIZON).cast("int"),
        "days_left": pmod(days_back, lit(HORIZON)),
    }
    totals = [
        F.sum(when(col("days_left") == days, col("sales")))
        for days in reversed(range(HORIZON))
    ]
    return (
        filter_valid_series_rows(sales)
        .withColumns(period_cols)
        .groupBy(*SERIES_KEYS, "fortnight")
        .agg(array(*totals).alias("totals"))
    )


def _build_snapshots(sales: DataFrame, origin: Column) -> DataFrame:
    """Build one snapshot per series and cutoff (`cut`) that has recent history.

    Each holds four weeks of `past` log totals, their summary statistics, and the `future` totals.
    Cutoff 0 is the origin. No other cutoff includes totals after the origin, and it uses them only as actuals.
    """
    offsets = {"earlier": 1, "latest": 0, "future": -1}
    period_aggs = [
        F.max(when(col("age") == age, col("totals"))).alias(name)
        for name, age in offsets.items()
    ]
    null_totals = array_repeat(lit(None).cast("double"), HORIZON)
    return (
        _aggregate_fortnights(sales, origin)
        .withColumn("age", explode(lit(list(offsets.values()))))
        .groupBy(*SERIES_KEYS, (col("fortnight") - col("age")).alias("cut"))
        .agg(*period_aggs)
        .filter((col("cut") >= 0) & (isnotnull("earlier") | isnotnull("latest")))
        .withColumn(
            "past",
            concat(coalesce("earlier", null_totals), coalesce("latest", null_totals)),
        )
        .withColumn("past", transform("past", log_units))
        .withColumn("known", array_compact("past"))
        .withColumn("level", _mean(col("known")))
        .select(
            *SERIES_KEYS,
            "cut",
            date_sub(origin, col("cut") * HORIZON).alias("cut_date"),
            "past",
            "future",
            "level",
            size("known").alias("days"),
            sqrt(
                _mean(transform("known", lambda value: F.pow(value - col("level"), 2)))
            ).alias("spread"),
            _mean(array_compact(F.slice("past", -7, 7))).alias("last_week"),
        )
    )


def _build_examples(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per `horizon`, with its `date` and `actual` total."""
    return (
        snapshots.withColumn("horizon", explode(sequence(lit(1), lit(HORIZON))))
        .withColumn("date", date_add("cut_date", col("horizon")))
        .withColumn("actual", get("future", col("horizon") - 1))
    )


def _feature_columns() -> list[Column]:
    """Return the lag, summary and calendar features.

    Lags are centered on the series level so that high- and low-volume series can share one model.
    """
    same_weekday_indices = [
        (col("horizon") - 1) % 7 + week_start for week_start in range(0, LOOKBACK, 7)
    ]
    lags = [get("past", index) for index in [LOOKBACK - 1, *same_weekday_indices]]
    centered_lags = [
        coalesce(value - col("level"), lit(0.0)) for value in [*lags, col("last_week")]
    ]
    weekday_dummies = [dayofweek("date") == weekday for weekday in range(2, 8)]
    base_features = [col(name) for name in ("level", "spread", "days", "horizon")]
    return [
        feature.cast("double")
        for feature in [*centered_lags, *base_features, *weekday_dummies]
    ]


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return its forecast expression in sales units.

    Falls back to the series' recent level if there are no training examples.
    """
    features = _feature_columns()
    log_forecast = col("level")
    if not examples.isEmpty():
        training_data = examples.select(
            array_to_vector(array(*features)).alias(
                "features", metadata={"ml_attr": {"num_attrs": len(features)}}
            ),
            (log_units(col("actual")) - col("level")).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            training_data
        )
        terms = [
            value * weight
            for value, weight in zip(
                features, model.coefficients.toArray().tolist(), strict=True
            )
        ]
        log_forecast = log_forecast + model.intercept + sum(terms)
    return _log_to_units(log_forecast)


@dataclass(frozen=True)
class LagForecast:
    """Predictions for the two weeks after the origin (`ahead`) and for the training examples (`fitted`)."""

    ahead: DataFrame
    fitted: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, origin: date | None) -> LagForecast:
        """Train on sales up to `origin`, and forecast each series with data in the four weeks ending on it."""
        examples = _build_examples(
            materialize(_build_snapshots(sales, lit(origin).cast("date")))
        )
        training = examples.filter((col("cut") > 0) & isnotnull("actual"))
        columns = (
            *SERIES_KEYS,
            "date",
            "horizon",
            "actual",
            _fit(training).alias("forecast"),
            "spread",
        )
        return cls(
            examples.filter(col("cut") == 0).select(*columns), training.select(*columns)
        )

    def series(self) -> DataFrame:
        """Return one forecast per series and day, with the `actual` total where available."""
        return self.ahead.drop("spread")

    def intervals(self, coverage: float = 0.8) -> DataFrame:
        """Return `series` with `lower` and `upper` prediction interval bounds for the target `coverage`.

        The bounds come from quantiles of the training residuals at the same horizon. Residuals are
        normalized by each series' recent spread, so volatile series get wider intervals.
        """
        scale = col("spread") + _BASE_SPREAD
        residual = (log_units("actual") - log_units("forecast")) / scale
        quantiles = percentile_approx(
            residual, [(1 - coverage) / 2, (1 + coverage) / 2], 1000
        )
        margins = self.fitted.groupBy("horizon").agg(quantiles.alias("margins"))

        def get_bound(index: int) -> Column:
            return _log_to_units(
                log_units("forecast")
                + coalesce(col("margins")[index], lit(0.0)) * scale
            )

        bounds = least(get_bound(0), "forecast").alias("lower"), greatest(
            get_bound(1), "forecast"
        ).alias("upper")
        # Safe to broadcast: `margins` has one row per horizon, regardless of input size.
        return self.ahead.join(broadcast(margins), "horizon", "left").select(
            *self.series().columns, *bounds
        )

    def hierarchy(self) -> DataFrame:
        """Return bottom-up forecasts at series, store, family and chain level that reconcile on every date.

        A log-scale fit targets typical days and underestimates totals. To correct this bias, series forecasts
        are scaled by their family's ratio of actual to fitted sales in training before they are aggregated.
        """
        bias_factor = ratio(F.sum(greatest("actual", lit(0.0))), F.sum("forecast"))
        family_scales = self.fitted.groupBy("family").agg(bias_factor.alias("scale"))
        level = (
            when(isnull("store_nbr") & isnull("family"), "chain")
            .when(isnull("store_nbr"), "family")
            .when(isnull("family"), "store")
            .otherwise("series")
        )
        grouping_sets = [
            [*SERIES_KEYS, "date"],
            ["store_nbr", "date"],
            ["family", "date"],
            ["date"],
        ]
        return (
            self.ahead.join(family_scales, "family", "left")
            .withColumn("forecast", col("forecast") * coalesce("scale", lit(1.0)))
            .groupingSets(grouping_sets, *SERIES_KEYS, "date")
            .agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
            .select(level.alias("level"), "*")
        )
