"""Time-based validation: train on the unsampled history and test on the weeks that follow.

A random split leaks the test dates into training, which inflates the metrics.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from shelfcast.functions.dates import month_start
from shelfcast.models.baseline import Trial, run_trial, run_trials
from shelfcast.models.encoding import (
    SALE_COLUMNS,
    select_model_columns_without_ids,
    select_labelled_rows,
)
from shelfcast.models.learners import FULL_DATA_FOREST, Forest, Learner
from shelfcast.session import run_concurrently, small_frame, stored

log = logging.getLogger(__name__)

HOLD_OUT = timedelta(days=28)
# Each period requires a scan of the mart's sources, so a small history uses one and a large history only a few.
_PERIOD_ROWS = 10_000_000
_MAX_PERIODS = 3


def max_months_spanned(span: timedelta) -> int:
    """Return an upper bound on the number of calendar months that a date range of length `span` can overlap."""
    return math.ceil(span.days / 28) + 1


def _split_into_periods(
    days_by_month: Sequence[tuple[int, int]], rows_per_day: float
) -> list[list[int]]:
    """Group consecutive months into periods with roughly equal numbers of sales days."""
    periods = {}
    cum_days = 0
    total_days = sum(days for _, days in days_by_month)
    n_periods = min(math.ceil(total_days * rows_per_day / _PERIOD_ROWS), _MAX_PERIODS)
    for month, days in days_by_month:
        periods.setdefault(n_periods * (cum_days + days // 2) // total_days, []).append(
            month
        )
        cum_days += days
    return list(periods.values())


@dataclass(frozen=True)
class History:
    """The mart's labelled rows with non-null dates, materialized once for all fits, and their latest date."""

    rows: DataFrame
    last_date: date | None

    @classmethod
    def of(cls, mart: DataFrame, tested_months: int | None = None) -> History:
        """Materialize the rows for testing on the last `tested_months` months with data (default: all months).

        Earlier rows are only used for training, so their id and store are left null. They are written one period at
        a time, so the mart's joins keep only one period's shuffle on disk and each input split aggregates into
        fewer cells.
        """
        labelled = select_labelled_rows(mart)
        month = unix_date(month_start("date"))
        # Spark finds the distinct dates without running the mart's left joins.
        day_counts = labelled.select("date").distinct().groupBy(month).count().collect()
        months = sorted(
            (start, days) for start, days in day_counts if start is not None
        )
        n_train_only = (
            0 if tested_months is None else max(len(months) - tested_months, 0)
        )
        test_days_by_month = dict(months[n_train_only:])
        df = stored(labelled.filter(month.isin(list(test_days_by_month))), "zstd")
        for period in _split_into_periods(
            months[:n_train_only], df.count() / max(sum(test_days_by_month.values()), 1)
        ):
            period_df = stored(
                select_model_columns_without_ids(labelled.filter(month.isin(period))),
                "zstd",
            )
            df = df.unionByName(period_df, allowMissingColumns=True)
        return cls(df, df.agg(F.max("date")).first()[0])

    def trial(self, learner: Learner, origin: date, test_end: date) -> Trial | None:
        """Fit the encoding and model on rows through `origin`, and test on later rows through `test_end`."""
        day = col("date")
        return run_trial(
            self.rows.filter(day <= origin),
            self.rows.filter((day > origin) & (day <= test_end)),
            learner,
        )

    def recent_trials(
        self, learners: Sequence[Learner], hold_out: timedelta = HOLD_OUT
    ) -> list[Trial]:
        """Run one trial per learner with the most recent weeks held out; return [] if there are no earlier rows."""
        if self.last_date is None:
            return []
        is_recent = col("date") > self.last_date - hold_out
        return run_trials(
            self.rows.filter(~is_recent), self.rows.filter(is_recent), learners
        )


def rolling_origin(
    mart: DataFrame,
    learner: Learner = FULL_DATA_FOREST,
    folds: int = 3,
    horizon: timedelta = HOLD_OUT,
) -> DataFrame:
    """Return out-of-time predictions for the last `folds` periods, each from a model trained on earlier rows.

    Fold 1 is the most recent. A fold without training rows produces no predictions.
    """
    history = History.of(mart, max_months_spanned(folds * horizon))

    def select_fold_output(
        predictions: DataFrame, fold: int, origin: date | None
    ) -> DataFrame:
        fold_cols = lit(fold).alias("fold"), lit(origin).cast("date").alias("origin")
        return predictions.select(*fold_cols, *SALE_COLUMNS, "predicted_sales")

    empty_df = select_fold_output(
        history.rows.limit(0).withColumn("predicted_sales", col("sales")), 0, None
    )
    if history.last_date is None:
        return empty_df

    def predict_fold(fold: int) -> DataFrame:
        origin = history.last_date - fold * horizon
        trial = history.trial(learner, origin, origin + horizon)
        if trial is None:
            return empty_df
        log.info(
            "Fold %d from %s: n_train=%d, %s",
            fold,
            origin,
            trial.model.n_train,
            trial.metrics,
        )
        return select_fold_output(trial.held_out, fold, origin)

    return reduce(
        DataFrame.union,
        run_concurrently(mart.sparkSession, predict_fold, range(1, folds + 1)),
    )


def tune_depth(
    mart: DataFrame,
    forest: Forest = FULL_DATA_FOREST,
    depths: Sequence[int] = (4, 8, 12, 16),
) -> DataFrame:
    """Return holdout metrics for each depth; `is_best` marks the highest R2, with ties broken by smallest depth."""
    history = History.of(mart, max_months_spanned(HOLD_OUT))
    trials = history.recent_trials(
        [replace(forest, max_depth=depth) for depth in sorted(depths)]
    )
    # All depths share one holdout set, so R2 is undefined either for all of them or for none.
    best = max(trials, key=lambda trial: trial.metrics.r2 or 0.0, default=None)
    rows = [
        (
            t.learner.max_depth,
            t.model.n_train,
            t.metrics.n,
            t.metrics.rmse,
            t.metrics.r2,
            t is best,
        )
        for t in trials
    ]
    schema = "max_depth int, n_train bigint, n_test bigint, rmse double, r2 double, is_best boolean"
    return small_frame(mart.sparkSession, rows, schema)


def compare_models(forest: Trial, boosted: Trial) -> DataFrame:
    """Return both models' predictions on a shared holdout set, and the `winner` by RMSE in sales units."""
    winner = "boosted" if boosted.metrics.rmse < forest.metrics.rmse else "forest"
    df = boosted.model.predict(
        forest.held_out.withColumnRenamed("predicted_sales", "forest_sales"),
        "boosted_sales",
    )
    return df.select(
        *SALE_COLUMNS, "forest_sales", "boosted_sales", lit(winner).alias("winner")
    )
