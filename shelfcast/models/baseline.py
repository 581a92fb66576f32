"""Model training and evaluation on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.models.encoding import select_labelled_rows
from shelfcast.models.fitting import TrainingSet
from shelfcast.models.learners import FULL_DATA_FOREST, Forest, Learner
from shelfcast.models.metrics import Metrics, compute_metrics
from shelfcast.models.sales_model import SalesModel
from shelfcast.operators.sampling import (
    TEST,
    TRAIN,
    sample_in_place,
    filter_split,
    split_rows,
)
from shelfcast.session import run_concurrently, stored, repartition_for_parallelism

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """A fitted model, the held-out rows with `predicted_sales`, and the resulting evaluation metrics."""

    learner: Learner
    model: SalesModel
    held_out: DataFrame
    metrics: Metrics


def run_trials(
    train_df: DataFrame,
    test_df: DataFrame,
    learners: Sequence[Learner],
    levels_from: DataFrame | None = None,
) -> list[Trial]:
    """Fit each learner on `train_df` and evaluate it on `test_df`; return no trials if `train_df` is empty."""
    training_set = TrainingSet.of(train_df, levels_from)
    if training_set is None:
        return []
    models = dict(zip(learners, training_set.fit_all(learners), strict=True))

    def evaluate_learner(learner: Learner) -> Trial:
        model = models[learner]
        predictions_df = stored(model.predict(repartition_for_parallelism(test_df)))
        metrics = compute_metrics(predictions_df)
        log.info(
            "%s on %d rows of %d features: %s",
            learner,
            model.n_train,
            model.encoding.size,
            metrics,
        )
        return Trial(learner, model, predictions_df, metrics)

    return run_concurrently(train_df.sparkSession, evaluate_learner, learners)


def run_trial(
    train_df: DataFrame,
    test_df: DataFrame,
    learner: Learner,
    levels_from: DataFrame | None = None,
) -> Trial | None:
    """Call `run_trials` for a single learner; return None if `train_df` is empty."""
    return next(iter(run_trials(train_df, test_df, [learner], levels_from)), None)


@dataclass(frozen=True)
class Baseline:
    """Daily model configuration: a random sample (all rows if `sample_size` is None) and a random train/test split."""

    learner: Learner = Forest()
    sample_size: int | None = 80_000
    test_share: float = 0.2
    seed: int = 42

    def split(self, mart: DataFrame) -> DataFrame:
        """Sample the labelled rows and assign each to train or test in a `split` column."""
        df = select_labelled_rows(mart)
        if self.sample_size is not None:
            df = sample_in_place(df, self.sample_size, self.seed)
        return split_rows(df, self.test_share, self.seed)

    def fit_split(self, split_df: DataFrame) -> Trial | None:
        """Fit on the train split and evaluate on the test split, one-hot encoding the levels found in either."""
        return run_trial(
            filter_split(split_df, TRAIN),
            filter_split(split_df, TEST),
            self.learner,
            levels_from=split_df,
        )

    def fit(self, mart: DataFrame) -> Trial | None:
        """Sample, split, fit and evaluate; return None if there are no training rows."""
        return self.fit_split(self.split(mart))


DAILY_BASELINE = Baseline()
FULL_MART_BASELINE = Baseline(FULL_DATA_FOREST, sample_size=None)
