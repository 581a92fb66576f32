"""Build a training matrix from mart rows and fit models on it."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.functions.numbers import log_sales
from shelfcast.models.encoding import PREDICTORS, Encoding, cache_locality_order
from shelfcast.models.forest_files import Branch, build_forest_model
from shelfcast.models.large_forest import grow_trees
from shelfcast.models.learners import Forest, Learner
from shelfcast.models.sales_model import Ensemble, SalesModel
from shelfcast.models.tallies import aggregate_cells
from shelfcast.operators.sampling import repartition_by_value
from shelfcast.session import materialize, run_concurrently, run_together

# Every partition sends split statistics for every active node, so tiny partitions cost more than they save.
_MIN_PARTITION_ROWS = 35_000
_MAX_PARTITION_ROWS = 1_000_000
_MAX_SMALL_PARTITIONS = 64
# Below this row count, most rows fall in distinct cells, so `aggregate_cells` would save little.
_TALLY_FROM_ROWS = 2_000_000
# Spark caches a copy of the training data for each running fit, so large fits run one at a time.
_large_fit_lock = threading.Lock()


def _num_partitions(n_rows: int) -> int:
    """Choose a partition count from the row count alone.

    Bootstrap sampling is done per partition, so this makes a seed produce the same model on any cluster.
    """
    power_of_two = 1 << max(n_rows // _MIN_PARTITION_ROWS, 1).bit_length() - 1
    return max(
        min(power_of_two, _MAX_SMALL_PARTITIONS),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labels and sparse feature vectors, encoded once and reused across fits.

    For large datasets the matrix isn't materialized: trees are fitted on all rows aggregated into cells.
    """

    encoding: Encoding
    matrix: DataFrame
    n_rows: int
    sales_range: tuple[float, float]
    rows: DataFrame
    _tallies: dict[int, DataFrame] = field(default_factory=dict)
    _grown: dict[Forest, list[list[Branch]]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, levels_from: DataFrame | None = None
    ) -> TrainingSet | None:
        """Encode the output of `select_labelled_rows`, fitting the encoding on `levels_from` if given.

        Return None if `df` is empty. It is scanned several times, so it should be backed by a table.
        """
        stats_df = df.agg(count("*"), F.min("sales"), F.max("sales"))
        encoding, (n_rows, min_sales, max_sales) = run_together(
            df.sparkSession,
            lambda: Encoding.fit(df if levels_from is None else levels_from),
            stats_df.first,
        )
        if not n_rows:
            return None
        train_df = repartition_by_value(
            df.select(*PREDICTORS, log_sales().alias("label")), _num_partitions(n_rows)
        )
        matrix = encoding.with_features(
            train_df, order=[*cache_locality_order(), *PREDICTORS, "label"]
        )
        matrix = matrix.select("label", "features")
        if n_rows < _TALLY_FROM_ROWS:
            # Bootstrap weights depend on row order, which a checkpoint preserves if an executor is lost.
            matrix = materialize(matrix)
        return cls(encoding, matrix, n_rows, (min_sales, max_sales), df)

    def fit(self, learner: Learner) -> SalesModel:
        """Fit the learner's estimators, concurrently unless the training set is large."""
        if self._is_grown(learner):
            return self._grown_model(learner)
        ensembles = run_concurrently(
            self.matrix.sparkSession, self._fit_one, learner.estimators()
        )
        return SalesModel(self.encoding, ensembles, self.n_rows, self.sales_range)

    def fit_all(self, learners: Sequence[Learner]) -> list[SalesModel]:
        """Fit each learner. Large forests that differ only in depth are trained once and truncated to each depth."""
        for forest in sorted(
            filter(self._is_grown, learners), key=lambda forest: -forest.max_depth
        ):
            self._groves(forest)
        return run_concurrently(self.rows.sparkSession, self.fit, learners)

    def _is_grown(self, learner: Learner) -> bool:
        """Return whether the learner is trained with `grow_trees` rather than Spark's estimators."""
        return (
            self.n_rows >= _TALLY_FROM_ROWS
            and isinstance(learner, Forest)
            and learner.features_per_split == "all"
        )

    def _groves(self, forest: Forest) -> list[list[Branch]]:
        """Return the trees for each of the forest's estimators, reusing cached trees where possible."""
        for cached, tree_groups in list(self._grown.items()):
            if (
                cached.max_depth >= forest.max_depth
                and replace(cached, max_depth=forest.max_depth) == forest
            ):
                return [
                    [tree.down_to(forest.max_depth) for tree in group]
                    for group in tree_groups
                ]
        self._grown[forest] = [
            grow_trees(self.rows, self.n_rows, self.encoding, est)
            for est in forest.estimators()
        ]
        return self._grown[forest]

    def _grown_model(self, forest: Forest) -> SalesModel:
        tree_groups = self._groves(forest)
        ensembles = [
            build_forest_model(
                self.rows.sparkSession, estimator, group, self.encoding.size
            )
            for estimator, group in zip(forest.estimators(), tree_groups, strict=True)
        ]
        trees = [tree for group in tree_groups for tree in group]
        return SalesModel(
            self.encoding, ensembles, self.n_rows, self.sales_range, trees
        )

    def _fit_one(self, estimator: RandomForestRegressor | GBTRegressor) -> Ensemble:
        if self.n_rows < _TALLY_FROM_ROWS:
            return estimator.fit(self.matrix)
        max_bins = estimator.getMaxBins()
        # Convert the minimum rows per leaf to a weight fraction, which Spark requires to be below 0.5.
        min_weight_fraction = min(
            (estimator.getMinInstancesPerNode() - 0.5) / self.n_rows, 0.499
        )
        weighted_estimator = estimator.copy().setParams(
            weightCol="weight",
            minInstancesPerNode=1,
            minWeightFractionPerNode=max(
                min_weight_fraction, estimator.getMinWeightFractionPerNode()
            ),
            # Spark may reserve a bin for 0 even if no cell has that value.
            maxBins=max_bins + 1,
        )
        with _large_fit_lock:
            return weighted_estimator.fit(self._tallied(max_bins))

    def _tallied(self, max_bins: int) -> DataFrame:
        if max_bins not in self._tallies:
            cells_df = aggregate_cells(self.rows, self.encoding, max_bins)
            repartitioned_df = cells_df.repartition(
                _num_partitions(cells_df.count()), *PREDICTORS
            )
            matrix = self.encoding.with_features(
                repartitioned_df, order=[*cache_locality_order(), *PREDICTORS]
            )
            self._tallies[max_bins] = materialize(
                matrix.select("label", "weight", "features")
            )
        return self._tallies[max_bins]


def fit_model(df: DataFrame, learner: Learner) -> SalesModel | None:
    """Fit a single model on all rows of `df`; return None if it is empty."""
    training_set = TrainingSet.of(df)
    return training_set.fit(learner) if training_set else None
