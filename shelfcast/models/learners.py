"""Supported tree ensembles and their hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

# Spark sends all unfinished trees to every task at every iteration, and plans each iteration on one thread.
# Trees are independent, so a large forest is trained as several subforests in parallel.
TREES_PER_SUBFOREST = 25


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters, defaulting to those of the baseline model.

    A leaf holds at least `min_leaf_rows` rows and at least `min_leaf_share` of all rows. The fractional
    limit bounds tree size regardless of the size of the training set.
    """

    trees: int = 200
    max_depth: int = 16
    seed: int = 42
    min_leaf_rows: int = 10
    min_leaf_share: float = 0.0
    features_per_split: str = "onethird"
    max_bins: int = 32

    model_name: ClassVar[str] = "RandomForestRegressor"
    run_prefix: ClassVar[str] = "rf"

    @property
    def params(self) -> dict:
        """The hyperparameters, keyed by the names used in the run history."""
        return {
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "random_state": self.seed,
            "min_samples_leaf": self.min_leaf_rows,
            "min_weight_fraction_leaf": self.min_leaf_share,
            "max_features": self.features_per_split,
            "max_bins": self.max_bins,
        }

    def estimators(self) -> list[RandomForestRegressor]:
        """Return one estimator per subforest; the full forest predicts the mean over all their trees."""
        return [
            RandomForestRegressor(
                numTrees=min(TREES_PER_SUBFOREST, self.trees - first_tree),
                maxDepth=self.max_depth,
                # Spark adds the partition index to the seed, so nearby seeds would share random sequences.
                seed=self.seed + (first_tree << 32),
                minInstancesPerNode=self.min_leaf_rows,
                minWeightFractionPerNode=self.min_leaf_share,
                featureSubsetStrategy=self.features_per_split,
                maxBins=self.max_bins,
                cacheNodeIds=True,
            )
            for first_tree in range(0, self.trees, TREES_PER_SUBFOREST)
        ]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. Each tree level scans the data, so it uses few trees and a large step size."""

    trees: int = 10
    max_depth: int = 8
    learning_rate: float = 0.5
    seed: int = 42
    min_leaf_rows: int = 20

    model_name: ClassVar[str] = "GBTRegressor"
    run_prefix: ClassVar[str] = "gbt"

    @property
    def params(self) -> dict:
        """The hyperparameters, keyed by the names used in the run history."""
        return {
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "random_state": self.seed,
            "learning_rate": self.learning_rate,
            "min_samples_leaf": self.min_leaf_rows,
        }

    def estimators(self) -> list[GBTRegressor]:
        """Return a single estimator, since boosted trees must be trained sequentially."""
        return [
            GBTRegressor(
                maxIter=self.trees,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                seed=self.seed,
                minInstancesPerNode=self.min_leaf_rows,
            )
        ]


Learner = Forest | Boosting

# For training on the unsampled mart, where data volume makes up for having few trees. Spark stops at a node if none
# of its sampled features can split it. So few trees can't average that out, so every split considers all features.
FULL_DATA_FOREST = Forest(trees=8, min_leaf_share=0.0002, features_per_split="all")
