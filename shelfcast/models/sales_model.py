"""Scoring and persistence for a fitted model and its feature encoding."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, least, lit

from shelfcast.models.encoding import (
    CATEGORICAL_PREDICTORS,
    Encoding,
    cache_locality_order,
)
from shelfcast.models.forest_files import Branch, read_trees
from shelfcast.models.forest_scoring import with_forest_prediction
from shelfcast.operators.indicators import Indicators
from shelfcast.session import run_concurrently, small_frame

Ensemble = RandomForestRegressionModel | GBTRegressionModel
_ENSEMBLE_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestRegressionModel, GBTRegressionModel)
}

# Above roughly this many nodes, sorting the rows costs less than the CPU cache misses it avoids.
_NODES_IN_CPU_CACHE = 100_000


@dataclass(frozen=True)
class SalesModel:
    """Tree ensembles whose weighted mean predicts ln(1 + sales). Providing `trees` enables faster scoring."""

    encoding: Encoding
    ensembles: list[Ensemble]
    n_train: int
    sales_range: tuple[float, float]
    trees: Sequence[Branch] = field(default=(), repr=False)

    @property
    def weights(self) -> list[float]:
        """Each ensemble's fraction of the total tree count."""
        tree_counts = [ensemble.getNumTrees for ensemble in self.ensembles]
        return [count / sum(tree_counts) for count in tree_counts]

    def predict(self, df: DataFrame, output_col: str = "predicted_sales") -> DataFrame:
        """Add the prediction in sales units, clipped to the training range; `df` may be a streaming DataFrame."""
        if self.trees:
            scored = with_forest_prediction(df, self.encoding, self.trees, "_mean")
        else:
            scored = self._with_ensemble_mean(df, "_mean")
        min_sales, max_sales = map(lit, self.sales_range)
        return scored.select(
            *df.columns,
            least(greatest(expm1("_mean"), min_sales), max_sales).alias(output_col),
        )

    def _with_ensemble_mean(self, df: DataFrame, output_col: str) -> DataFrame:
        is_large = (
            sum(ensemble.totalNumNodes for ensemble in self.ensembles)
            > _NODES_IN_CPU_CACHE
        )
        order = cache_locality_order() if is_large and not df.isStreaming else []
        scored = self.encoding.with_fast_features(df, order)
        prediction_cols = []
        for index, ensemble in enumerate(self.ensembles):
            prediction_cols.append(f"_prediction_{index}")
            scored = ensemble.transform(scored).withColumnRenamed(
                "prediction", prediction_cols[-1]
            )
        mean = sum(
            col(column) * weight
            for column, weight in zip(prediction_cols, self.weights, strict=True)
        )
        return scored.select(*df.columns, mean.alias(output_col))

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of the reduction in squared error, largest first; all 0 if no tree splits."""
        vectors = [ensemble.featureImportances.toArray() for ensemble in self.ensembles]
        weighted_mean = sum(
            vector * weight
            for vector, weight in zip(vectors, self.weights, strict=True)
        )
        normalized = (weighted_mean / (weighted_mean.sum() or 1.0)).tolist()
        return sorted(
            zip(self.encoding.names, normalized, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. The metadata is written last and serves as the completion marker."""

        def save_ensemble(index: int) -> None:
            self.ensembles[index].write().session(spark).save(
                ensemble_path(path, index)
            )

        run_concurrently(spark, save_ensemble, range(len(self.ensembles)))
        self.encoding.indicators.table.write.parquet(f"{path}/indicators")
        metadata = {
            "oil_fill": self.encoding.oil_fill,
            "ensembles": [type(ensemble).__name__ for ensemble in self.ensembles],
            "n_train": self.n_train,
            "sales_range": self.sales_range,
            "scores_by_trees": bool(self.trees),
        }
        small_frame(spark, [[json.dumps(metadata)]], "value string").write.text(
            f"{path}/description"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalesModel:
        """Load a model written by `save`."""
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)

        def load_ensemble(index: int) -> Ensemble:
            model_cls = _ENSEMBLE_TYPES[metadata["ensembles"][index]]
            return model_cls.read().session(spark).load(ensemble_path(path, index))

        indicators = Indicators(
            CATEGORICAL_PREDICTORS, spark.read.parquet(f"{path}/indicators")
        )
        indices = range(len(metadata["ensembles"]))
        subforest_paths = (
            [ensemble_path(path, index) for index in indices]
            if metadata.get("scores_by_trees")
            else []
        )
        return cls(
            Encoding(indicators, metadata["oil_fill"]),
            run_concurrently(spark, load_ensemble, indices),
            metadata["n_train"],
            tuple(metadata["sales_range"]),
            [
                tree
                for subforest_path in subforest_paths
                for tree in read_trees(spark, subforest_path)
            ],
        )


def ensemble_path(model_path: str, index: int) -> str:
    """Return the path of one ensemble of a saved model, stored in Spark ML's native format."""
    return f"{model_path}/ensemble-{index}"
