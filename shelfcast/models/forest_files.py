"""Convert between trained trees and Spark ML random forests via Spark's model persistence format."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Row, SparkSession

from shelfcast.session import run_concurrently, small_frame, temporary_folder

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_TREE_PARAMS = [
    "impurity",
    "maxBins",
    "maxDepth",
    "minInstancesPerNode",
    "minWeightFractionPerNode",
    "seed",
]
_FOREST_PARAMS = [*_TREE_PARAMS, "featureSubsetStrategy", "numTrees"]


class LabelStats(NamedTuple):
    """The count, sum and sum of squares of the labels in a set of sampled rows."""

    weight: float = 0.0
    total: float = 0.0
    squares: float = 0.0

    @property
    def mean(self) -> float:
        """The label mean, or 0 if there are no rows."""
        return self.total / (self.weight or 1.0)

    @property
    def variance(self) -> float:
        """The label variance, or 0 if there are no rows."""
        return max(self.squares / (self.weight or 1.0) - self.mean**2, 0.0)


class Branch(NamedTuple):
    """A leaf, or a split node that sends rows with `feature` <= `threshold` to its first child."""

    sums: LabelStats
    gain: float = -1.0
    feature: int = -1
    threshold: float | None = None
    children: Sequence[Branch] = ()

    def down_to(self, max_depth: int) -> Branch:
        """Return this subtree truncated to `max_depth`."""
        if not max_depth or not self.children:
            return Branch(self.sums)
        return self._replace(
            children=[child.down_to(max_depth - 1) for child in self.children]
        )


def _node_rows(root: Branch) -> list[tuple]:
    queue, rows = [root], []
    while len(rows) < len(queue):
        stats, gain, feature, threshold, children = queue[len(rows)]
        stat_fields = stats.mean, stats.variance, list(stats), int(stats.weight), gain
        child_ids = (len(queue), len(queue) + 1) if children else (-1, -1)
        rows.append(
            (
                len(rows),
                *stat_fields,
                *child_ids,
                (feature, [threshold] if children else [], -1),
            )
        )
        queue += children
    return rows


def build_forest_model(
    spark: SparkSession,
    estimator: RandomForestRegressor,
    trees: Sequence[Branch],
    n_features: int,
) -> RandomForestRegressionModel:
    """Build a Spark ML model from `trees`, which were trained with the params of `estimator`."""

    def build_metadata(name: str, params: Sequence[str], **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        param_maps = {
            "paramMap": {param: estimator.getOrDefault(param) for param in params},
            "defaultParamMap": {},
        }
        return json.dumps(header | param_maps | extra | {"timestamp": 0})

    tree_meta = build_metadata("DecisionTreeRegressionModel", _TREE_PARAMS)
    forest_meta = build_metadata(
        "RandomForestRegressionModel",
        _FOREST_PARAMS,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _node_rows(tree)
    ]
    tree_rows = [(tree_id, tree_meta, 1.0) for tree_id in range(len(trees))]
    writers = {
        "metadata": small_frame(spark, [[forest_meta]], "value string").write.text,
        "treesMetadata": small_frame(spark, tree_rows, _TREE_SCHEMA).write.parquet,
        "data": small_frame(spark, node_rows, _NODE_SCHEMA).write.parquet,
    }
    with temporary_folder(spark, "forest") as model_dir:
        run_concurrently(
            spark, lambda name: writers[name](f"{model_dir}/{name}"), writers
        )
        return RandomForestRegressionModel.read().session(spark).load(model_dir)


def read_trees(spark: SparkSession, path: str) -> list[Branch]:
    """Load the trees of a saved Spark forest; their size is bounded by tree depth, regardless of data volume."""
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .collect()
    }

    def build_subtree(tree_id: int, node: Row) -> Branch:
        stats = LabelStats(*node.impurityStats)
        split = node.split
        if node.leftChild < 0:
            return Branch(stats)
        children = [
            build_subtree(tree_id, nodes[tree_id, child_id])
            for child_id in (node.leftChild, node.rightChild)
        ]
        return Branch(
            stats,
            node.gain,
            split.featureIndex,
            split.leftCategoriesOrThreshold[0],
            children,
        )

    return [
        build_subtree(tree_id, nodes[tree_id, 0])
        for tree_id in sorted({tree_id for tree_id, _ in nodes})
    ]
