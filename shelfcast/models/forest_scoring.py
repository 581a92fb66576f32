"""Vectorized batch scoring for small forests, without building a feature vector per row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.models.encoding import NUMERIC_PREDICTORS, PREDICTORS, Encoding
from shelfcast.models.forest_files import Branch


def _flatten_tree(root: Branch, encoding: Encoding) -> list[np.ndarray]:
    """Flatten a tree into per-node arrays: input index, bounds for the right branch, left child, mean and depth.

    A leaf is its own left child and never branches right, so rows that reach it stay there.
    """
    input_indices = [*map(PREDICTORS.index, encoding.sources[:-1]), len(PREDICTORS)]
    queue, flat_nodes = [(root, 0)], []
    while len(flat_nodes) < len(queue):
        node, depth = queue[len(flat_nodes)]
        indicator_idx = node.feature - len(NUMERIC_PREDICTORS)
        if not node.children:
            split = 0, np.inf, np.inf, len(flat_nodes)
        elif 0 <= indicator_idx < len(encoding.indicators):
            split = (
                input_indices[node.feature],
                indicator_idx - 0.5,
                indicator_idx + 0.5,
                len(queue),
            )
        else:
            split = input_indices[node.feature], node.threshold, np.inf, len(queue)
        flat_nodes.append((*split, node.sums.mean, depth))
        queue += [(child, depth + 1) for child in node.children]
    return [np.array(column) for column in zip(*flat_nodes, strict=True)]


def with_forest_prediction(
    df: DataFrame, encoding: Encoding, trees: Sequence[Branch], output_col: str
) -> DataFrame:
    """Add the mean prediction of `trees`, matching the equivalent Spark model; `df` may be a streaming DataFrame."""
    flat_trees = [_flatten_tree(tree, encoding) for tree in trees]

    @arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        values = np.stack([column.to_numpy() for column in columns], axis=1).ravel()
        row_offsets = np.arange(n_rows) * len(columns)
        total = np.zeros(n_rows)
        for input_indices, lower, upper, left_children, means, depths in flat_trees:
            nodes = np.zeros(n_rows, np.intp)
            for _ in range(depths[-1]):
                value = values.take(row_offsets + input_indices.take(nodes))
                nodes = left_children.take(nodes) + (
                    (value > lower.take(nodes)) & (value <= upper.take(nodes))
                )
            total += means.take(nodes)
        return pa.array(total / len(flat_trees))

    return encoding.indicators.locate(df).select(
        *df.columns, predict_batch(*encoding.inputs()).alias(output_col)
    )
