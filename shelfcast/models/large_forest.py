"""Level-wise random forest training for large datasets, using histograms over pre-aggregated cells.

Spark's built-in estimator caches about 500 bytes per row and scans every one-hot feature of every row at each level.
Here a cell (the rows that share all feature bins) takes under 20 bytes and is counted once per predictor. Tasks
aggregate cells by node and bin code, a window finds each node's best split, and only those splits are collected to
the driver. Every split considers all features.
"""

from __future__ import annotations

import io
import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.models.encoding import Axis, Encoding
from shelfcast.models.forest_files import Branch, LabelStats
from shelfcast.models.tallies import aggregate_encoded_cells, quantile_grid
from shelfcast.session import (
    releasing_shuffles,
    ship_library,
    stored_result,
    temporary_tables,
)

_BLOCK_CELLS = 100_000
# Smaller gains are floating-point error between equal means.
_MIN_GAIN = 1e-20
# The children of node n are 2n and 2n + 1.
_ROOT = 1
_HISTOGRAM_KEYS = ["tree", "node", "axis", "code"]
_SUM_SCHEMA = "tree long, node long, axis long, code long, weight double, total double, squares double"
# Building blocks uses all cores and several times their final disk space, so only one fit builds them at a time.
_block_creation_lock = threading.Lock()

# Maps a split node to its axis and the first and last code routed right, and an open (not yet split) node to None.
Routes = Mapping[int, tuple[int, int, int] | None]


def draw_bootstrap_counts(n_rows: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Return bootstrap sample counts per tree and cell, given one uniform random number for each pair.

    Each row is sampled Poisson(1) times, so a cell's count is Poisson with mean `n_rows`.
    """
    sample_counts = np.empty(uniforms.shape, np.int64)
    order = np.argsort(n_rows)
    means, starts = np.unique(n_rows[order], return_index=True)
    for mean, cells in zip(means.tolist(), np.split(order, starts[1:]), strict=True):
        half_width = 10 * math.isqrt(mean) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative_mass = np.cumsum(np.cumprod(mean / np.maximum(support, 1)))
        sample_counts[:, cells] = support[
            np.searchsorted(cumulative_mass / cumulative_mass[-1], uniforms[:, cells])
        ]
    return sample_counts


def _as_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(
        buffer,
        (
            values.astype(np.min_scalar_type(values.max()))
            if values.dtype.kind == "i"
            else values
        ),
    )
    return buffer.getvalue()


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's cells into one row of arrays that every tree level can read without conversion."""
    if batch_list := list(batches):
        cells = pa.concat_batches(batch_list)
        codes, uniforms = (
            cells[name].flatten().to_numpy().reshape(len(cells), -1).T
            for name in ("codes", "tickets")
        )
        arrays = (
            codes.copy(),
            draw_bootstrap_counts(cells["weight"].to_numpy(), uniforms),
            cells["label"].to_numpy(),
        )
        yield pa.record_batch(
            [[_as_bytes(values)] for values in arrays],
            names=["codes", "draws", "labels"],
        )


def _route_to_open_nodes(
    routes: Routes, cells: np.ndarray, codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route `cells` down the tree and yield each open node reached, with the indices of its cells."""
    min_codes = codes.min(axis=1).tolist()
    max_codes = codes.max(axis=1).tolist()
    pending = [(_ROOT, cells)]
    while pending:
        node, cells = pending.pop()
        if node not in routes or not len(cells):
            continue
        if routes[node] is None:
            yield node, cells
            continue
        axis, first, last = routes[node]
        first = max(first, min_codes[axis])
        last = min(last, max_codes[axis])
        # A block holds similar cells, so most splits route all of them to the same child.
        if first > last or (first, last) == (min_codes[axis], max_codes[axis]):
            pending.append((2 * node + (first <= last), cells))
        else:
            values = codes[axis].take(cells)
            right_mask = (values >= first) & (values <= last)
            pending += [
                (2 * node, cells.compress(~right_mask)),
                (2 * node + 1, cells.compress(right_mask)),
            ]


def _sum_blocks(
    forest: Sequence[Routes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's histograms: the `LabelStats` of the sampled rows by tree, open node, axis and code."""
    for block in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        codes, sample_counts, labels = (
            np.load(io.BytesIO(field.as_py())) for field in block
        )
        keys, histograms = [], []
        for tree, routes in enumerate(forest):
            for node, cells in _route_to_open_nodes(
                routes, np.flatnonzero(sample_counts[tree]), codes
            ):
                weights = sample_counts[tree].take(cells).astype(float)
                means = labels.take(cells)
                terms = weights, weights * means, weights * means**2
                for axis, values in enumerate(
                    codes.take(cells, axis=1).astype(np.intp)
                ):
                    sums = [np.bincount(values, term) for term in terms]
                    nonempty_bins = sums[0].nonzero()[0]
                    keys.append((tree, node, axis))
                    histograms.append(
                        [nonempty_bins, *[bin_sums[nonempty_bins] for bin_sums in sums]]
                    )
        if histograms:
            key_columns = np.repeat(
                np.array(keys).T,
                [len(histogram[0]) for histogram in histograms],
                axis=1,
            )
            columns = [
                *key_columns,
                *map(np.concatenate, zip(*histograms, strict=True)),
            ]
            yield pa.record_batch(
                columns, names=[*_HISTOGRAM_KEYS, *LabelStats._fields]
            )


def _best_splits(
    histograms: DataFrame, axes: Sequence[Axis], least_weight: float
) -> DataFrame:
    """Return each splittable node's best split: `gain`, `axis`, `code`, and the `left` and `right` `LabelStats`."""
    totals = (
        histograms.repartition("tree", "node")
        .groupBy(_HISTOGRAM_KEYS)
        .agg(*[F.sum(name).alias(name) for name in LabelStats._fields])
    )
    cumulative = Window.partitionBy("tree", "node", "axis").orderBy(desc("code"))
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_categorical = col("axis").isin(
        [index for index, axis in enumerate(axes) if axis.is_categorical]
    )
    right = {
        name: when(is_categorical, col(name)).otherwise(F.sum(name).over(cumulative))
        for name in LabelStats._fields
    }
    candidates = totals.select(
        *_HISTOGRAM_KEYS,
        struct(
            *[(F.sum(name).over(unbounded) - right[name]).alias(name) for name in right]
        ).alias("left"),
        struct(*[right[name].alias(name) for name in right]).alias("right"),
    )
    n_left = col("left.weight")
    n_right = col("right.weight")
    mean_diff = try_divide("left.total", n_left) - try_divide("right.total", n_right)
    valid_splits = candidates.withColumn(
        "gain", n_left * n_right * F.pow(mean_diff / (n_left + n_right), 2)
    ).filter(
        (col("code") > 0)
        & (least(n_left, n_right) >= least_weight)
        & (col("gain") > _MIN_GAIN)
    )
    # Compare gains in single precision so that equivalent splits tie regardless of summation order.
    sort_key = struct(-col("gain").cast("float"), "axis", "code")
    best = min_by(struct("gain", "axis", "code", "left", "right"), sort_key)
    return (
        valid_splits.groupBy("tree", "node")
        .agg(best.alias("best"))
        .select("tree", "node", "best.*")
    )


def _blocks(
    rows: DataFrame, encoding: Encoding, axes: Sequence[Axis], n_trees: int, seed: int
) -> DataFrame:
    cells = aggregate_encoded_cells(rows, encoding, axes, _BLOCK_CELLS)
    # Sample by a hash of each cell's codes so that a seed gives the same forest regardless of partitioning.
    hashes = [
        xxhash64(xxhash64("codes"), lit(seed), lit(tree)) for tree in range(n_trees)
    ]
    with_uniforms = cells.withColumn(
        "tickets", array(*[hash_col / 2.0**64 + 0.5 for hash_col in hashes])
    )
    return with_uniforms.mapInArrow(
        _pack_partition, "codes binary, draws binary, labels binary"
    )


def _routes(
    splits: Mapping[int, Row], open_nodes: Sequence[int], axes: Sequence[Axis]
) -> Routes:
    """Build the routing table from a tree's root to its open nodes."""
    routes = dict.fromkeys(open_nodes)
    for node in {
        node >> shift for node in open_nodes for shift in range(1, node.bit_length())
    }:
        routes[node] = splits[node].axis, *axes[splits[node].axis].codes_on_right(
            splits[node].code
        )
    return routes


def _build_branch(
    splits: Mapping[int, Row], axes: Sequence[Axis], node: int, stats: LabelStats
) -> Branch:
    if (split := splits.get(node)) is None:
        return Branch(stats)
    sides = enumerate([split.left, split.right], 2 * node)
    children = [
        _build_branch(splits, axes, child, LabelStats(*side)) for child, side in sides
    ]
    return Branch(
        stats, split.gain, *axes[split.axis].feature_and_threshold(split.code), children
    )


def _grow(
    blocks: DataFrame,
    axes: Sequence[Axis],
    n_trees: int,
    max_depth: int,
    least_weight: float,
) -> list[Branch]:
    trees = range(n_trees)
    splits, open_nodes = [{} for _ in trees], [[_ROOT] for _ in trees]

    def compute_histograms() -> DataFrame:
        forest = [_routes(splits[tree], open_nodes[tree], axes) for tree in trees]
        return blocks.mapInArrow(partial(_sum_blocks, forest), _SUM_SCHEMA)

    root_totals = (
        compute_histograms()
        .filter(col("axis") == 0)
        .groupBy("tree")
        .sum(*LabelStats._fields)
    )
    root_stats = {tree: LabelStats(*stats) for tree, *stats in root_totals.collect()}
    for _ in range(max_depth):
        if not any(open_nodes):
            break
        with releasing_shuffles(blocks.sparkSession):
            level_splits = _best_splits(
                compute_histograms(), axes, least_weight
            ).collect()
        open_nodes = [[] for _ in trees]
        for split in level_splits:
            splits[split.tree][split.node] = split
            sides = enumerate([split.left, split.right], 2 * split.node)
            open_nodes[split.tree] += [
                child for child, side in sides if side.weight >= 2 * least_weight
            ]
    return [
        _build_branch(splits[tree], axes, _ROOT, root_stats.get(tree, LabelStats()))
        for tree in trees
    ]


def grow_trees(
    rows: DataFrame, n_rows: int, encoding: Encoding, estimator: RandomForestRegressor
) -> list[Branch]:
    """Train trees on `n_rows` labelled rows with the estimator's hyperparameters, then drop the temporary tables."""
    ship_library(rows.sparkSession)
    n_trees = estimator.getNumTrees()
    least_weight = max(
        estimator.getMinInstancesPerNode(),
        estimator.getMinWeightFractionPerNode() * n_rows,
    )
    with temporary_tables(rows.sparkSession):
        axes = encoding.axes(quantile_grid(rows, encoding, estimator.getMaxBins()))
        with _block_creation_lock:
            blocks = stored_result(
                lambda: _blocks(rows, encoding, axes, n_trees, estimator.getSeed()),
                "zstd",
            )
        return _grow(blocks, axes, n_trees, estimator.getMaxDepth(), least_weight)
