"""Permutation importance: the drop in holdout accuracy when one predictor is randomly permuted.

Unlike impurity-based importance, it treats a categorical column as one predictor and isn't biased towards
columns with many candidate splits.
"""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.models.baseline import Trial
from shelfcast.models.encoding import PREDICTORS
from shelfcast.models.metrics import log_residual
from shelfcast.operators.ordering import with_position
from shelfcast.session import materialize, small_frame, repartition_for_parallelism

PERMUTATION_SCHEMA = "predictor string, n_test int, base_r2 double, mean_drop double, std_drop double, rank int"


def shuffled_rows(
    df: DataFrame, columns: list[str], repeats: int, seed: int
) -> DataFrame:
    """Permute each column `repeats` times and return only the changed rows, tagged with `predictor` and `repeat`."""
    numbered = materialize(
        with_position(
            df.withColumn("_hash", xxhash64(*df.columns)), [], ["_hash"], "_row"
        )
    )
    with_sort_key = numbered.select(
        "_row",
        struct(*columns).alias("_donor"),
        explode(sequence(lit(1), lit(repeats))).alias("repeat"),
    ).select("_donor", "repeat", xxhash64(lit(seed), "repeat", "_row").alias("_draw"))
    permuted = with_position(with_sort_key, ["repeat"], ["_draw"], "_row")
    joined = repartition_for_parallelism(materialize(numbered.join(permuted, "_row")))
    updates = {
        column: when(col("predictor") == column, col(f"_donor.{column}")).otherwise(
            col(column)
        )
        for column in columns
    }
    is_changed = greatest(
        lit(False),
        *[~value.eqNullSafe(col(column)) for column, value in updates.items()],
    )
    return (
        joined.withColumn("predictor", explode(lit(columns)))
        .filter(is_changed)
        .withColumns(updates)
        .select("predictor", "repeat", *df.columns)
    )


def rank_predictors(trial: Trial, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Return the mean and standard deviation of the drop in holdout R2 per predictor, most important first.

    All permutations are scored in one pass, without refitting. Unchanged rows keep their original
    error and aren't rescored.
    """
    if repeats < 2:
        raise ValueError("a standard deviation needs at least two repeats")
    metrics = trial.metrics
    held_out = trial.held_out.select(
        *PREDICTORS, "sales", F.pow(log_residual(), 2).alias("own_error")
    )
    sse_increases = (
        trial.model.predict(shuffled_rows(held_out, PREDICTORS, repeats, seed))
        .groupBy("predictor", "repeat")
        .agg(F.sum(F.pow(log_residual(), 2) - col("own_error")))
    )
    total_sum_squares = metrics.n * (metrics.target_std or 0.0) ** 2
    drops = {predictor: [0.0] * repeats for predictor in PREDICTORS}
    for predictor, repeat, sse_increase in (
        sse_increases.collect() if total_sum_squares else []
    ):
        drops[predictor][repeat - 1] = sse_increase / total_sum_squares
    ranked = sorted(
        drops, key=lambda predictor: (-statistics.fmean(drops[predictor]), predictor)
    )
    rows = [
        (
            predictor,
            metrics.n,
            metrics.r2,
            statistics.fmean(drops[predictor]),
            statistics.stdev(drops[predictor]),
            rank,
        )
        for rank, predictor in enumerate(ranked, start=1)
    ]
    return small_frame(held_out.sparkSession, rows, PERMUTATION_SCHEMA)
