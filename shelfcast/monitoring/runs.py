"""Run log integrity checks and model degradation tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.numbers import finite_sum, is_finite, ratio
from shelfcast.functions.text import json_integer
from shelfcast.operators.ordering import BLOCK, with_block_id

_SUM_TOLERANCE = 1e-6


def check_run_log_integrity(runs: DataFrame, importances: DataFrame) -> DataFrame:
    """Check that each run id in either table has exactly one set of feature importances that sums to 1."""
    per_feature = (
        importances.filter(isnotnull("run_id"))
        .groupBy("run_id", "feature")
        .agg(count("*").alias("rows"), finite_sum("importance").alias("importance"))
    )
    per_run = per_feature.groupBy("run_id").agg(
        F.sum("rows").alias("importance_rows"),
        count("feature").alias("features"),
        F.sum("importance").alias("importance_sum"),
    )
    status = (
        when(isnull("logged"), "orphan")
        .when(col("importance_rows") == 0, "no_importances")
        .when(col("importance_rows") > col("features"), "repeated")
        .when(F.abs(col("importance_sum") - 1) > _SUM_TOLERANCE, "bad_sum")
        .otherwise("ok")
    )
    logged_runs = runs.select("run_id", lit(True).alias("logged"))
    return (
        per_run.join(logged_runs, "run_id", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("logged")
    )


def _last_n(values: Column, n: int) -> Column:
    return F.slice(values, greatest(size(values) - n, lit(0)) + 1, n)


def _prior_block_stats(blocks: DataFrame, lookback: int) -> DataFrame:
    """Return the minimum RMSE and the trailing RMSE values of the preceding blocks, per model and block."""
    latest_first = Window.partitionBy("model_name", BLOCK).orderBy(
        desc("ts"), desc("run_id")
    )
    trailing_run = when(col("age") <= lookback, struct("age", "rmse"))
    block_stats = (
        blocks.withColumn("age", row_number().over(latest_first))
        .groupBy("model_name", BLOCK)
        .agg(
            F.min("rmse").alias("best"),
            sort_array(collect_list(trailing_run), asc=False).alias("ending"),
        )
    )
    model_window = Window.partitionBy("model_name").orderBy(BLOCK)
    return block_stats.select(
        "model_name",
        BLOCK,
        F.min("best")
        .over(model_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("best_before"),
        flatten(
            collect_list("ending.rmse").over(model_window.rowsBetween(-lookback, -1))
        ).alias("errors_before"),
    )


def metric_trend(
    runs: DataFrame, lookback: int = 7, max_rmse_ratio: float = 1.2
) -> DataFrame:
    """Return each run with the mean RMSE of its model's previous `lookback` runs and the running minimum RMSE.

    A run is `degraded` if its RMSE exceeds `max_rmse_ratio` times that mean. Runs are heavily skewed
    towards one model, so the history is processed in blocks rather than in a single window.
    """
    valid_runs = runs.dropna(subset=["ts", "model_name"]).filter(is_finite("rmse"))
    hyperparams = [
        json_integer("params_json", key).alias(key)
        for key in ("n_estimators", "max_depth")
    ]
    run_metrics = valid_runs.select("run_id", "ts", "model_name", *hyperparams, "rmse")
    blocks = with_block_id(run_metrics, ["model_name", "ts", "run_id"])
    block_window = Window.partitionBy("model_name", BLOCK).orderBy("ts", "run_id")
    prior_rmses_in_block = collect_list("rmse").over(
        block_window.rowsBetween(-lookback, -1)
    )
    recent_sum = aggregate("recent", lit(0.0), lambda acc, rmse: acc + rmse)
    return (
        blocks.join(_prior_block_stats(blocks, lookback), ["model_name", BLOCK])
        .withColumn(
            "recent", _last_n(concat("errors_before", prior_rmses_in_block), lookback)
        )
        .withColumn("best_rmse", least("best_before", F.min("rmse").over(block_window)))
        .select(
            *run_metrics.columns,
            ratio(recent_sum, size("recent")).alias("recent_rmse"),
            "best_rmse",
        )
        .withColumn(
            "degraded",
            (col("rmse") > max_rmse_ratio * col("recent_rmse")).eqNullSafe(True),
        )
    )
