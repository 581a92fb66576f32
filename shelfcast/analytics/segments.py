"""K-means segmentation of stores by their weekly receipt profiles."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    dayofweek,
    element_at,
    isnotnull,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    when,
)

from shelfcast.features.receipts import get_daily_receipts
from shelfcast.session import materialize, run_concurrently

_WEEKDAYS = range(1, 8)
_CONVERGENCE_TOLERANCE = 1e-7

Point = list[float]


class _Segment(NamedTuple):
    first_store: int
    centre: Point
    is_mixed: bool
    radius: float
    outlier: Point
    cost: float


def build_weekly_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each weekday's share of a store's receipts in an average week, starting with Sunday.

    Only stores with receipts for all seven days of the week are included.
    """
    means = [
        avg(when(dayofweek("date") == weekday, col("transactions")))
        for weekday in _WEEKDAYS
    ]
    return (
        get_daily_receipts(transactions.filter(col("transactions") > 0))
        .groupBy("store_nbr")
        .agg(array(*means).alias("means"), sum(means).alias("week"))
        .filter(isnotnull("week"))
        .select(
            "store_nbr",
            transform("means", lambda mean: mean / col("week")).alias("profile"),
        )
    )


def _distance_to(centroid: Point) -> Column:
    return sqrt(
        sum(
            F.pow(col("profile")[index] - value, 2)
            for index, value in enumerate(centroid)
        )
    )


def _assign_segments(profiles: DataFrame, centroids: list[Point]) -> DataFrame:
    candidates = [
        struct(
            _distance_to(centroid).alias("distance"), lit(segment_id).alias("segment")
        )
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    nearest = profiles.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*profiles.columns, "nearest.segment", "nearest.distance")


def _summarize_segments(assignments: DataFrame) -> list[_Segment]:
    """Summarize the non-empty segments, ordered by their lowest store number."""
    summaries = assignments.groupBy("segment").agg(
        F.min("store_nbr"),
        array(*[avg(element_at("profile", weekday)) for weekday in _WEEKDAYS]),
        F.min("profile") != F.max("profile"),
        F.max("distance"),
        max_by("profile", "distance"),
        F.sum(F.pow("distance", 2)),
    )
    return sorted(_Segment(*summary[1:]) for summary in summaries.collect())


def _run_kmeans(
    profiles: DataFrame, centroids: list[Point], n_segments: int
) -> list[Point]:
    """Refine centroids with Lloyd's algorithm, adding new ones while fewer than `n_segments` are non-empty.

    Both steps reduce the sum of squared distances, so iteration stops once that cost no longer decreases.
    """
    segments, previous_cost = (
        _summarize_segments(_assign_segments(profiles, centroids)),
        math.inf,
    )
    while (cost := sum(segment.cost for segment in segments)) < previous_cost:
        means = [segment.centre for segment in segments]
        if len(means) < n_segments and (
            splittable := [segment for segment in segments if segment.is_mixed]
        ):
            means.append(max(splittable, key=lambda segment: segment.radius).outlier)
        elif all(
            min(math.dist(mean, centroid) for centroid in centroids)
            <= _CONVERGENCE_TOLERANCE
            for mean in means
        ):
            break
        centroids, segments, previous_cost = (
            means,
            _summarize_segments(_assign_segments(profiles, means)),
            cost,
        )
    return [segment.centre for segment in segments]


def segment_profiles(
    profiles: DataFrame, n_segments: int = 4, restarts: int = 4, seed: int = 42
) -> DataFrame:
    """Add each store's k-means `segment` and its `distance` from the segment centroid.

    Uses the best of several restarts, since k-means can converge to a poor local minimum. Segments are numbered
    by their lowest store number. There are fewer than `n_segments` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return _assign_segments(profiles, [[0.0]])
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    # The block solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(
            k=n_segments, seed=seed + restart, tol=_CONVERGENCE_TOLERANCE, solver="row"
        )
        for restart in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _assign_segments(
        profiles,
        _run_kmeans(
            profiles,
            [centroid.tolist() for centroid in best_model.clusterCenters()],
            n_segments,
        ),
    )
