"""Clustering of locations by their daily air-quality profile."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.scoring import CONFIDENT_POINTS
from airlattice.operators.series import daily_values, for_each_hour
from airlattice.runtime import materialize
from airlattice.schemas import LOCATION

log = logging.getLogger(__name__)

# Warn when within-cluster variance exceeds this fraction of the total variance.
ACCEPTABLE_FIT = 0.3


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the 24 mean-centred hour-of-day averages for each location with enough data."""
    hourly_means = (
        daily_values(readings)
        .groupBy(*LOCATION)
        .agg(
            *exprs(
                f"{for_each_hour('count(hours[{h}])', ' + ')} AS hour_count",
                f"array({for_each_hour('sum(hours[{h}]) / nullif(count(hours[{h}]), 0)')}) means",
            )
        )
    )
    return (
        hourly_means.selectExpr(
            "*", "aggregate(means, 0d, (total, mean) -> total + mean) / 24 AS level"
        ).where(f"hour_count >= {CONFIDENT_POINTS} AND level IS NOT NULL")
        # Round so that profiles differing only by a constant offset compare equal.
        .selectExpr(
            *LOCATION,
            "hour_count",
            "transform(means, m -> round(m - level, 10)) profile",
        )
    )


def cluster_profiles(
    readings: DataFrame, k: int = 4, target_ratio: float = 0.25, most_starts: int = 8
) -> DataFrame:
    """Cluster daily profiles with k-means, ordering cluster ids by minimum (latitude, longitude).

    K-means can converge to a poor local optimum, so it runs up to ``most_starts`` times, until
    the ratio of within-cluster to total variance is at most ``target_ratio``. The best model is
    used, and a warning is logged if its ratio exceeds ``ACCEPTABLE_FIT``.
    """
    profiles = materialize(daily_profiles(readings))
    training_data = profiles.withColumn("features", array_to_vector("profile"))
    distinct_count, total_sum_squares = profiles.selectExpr(
        "count(DISTINCT profile)",
        f"count(*) * ({for_each_hour('var_pop(profile[{h}])', ' + ')})",
    ).first()
    if distinct_count > 1:
        model = _fit_best_model(
            training_data,
            min(k, distinct_count),
            target_ratio * total_sum_squares,
            most_starts,
        )
        if model.summary.trainingCost > ACCEPTABLE_FIT * total_sum_squares:
            ratio = model.summary.trainingCost / total_sum_squares
            log.warning(
                "the clusters leave %.2f of the variance, over %s",
                ratio,
                ACCEPTABLE_FIT,
            )
        assignments = model.transform(training_data)
    else:
        assignments = profiles.selectExpr("*", "0 AS prediction")

    cluster_aggs = exprs(
        "min(struct(latitude, longitude)) AS least",
        f"array({for_each_hour('avg(profile[{h}])')}) AS centre",
    )
    clusters = sorted(
        assignments.groupBy("prediction").agg(*cluster_aggs).collect(),
        key=lambda c: c.least,
    )
    label_order = ", ".join(str(cluster.prediction) for cluster in clusters)
    centroids = ", ".join(
        f"array({', '.join(f'{v!r}d' for v in c.centre)})" for c in clusters
    )
    relabelled = assignments.selectExpr(
        "*",
        f"int(array_position(array({label_order}), prediction)) - 1 AS cluster_id",
        f"get(cast(array({centroids}) AS array<array<double>>), cluster_id) AS centre",
    )
    return relabelled.selectExpr(
        *LOCATION,
        "hour_count",
        "cluster_id",
        f"sqrt({for_each_hour('pow(profile[{h}] - centre[{h}], 2)', ' + ')}) AS centre_distance",
    )


def _fit_best_model(
    training_data: DataFrame, k: int, target_cost: float, most_starts: int
) -> KMeansModel:
    candidates = []
    for seed in range(most_starts):
        model = KMeans(k=k, seed=seed, initSteps=2 + seed // 2, tol=1e-2).fit(
            training_data
        )
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append(((empty_clusters, model.summary.trainingCost), model))
        if candidates[-1][0] <= (0, target_cost):
            break
    return min(candidates, key=lambda candidate: candidate[0])[1]
