"""Cluster leaves by the distribution of their exports over calendar months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import ConvergenceError
from quayside.functions.numbers import (
    seeded_exponential,
    ratio,
    deterministic_sum,
    total,
)
from quayside.plans.flows import sum_positive_totals, read_leaf_flows
from quayside.sources.scratch import materialize
from quayside.vocabulary import EXPORT

Centroid = list[float]

_MONTHS_PER_YEAR = 12
# K-means has converged when at most this fraction of the leaves would still change cluster.
_CONVERGENCE_THRESHOLD = 0.005


def build_seasonal_profiles(leaf_flows: DataFrame, min_months: int = 24) -> DataFrame:
    """Return the twelve monthly shares (``profile``) and ``peak_month`` of each leaf with enough export months."""
    monthly_totals = (
        total(F.when(F.month("month") == season + 1, F.col("export_kusd")))
        for season in range(_MONTHS_PER_YEAR)
    )
    leaf_totals = (
        sum_positive_totals(leaf_flows, ["leaf", "month"], "export_kusd")
        .groupBy("leaf")
        .agg(
            F.count("*").alias("months"),
            F.sum("export_kusd").alias("whole"),
            F.array(*monthly_totals).alias("sums"),
        )
    )
    return leaf_totals.filter(F.col("months") >= min_months).select(
        "leaf",
        F.array_position("sums", F.array_max("sums")).cast("int").alias("peak_month"),
        F.transform("sums", lambda amount: ratio(amount, "whole")).alias("profile"),
    )


def _squared_distances(centroids: list[Centroid]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(profile[{i}] - {share!r}D, 2)" for i, share in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _seed_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Add missing centroids by k-means++, sampling profiles weighted by squared distance to the nearest centroid."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        distance = (
            F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        )
        sampling_key = distance / seeded_exponential("leaf", F.lit(len(centroids)))
        sampled_row = (
            profiles.filter(distance > 0).orderBy(sampling_key.desc(), "leaf").first()
        )
        if sampled_row is None:
            break
        centroids.append(sampled_row.profile)
    return centroids


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, max_passes: int = 1000
) -> DataFrame:
    """Run Lloyd's k-means. Each iteration is one aggregation, and only the centroids are collected to the driver.

    ``distance`` is measured to the exact mean of the leaf's final cluster. Raises ``ConvergenceError`` if
    the clusters do not converge within ``max_passes`` iterations.
    """
    profiles = materialize(profiles)
    previous_centroids = centroids = _seed_centroids(profiles, [], num_clusters) or [
        [0.0] * _MONTHS_PER_YEAR
    ]
    mean_profile = F.array(
        *(
            deterministic_sum(F.get("profile", season)) / F.count("*")
            for season in range(_MONTHS_PER_YEAR)
        )
    )
    centroids_are_means = False
    for _ in range(max_passes):
        assignments = profiles.withColumns(
            {
                "cluster": _nearest_centroid(centroids),
                "before": _nearest_centroid(previous_centroids),
            }
        ).groupBy("cluster")
        reassigned_count = F.count_if(F.col("cluster") != F.col("before")).alias(
            "moved"
        )
        cluster_stats = sorted(
            assignments.agg(
                F.count("*").alias("leaves"),
                reassigned_count,
                mean_profile.alias("mean"),
            ).collect()
        )
        converged = sum(
            row.moved for row in cluster_stats
        ) <= _CONVERGENCE_THRESHOLD * sum(row.leaves for row in cluster_stats)
        if not cluster_stats or (centroids_are_means and converged):
            break
        centroids_are_means = len(cluster_stats) == len(centroids)
        previous_centroids = centroids
        centroids = _seed_centroids(
            profiles, [row.mean for row in cluster_stats], len(centroids)
        )
    else:
        raise ConvergenceError(
            f"the clusters have not settled after {max_passes} passes"
        )
    distance = F.sqrt(F.get(_squared_distances(centroids), "cluster")).alias("distance")
    return profiles.withColumn("cluster", _nearest_centroid(previous_centroids)).select(
        "leaf", "peak_month", "cluster", distance
    )


def leaf_season_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the leaves into four clusters by the seasonal profile of their exports."""
    return cluster_profiles(
        build_seasonal_profiles(read_leaf_flows(spark, input_dir, EXPORT))
    )
