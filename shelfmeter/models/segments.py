"""Cluster visits into behavioral segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.times import seconds_between
from shelfmeter.operators.skew import salted_join
from shelfmeter.settings import DOWNLOAD, VIEW
from shelfmeter.workspace import snapshot

FEATURES = ["log_size", "log_seconds", "view_share", "download_share"]


def build_visit_profiles(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the `FEATURES` of each visit in `events`: log event count, log duration, and view and download shares."""
    action_types = actions.filter(F.col("type").isin(VIEW, DOWNLOAD)).select(
        F.col("idaction").alias("idaction_url"), "type"
    )
    visits = (
        salted_join(events, action_types, ["idaction_url"], "left")
        .groupBy("idvisit")
        .agg(
            F.log1p(F.count("*")).alias("log_size"),
            F.min("server_time").alias("first"),
            F.max("server_time").alias("last"),
            (F.count_if(F.col("type") == VIEW) / F.count("*")).alias("view_share"),
            (F.count_if(F.col("type") == DOWNLOAD) / F.count("*")).alias(
                "download_share"
            ),
        )
    )
    return visits.withColumn(
        "log_seconds", F.log1p(seconds_between("first", "last"))
    ).select("idvisit", *FEATURES)


def segment_visits(
    profiles: DataFrame, n_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Add a zero-based `segment` to the output of `build_visit_profiles`, using k-means on standardized features.

    Many visits share a profile, so the model is fitted on the distinct profiles, weighted by visit count.
    """
    profiles = snapshot(profiles)
    features = _standardize_features(profiles)
    points = snapshot(
        profiles.groupBy(*FEATURES)
        .agg(F.count("*").alias("visits"))
        .withColumn("features", features)
    )
    k = min(n_segments, points.count())
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    return (
        _fit_best_model(points, k, restarts)
        .transform(profiles.withColumn("features", features))
        .drop("features")
    )


def _standardize_features(profiles: DataFrame) -> Column:
    stats = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return array_to_vector(F.array(*scaled))


def _fit_best_model(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means `restarts` times and return the lowest-cost model with no empty clusters."""

    def fit(**options) -> KMeansModel:
        return KMeans(
            k=k, weightCol="visits", predictionCol="segment", tol=0.01, **options
        ).fit(points)

    models = [fit(seed=seed) for seed in range(restarts)]
    valid_models = [
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == k
    ]
    if valid_models:
        return min(valid_models, key=lambda model: model.summary.trainingCost)
    # With zero iterations the centroids are k distinct input points, so every cluster has at least one member.
    return fit(initMode="random", maxIter=0, seed=0)
