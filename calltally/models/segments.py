"""Segment agents into coaching groups using k-means on workload, handle time and resolution rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.errors import JobError
from calltally.functions.metrics import handle_time, resolution_rate, sum_totals
from calltally.storage.scratch import checkpoint

KMEANS_RESTARTS = 5


def segment_agents(
    daily_totals: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster agents by their metrics and return one row per agent with a zero-based ``segment``.

    Workload is log-scaled so that an outlier, such as a shared login, does not dominate the feature's scale.
    Raises ``JobError`` if every restart produces an empty segment.
    """
    totals = daily_totals.groupBy("agent_num").agg(
        *sum_totals(), F.count("*").alias("active_days")
    )
    agents = checkpoint(
        totals.select(
            "agent_num",
            (F.col("calls") / F.col("active_days")).alias("calls_per_day"),
            handle_time().alias("avg_handle_time_sec"),
            resolution_rate().alias("resolution_rate"),
        )
    )
    features = _standardize_features(
        agents,
        [
            F.log("calls_per_day"),
            F.col("avg_handle_time_sec"),
            F.col("resolution_rate"),
        ],
    )
    if not features:
        return agents.withColumn("segment", F.lit(0))

    features_df = agents.withColumn("features", array_to_vector(F.array(*features)))
    # Use enough initialization steps to pick up a single outlier. If a cluster is still empty, retry with a new seed.
    for attempt in range(KMEANS_RESTARTS):
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            maxIter=100,
            tol=0.01,
            seed=seed + attempt,
        )
        model = kmeans.setPredictionCol("segment").fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            return model.transform(features_df).drop("features")
    raise JobError(
        f"{KMEANS_RESTARTS} seeds from {seed} on all left a segment empty; ask for fewer, or try another seed."
    )


def _standardize_features(agents: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    stats = agents.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
