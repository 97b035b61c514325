"""Audience segmentation by payment frequency and amount."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencemill.plans.audience import get_client_ids_in_countries
from audiencemill.plans.spec import CAMPAIGN_COUNTRIES
from audiencemill.sources.tables import read_datasets
from audiencemill.sources.workspace import materialize_measured

log = logging.getLogger(__name__)

NUM_SEGMENTS = 4
# Retry with another seed if a fit leaves more than this fraction of the variance unexplained.
ACCEPTABLE_SSE_RATIO = 0.3
_SEEDS = range(1, 9)
_FEATURE_COLUMNS = ("log_records", "log_amount")


@dataclass(frozen=True)
class _KMeansResult:
    assigned: DataFrame
    clusters_by_amount: list[int]
    spread: float


def build_payment_features(
    clients: DataFrame, financials: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Compute the log-transformed record count and mean amount for each id in the audience."""
    mean_amount = F.try_divide(F.sum("amount").cast("double"), F.count("amount"))
    payment_features = financials.groupBy("id").agg(
        F.log1p(F.count("*")).alias("log_records"),
        F.log1p(F.greatest(mean_amount, F.lit(0.0))).alias("log_amount"),
    )
    audience = payment_features.join(
        get_client_ids_in_countries(clients, countries), "id", "semi"
    )
    return audience.withColumnRenamed("id", "client_identifier")


def assign_segments(
    payment_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a k-means ``segment`` column, numbered from 1 by ascending mean amount.

    An outlier such as a pooled account can end up in its own cluster, so a poor fit is
    retried with other seeds and the best result is kept.
    """
    points, metrics = materialize_measured(
        payment_features, "habits", spread=_sum_squared_errors()
    )
    if not metrics["spread"]:
        return points.withColumn("segment", F.lit(1))

    features = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(points)
    results = []
    for seed in _SEEDS:
        results.append(_fit_kmeans(features, num_segments, seed))
        if results[-1].spread <= ACCEPTABLE_SSE_RATIO * metrics["spread"]:
            break
    best = min(results, key=lambda result: result.spread)
    log.info(
        "The segments leave %.1f%% of the spread", 100 * best.spread / metrics["spread"]
    )

    segment = F.array_position(F.lit(best.clusters_by_amount), F.col("prediction"))
    return best.assigned.select(
        *payment_features.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(features: DataFrame, num_segments: int, seed: int) -> _KMeansResult:
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(features)
    predictions = model.transform(features)
    cluster_stats = predictions.groupBy("prediction").agg(
        F.avg("log_amount").alias("amount"), _sum_squared_errors().alias("spread")
    )
    sorted_clusters = sorted(
        cluster_stats.collect(), key=lambda cluster: cluster.amount
    )
    return _KMeansResult(
        predictions,
        [cluster.prediction for cluster in sorted_clusters],
        sum(cluster.spread for cluster in sorted_clusters),
    )


def _sum_squared_errors() -> Column:
    """Return an aggregate expression for the sum of squared distances to the mean (SSE)."""
    return F.count("*") * sum(F.var_pop(name) for name in _FEATURE_COLUMNS)


def client_segments(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = CAMPAIGN_COUNTRIES
) -> DataFrame:
    """Cluster the audience into four segments by payment frequency and amount."""
    return assign_segments(
        build_payment_features(*read_datasets(spark, data_dir), countries)
    )
