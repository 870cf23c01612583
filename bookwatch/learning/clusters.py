"""K-means clustering of items by price level, market depth and volatility."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, ln, log1p, median

from bookwatch.books import current_books
from bookwatch.functions.money import to_gold_double
from bookwatch.functions.stats import has_multiple_values
from bookwatch.registry import query
from bookwatch.sources.scratch import checkpoint

NUM_CLUSTERS = 4
MIN_SNAPSHOTS = 24
FEATURES = ["log_price", "log_depth", "log_cv"]

MAX_STARTS = 5
EARLY_STOP_THRESHOLD = 0.5
"""Restart k-means above this fraction of unexplained variance, as it may be in a local minimum."""

log = logging.getLogger(__name__)


def build_item_features(
    books: DataFrame, min_snapshots: int = MIN_SNAPSHOTS
) -> DataFrame:
    """Compute `FEATURES` for items with enough books that have 2+ listings and a positive price."""
    items = (
        books.filter("listings >= 2 and price > 0")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("snapshots"),
            ln(to_gold_double(median("price"))).alias("log_price"),
            ln(avg("listings")).alias("log_depth"),
            log1p(median("cv")).alias("log_cv"),
        )
    )
    return items.filter(col("snapshots") >= min_snapshots).drop("snapshots")


def cluster_items(items: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster on standardized features and add `cluster`, numbered by ascending centroid price."""
    items = checkpoint(items)
    count, *has_variance = items.agg(
        F.count("*"), *[has_multiple_values(feature) for feature in FEATURES]
    ).first()
    if not any(has_variance):
        return items.withColumn("cluster", lit(0))
    assembled = items.withColumn("traits", array_to_vector(array(*FEATURES)))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)

    model = _fit_best_model(
        scaled, num_clusters, variance=sum(has_variance) * (count - 1)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ids, "prediction").alias("cluster")
    return model.transform(scaled).select(*items.columns, cluster)


def _fit_best_model(
    features: DataFrame, num_clusters: int, variance: float
) -> KMeansModel:
    """Fit k-means with up to `MAX_STARTS` seeds, stopping early at the first acceptable model.

    If none is acceptable, return the model with the fewest empty clusters, then the lowest cost.
    """
    models = {}
    for seed in range(MAX_STARTS):
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=num_clusters, seed=seed, tol=0.01, solver="row").fit(features)
        num_empty = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        if cost <= EARLY_STOP_THRESHOLD * variance and not num_empty:
            return model
        models[num_empty, cost] = model
    num_empty, cost = min(models)
    log.warning(
        "The items form no clear kinds: the best of %d starts leaves %.2f of the variance"
        " and %d clusters empty.",
        MAX_STARTS,
        cost / variance,
        num_empty,
    )
    return models[num_empty, cost]


@query
def item_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster items by market behaviour so that similar items can be monitored together."""
    return cluster_items(build_item_features(current_books(spark, folder)))
