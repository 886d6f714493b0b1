"""Segment buyers by category preference using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first, greatest, lit

from cartmill.models.tastes import (
    count_lines_by_user_category,
    build_preference_vectors,
)
from cartmill.operators.joins import join_lookup
from cartmill.storage.scratch import materialize

NUM_SEGMENTS = 8
_SEEDS = (1, 2, 3)


def segment_buyers(
    lines: DataFrame, products: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each buyer's `lines`, `segment`, and squared `distance` to the segment centroid."""
    counts = count_lines_by_user_category(lines, products)
    buyers = _cluster_buyers(materialize(build_preference_vectors(counts)), k)
    category_counts = counts.withColumnRenamed("lines", "in_category")
    shares = join_lookup(category_counts, buyers, "user_id", "inner")
    shares = shares.withColumn("share", col("in_category") / col("lines"))

    # Both broadcast tables have only one row per segment.
    sizes = broadcast(buyers.groupBy("segment").agg(count("*").alias("members")))
    centroids = materialize(
        shares.join(sizes, "segment")
        .groupBy("segment", "category")
        .agg((F.sum("share") / first("members")).alias("mean"))
    )
    norms = broadcast(
        centroids.groupBy("segment").agg(F.sum(col("mean") ** 2).alias("norm"))
    )
    # Expand the squared distance so the sum only needs the categories the buyer purchased from.
    buyer_terms = F.sum(col("share") * (col("share") - 2 * col("mean")))
    return (
        join_lookup(shares, centroids, ["segment", "category"], "inner")
        .join(norms, "segment")
        .groupBy("user_id", "lines", "segment")
        .agg(greatest(buyer_terms + first("norm"), lit(0.0)).alias("distance"))
    )


def _cluster_buyers(buyers: DataFrame, k: int) -> DataFrame:
    """Assign each buyer a `segment`, retrying with the next seed if any cluster is empty."""
    if buyers.isEmpty():
        return buyers.select("user_id", "lines", lit(0).alias("segment"))
    for seed in _SEEDS:
        model = KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment").fit(buyers)
        clustered = materialize(model.transform(buyers).drop("features"))
        if clustered.select("segment").distinct().count() == k:
            break
    return clustered
