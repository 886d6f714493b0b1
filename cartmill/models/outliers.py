"""Detect outlier carts by how rare their feature values are across all carts.

This is the histogram-based outlier score of Goldstein and Dengel (2012). Each feature is split into
buckets that double in width, so a histogram has at most a few hundred rows regardless of the data,
and nulls get their own bucket. A feature contributes log2(largest bucket count / own bucket count)
to the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    element_at,
    first,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    signum,
    when,
)

from cartmill.functions.money import cart_line_sum, ratio
from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.sources.records import explode_cart_lines, flatten_products
from cartmill.storage.scratch import materialize

CART_FEATURES = (
    "line_count",
    "lowest_quantity",
    "highest_quantity",
    "price_gap",
    "total",
    "total_gap",
)
# Flag a cart if any feature's bucket is at least 2^6.5 (about 90) times rarer than the most common.
_REVIEW_THRESHOLD = 6.5
_MISSING_SENTINEL = -1000


def score_carts(raw_carts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return each cart record's features, outlier `score`, `main_reason` and `needs_review` flag."""
    carts = materialize(_extract_features(raw_carts, raw_products))
    buckets = carts.select(*(_log_bucket(name).alias(name) for name in CART_FEATURES))
    histograms = (
        buckets.unpivot([], CART_FEATURES, "trait", "class")
        .groupBy("trait", "class")
        .count()
    )
    histogram_rows = histograms.collect()

    def score_feature(feature: str) -> Column:
        counts = {
            bucket: count for name, bucket, count in histogram_rows if name == feature
        }
        bucket_count = map_from_arrays(
            lit(list(counts)).cast("array<long>"),
            lit(list(counts.values())).cast("array<long>"),
        )[_log_bucket(feature)]
        return log2(max(counts.values(), default=1) / bucket_count)

    scored = carts.withColumn("points", array(*map(score_feature, CART_FEATURES)))
    max_score = array_max("points")
    rarest_feature = element_at(
        lit(list(CART_FEATURES)), array_position("points", max_score).cast("int")
    )
    return scored.select(
        *carts.columns,
        F.round(sum(col("points")[i] for i in range(len(CART_FEATURES))), 3).alias(
            "score"
        ),
        when(max_score > 0, rarest_feature).alias("main_reason"),
        (max_score >= _REVIEW_THRESHOLD).alias("needs_review"),
    )


def _extract_features(raw_carts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute the features of each cart record. The gap features are percentages.

    `price_gap` is the largest deviation of a line's price from its product's historical catalogue
    price range. `total_gap` is the deviation of the stated total from the sum of the lines.
    """
    price_ranges = (
        flatten_products(raw_products)
        .groupBy("product_id")
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
    )
    carts = raw_carts.withColumn(
        "total_gap", _percent_difference(col("total"), cart_line_sum())
    )
    lines = join_lookup(
        explode_cart_lines(carts, keep_empty=True),
        materialize_lookup(price_ranges),
        "product_id",
    )
    clamped_price = greatest(least("price", "highest"), "lowest")
    return lines.groupBy("seq").agg(
        first("cart_id").alias("cart_id"),
        first("user_id").alias("user_id"),
        F.count("line_pos").alias("line_count"),
        F.min("quantity").alias("lowest_quantity"),
        F.max("quantity").alias("highest_quantity"),
        F.max(_percent_difference(col("price"), clamped_price)).alias("price_gap"),
        first("total_cart_value").alias("total"),
        first("total_gap").alias("total_gap"),
    )


def _percent_difference(actual: Column, expected: Column) -> Column:
    relative_diff = F.abs(ratio(actual - expected, expected))
    return when(actual == expected, 0.0).otherwise(100 * relative_diff)


def _log_bucket(feature: str) -> Column:
    """Bucket on a log2 scale: 0 for 0, 1 for (0, 1], 2 for (1, 3], etc., mirrored for negatives."""
    value = col(feature).cast("double")
    bucket = signum(value) * ceil(log2(1 + F.abs(value)))
    return coalesce(bucket.cast("long"), lit(_MISSING_SENTINEL))
