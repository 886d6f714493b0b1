"""Jobs that train models on the source tables and return predictions.

Jobs that predict future activity train only on records fetched before their `cutoff`. The default
cutoffs fall within the 2025 spring season, leaving the following weeks for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartmill.baskets.pairs import MIN_BASKETS_TOGETHER
from cartmill.models import (
    ages,
    categories,
    demand,
    outliers,
    recommendations,
    repeat_purchase,
    segments,
)
from cartmill.schemas import CARTS, PRODUCTS, RAW_CARTS, RAW_PRODUCTS, USERS
from cartmill.sources.records import first_titled_lines, not_in_catalogue
from cartmill.sources.tables import read_table, read_tables


def predict_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the category of each sold product missing from the catalogue, using its title.

    The model is trained on catalogue titles. Image URLs are not used, so it still works when they
    are missing or malformed. Returns one row per product, with a `confidence` from 0 to 1.
    """
    raw_products, raw_carts = read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    uncatalogued = not_in_catalogue(first_titled_lines(raw_carts), raw_products)
    return categories.classify(uncatalogued, categories.labelled_titles(raw_products))


def recommend_products(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: date = date(2025, 5, 12),
    count: int = 10,
    min_gain: float = recommendations.MIN_GAIN,
    min_baskets: int = MIN_BASKETS_TOGETHER,
) -> DataFrame:
    """Recommend products that each buyer has not yet purchased, based on their purchase history.

    Returns `count` rows per buyer ranked by `place`, or fewer if they have bought nearly everything.
    """
    raw_carts = read_table(spark, source_dir, RAW_CARTS)
    return recommendations.recommend(raw_carts, cutoff, count, min_gain, min_baskets)


def buyer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster buyers into eight segments by the share of their lines in each category.

    Returns one row per buyer of categorized products, with the `segment` and the squared
    `distance` of their shares from the segment centroid.
    """
    return segments.segment_buyers(*read_tables(spark, source_dir, CARTS, PRODUCTS))


def repeat_purchase_score(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: date = date(2025, 5, 5),
    min_examples: int = 1,
) -> DataFrame:
    """Estimate each buyer's probability of a repeat purchase in the four weeks from the cutoff.

    Uses purchase frequency and recency. Returns one row per buyer seen before the cutoff.
    """
    raw_carts = read_table(spark, source_dir, RAW_CARTS)
    return repeat_purchase.repeat_probabilities(raw_carts, cutoff, min_examples)


def category_demand_forecast(
    spark: SparkSession, source_dir: str, *, cutoff: date = date(2025, 5, 19)
) -> DataFrame:
    """Forecast each category's daily cart lines for the fourteen days from the cutoff.

    Uses trend and day-of-week seasonality. Returns one row per day and category with prior lines.
    """
    return demand.forecast_demand(
        *read_tables(spark, source_dir, RAW_CARTS, PRODUCTS), cutoff
    )


def estimate_missing_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute ages from purchase history for buyers whose age is null or outside 16 to 100.

    Returns one row per such buyer, with `role` set to `missing`. A fifth of the buyers with a valid
    age are excluded from training and returned as `holdout`, so that the error can be measured.
    """
    return ages.estimate_ages(*read_tables(spark, source_dir, USERS, CARTS, PRODUCTS))


def unusual_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an outlier score for every cart record from its size, quantities, prices and total.

    Returns one row per record, with its features, `score`, `main_reason` and a `needs_review` flag
    for records that could distort the summaries.
    """
    return outliers.score_carts(
        *read_tables(spark, source_dir, RAW_CARTS, RAW_PRODUCTS)
    )
