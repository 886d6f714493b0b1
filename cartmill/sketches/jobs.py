"""Approximate aggregation and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.incremental.upserts import KeyedTable
from cartmill.schemas import CARTS, PRODUCTS, RAW_CARTS, USERS
from cartmill.sketches import estimates, sampling
from cartmill.sources.tables import read_table, read_tables
from cartmill.storage.warehouse import Warehouse


def approx_buyers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers and carts per category to within 5%, using 32 KB per category.

    Returns one row per category; uncategorized lines are grouped under null.
    """
    return estimates.distinct_by_category(
        *read_tables(spark, source_dir, CARTS, PRODUCTS)
    )


def approx_rolling_buyers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily buyer sketches and estimate rolling distinct counts from the sketches alone.

    New records are merged into the stored sketch for their day, so later runs need only newly
    arrived carts. Replayed records are not double-counted.

    Returns one row per UTC day with carts, giving daily, rolling 7-day and season-to-date
    distinct buyers, each to within 5%.
    """
    sketch_table = KeyedTable(Warehouse.at(spark, output_dir), estimates.DAILY_BUYERS)
    raw_carts = read_table(spark, source_dir, RAW_CARTS)
    sketches = estimates.daily_buyer_sketches(raw_carts, sketch_table.read())
    sketch_table.upsert(sketches, sketch_table.version + 1)
    return estimates.rolling_buyers(sketch_table.read())


def approx_cart_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cart value per city.

    Unlike the mean, these are robust to a few outliers. Returns one row per city; each estimate
    is an actual cart value whose rank is within 1% of the exact rank.
    """
    return estimates.cart_value_quantiles(*read_tables(spark, source_dir, CARTS, USERS))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find users and products on at least 0.5% of all lines to identify best sellers and skew.

    Returns one row per qualifying ID and never reports an ID below 0.4%. The error in each line
    count is less than 0.1% of all lines.
    """
    return estimates.find_heavy_hitters(
        read_table(spark, source_dir, CARTS), ["user_id", "product_id"]
    )


def sample_carts_by_city(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
) -> DataFrame:
    """Take a deterministic 10% sample of carts per city and store all their lines for analysis.

    Sample sizes are rounded up, so every city appears in sampled_cart_lines. Returns one row
    per sampled cart, with a `weight` that scales the sample to its city's total cart count.
    """
    lines, users = read_tables(spark, source_dir, CARTS, USERS)
    warehouse = Warehouse.at(spark, output_dir)
    sample = sampling.stratified_sample_by_city(
        estimates.carts_with_city(lines, users), seed
    )
    sampled_carts = warehouse.replace(sampling.SAMPLED_CARTS, sample)
    warehouse.replace(
        sampling.SAMPLED_LINES, sampling.get_sampled_lines(sampled_carts, lines)
    )
    return sampled_carts
