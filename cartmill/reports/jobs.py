"""Read-only reporting jobs, each answering one business question.

Jobs that read carts_table deduplicate lines and count each cart's total once. Revenue is quantity
times price, falling back to the list price for unpriced lines. Jobs that read raw carts use each
cart's first record and its UTC fetch date. Names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.reports import buyers, products, trends
from cartmill.schemas import CARTS, PRODUCTS, RAW_CARTS, RAW_PRODUCTS, RAW_USERS, USERS
from cartmill.sources.tables import read_table, read_tables


def season_total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total the season's sales, counting each cart once rather than once per line.

    Returns one row, with carts, buyers, sales, items and mean cart value.
    """
    return buyers.season_totals(read_table(spark, source_dir, CARTS))


def purchasing_users_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate buyer count, spend and items purchased by city.

    Returns one row per city; buyers with an unknown city are grouped under null.
    """
    return buyers.spend_by_city(*read_tables(spark, source_dir, CARTS, USERS))


def sales_by_city_at_cart_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each raw cart to its buyer's city as of fetch time, ignoring later moves.

    Returns one row per city. Carts that predate their buyer's first registry record, or belong to
    unregistered buyers, are grouped under null.
    """
    return buyers.sales_by_city_as_of_pull(
        *read_tables(spark, source_dir, RAW_CARTS, RAW_USERS)
    )


def user_true_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank buyers by the sum of their cart totals, rather than the mean stored in user_summaries.

    Returns one row per buyer. Rank 1 is the highest spend, and ties share a rank.
    """
    return buyers.ranked_spend(*read_tables(spark, source_dir, CARTS, USERS))


def sales_by_age_and_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate buyers, carts and spend by ten-year age band and gender, with all subtotals.

    Missing values and ages outside 1 to 120 are `unknown`. In the result, null marks a subtotal.
    """
    return buyers.spend_by_age_and_gender(*read_tables(spark, source_dir, CARTS, USERS))


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each 20% of buyers ranked strictly lower, so ties get the same
    score. Returns one row per buyer in the raw carts.
    """
    return buyers.rfm_scores(read_table(spark, source_dir, RAW_CARTS))


def top_categories(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """List the top categories by revenue (ten by default).

    Returns `count` rows ranked by `place`, each with its share of revenue across all categories.
    """
    return products.best_categories(
        *read_tables(spark, source_dir, CARTS, PRODUCTS), count
    )


def category_brand_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue from brand to category to season total, including unknown products.

    Returns rows at each `level`: `brand`, `category` and `total`. Lines, units and revenue are
    additive across levels; distinct buyer counts are not.
    """
    return products.revenue_by_category_and_brand(
        *read_tables(spark, source_dir, CARTS, PRODUCTS)
    )


def top_products_per_category(
    spark: SparkSession, source_dir: str, *, count: int = 3
) -> DataFrame:
    """List the top products by revenue in each category (three by default).

    Returns `count` rows per category ranked by `place`, breaking ties by lowest product ID.
    """
    return products.top_products(
        *read_tables(spark, source_dir, CARTS, PRODUCTS), count
    )


def top_category_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the highest-revenue category in each city.

    Returns one row per known city, with that category's revenue and the city's total revenue.
    """
    return products.top_category_by_city(
        *read_tables(spark, source_dir, CARTS, USERS, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) or C (the rest).

    Returns one row per product with positive revenue, with its `place` and cumulative revenue.
    """
    return products.abc_classes(*read_tables(spark, source_dir, CARTS, PRODUCTS))


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily sales, with rolling seven-day and season-to-date totals.

    Returns one row per calendar day from the first cart to the last; missing days are zero-filled.
    """
    return trends.daily_sales(read_table(spark, source_dir, RAW_CARTS))


def buyer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly retention, grouping buyers into cohorts by first purchase week.

    Weeks start on Monday. Returns one row per cohort and week with active buyers, including the
    retention rate.
    """
    return trends.retention_cohorts(read_table(spark, source_dir, RAW_CARTS))


def season_over_season_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare category revenue between this season (raw carts) and last season (warehouse).

    Both seasons share one category mapping, preferring this season's values. Updates to stored
    carts do not count as new sales. Returns one row per category, with its relative `growth`.
    """
    tables = read_tables(spark, source_dir, CARTS, PRODUCTS, RAW_CARTS, RAW_PRODUCTS)
    return trends.category_growth(*tables)


def buyers_won_and_lost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count returning, new and lapsed buyers per city, relative to last season.

    A buyer's city comes from their first registry record this season, falling back to users_table.
    Returns one row per city, counting each buyer once.
    """
    tables = read_tables(spark, source_dir, CARTS, USERS, RAW_CARTS, RAW_USERS)
    return trends.buyer_turnover(*tables)
