"""Jobs that backfill missing values from other sources and record their provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.repairs import gaps, spellings
from cartmill.schemas import PRODUCTS, RAW_CARTS, RAW_PRODUCTS, RAW_USERS, USERS
from cartmill.sources.tables import read_tables
from cartmill.storage.warehouse import Warehouse


def recover_untracked_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer brands from title prefixes for products that appear only in carts.

    Uses the longest catalogue brand matching the title's leading words, ignoring case, and falls
    back to the title if none matches. Returns one row per product, with a `recovered` flag.
    """
    return gaps.brands_from_titles(
        *read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    )


def price_at_cart_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing line prices with the catalogue price as of the cart's fetch time.

    Later prices are never used. Returns one row per raw line, with the point-in-time catalogue
    price and the `price_source`: `line`, `catalogue` or `none`.
    """
    return gaps.prices_at_pull_time(
        *read_tables(spark, source_dir, RAW_CARTS, RAW_PRODUCTS)
    )


def backfill_stub_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite users_table, backfilling unregistered buyers' details from last season.

    Returns the table, with one row per current-season user. All of a user's details come from one
    `source`: `registry`, `history` or, if neither has any, `stub`.
    """
    users = gaps.backfill_users_from_history(
        *read_tables(spark, source_dir, RAW_USERS, RAW_CARTS, USERS)
    )
    return Warehouse.at(spark, output_dir).replace(gaps.BACKFILLED_USERS, users)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map variant spellings of cities and categories to their canonical form.

    Reports compare names exactly, so `Luggage` and `luggage` each get a row. Returns one row per
    spelling that differs from the most frequent (`preferred`) one only in case or padding.
    """
    users, products = read_tables(spark, source_dir, USERS, PRODUCTS)
    city_counts = spellings.spelling_counts(users, "city")
    return spellings.find_spelling_corrections(
        city_counts.union(spellings.spelling_counts(products, "category"))
    )
