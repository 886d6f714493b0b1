"""Build the three clean datasets: users, products and cart lines.

Carts can reference buyers and products that are missing from the registry and the catalogue. These
are inferred from the carts so that no sales are dropped when the tables are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartmill.functions.text import strip, thumbnail_category
from cartmill.operators.constraints import fail_on_any
from cartmill.operators.dedup import merge_by_priority, keep_first
from cartmill.schemas import CARTS, MIN_PRODUCT_PRICE, PRODUCTS, USERS
from cartmill.sources.records import (
    LINE_ORDER,
    buyer_ids,
    explode_cart_lines,
    flatten_products,
    flatten_users,
)


def users_dataset(raw_users: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Return each user's first registry record, plus an id-only row per unregistered buyer."""
    registry = flatten_users(raw_users).select(*USERS.columns, "seq")
    return merge_by_priority([registry, buyer_ids(raw_carts)], "user_id", "seq").select(
        USERS.columns
    )


def unregistered_buyers(raw_users: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Return the ids `users_dataset` infers from carts, with cart counts and first/last seen."""
    carts_by_user = raw_carts.dropna(subset="user_id").groupBy("user_id")
    buyer_stats = carts_by_user.agg(
        count("*").alias("cart_records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    registered_ids = raw_users.select(col("id").alias("user_id")).distinct()
    return buyer_stats.join(registered_ids, "user_id", "left_anti")


def products_dataset(
    raw_products: DataFrame, raw_carts: DataFrame, min_price: float = MIN_PRODUCT_PRICE
) -> DataFrame:
    """Return each product's first record priced above `min_price`, preferring catalogue to carts.

    The price filter runs before deduplication, so a cart line above the threshold can replace a
    catalogue record that was filtered out.
    """
    catalogue = flatten_products(raw_products).where(col("price") > min_price)
    cart_products = extract_products_from_carts(raw_carts, min_price)
    columns = [*PRODUCTS.columns, "seq"]
    products = merge_by_priority(
        [catalogue.select(columns), cart_products.select(columns)], "product_id", "seq"
    )
    return products.select(PRODUCTS.columns)


def extract_products_from_carts(
    raw_carts: DataFrame, min_price: float = MIN_PRODUCT_PRICE
) -> DataFrame:
    """Derive each product from its first cart line priced above `min_price`.

    Cart lines have no brand, so the title is used instead. The category is parsed from the
    thumbnail URL.
    """
    fields = ("title", "thumbnail", "price")
    lines = explode_cart_lines(raw_carts.select("seq", "products"), fields)
    return keep_first(
        lines.where(col("price") > min_price), "product_id", LINE_ORDER
    ).select(
        "product_id",
        strip("title").alias("name"),
        thumbnail_category("thumbnail").alias("category"),
        strip("title").alias("brand"),
        "price",
        "seq",
    )


def require_thumbnail_categories(raw_carts: DataFrame) -> None:
    """Fail if any line's thumbnail URL is too short to contain a category, regardless of price."""
    lines = explode_cart_lines(raw_carts.select("id", "products"), ["thumbnail"])
    invalid_lines = lines.where(thumbnail_category("thumbnail").isNull())
    fail_on_any(invalid_lines, "some thumbnails name no category")


def cart_lines_dataset(raw_carts: DataFrame) -> DataFrame:
    """Return all lines of all ingested carts, without filtering, cleaning or deduplication."""
    return explode_cart_lines(raw_carts).select(CARTS.columns)
