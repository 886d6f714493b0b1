"""Flatten nested records from the raw collections and apply warehouse column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
)

from cartmill.functions.text import strip
from cartmill.operators.dedup import keep_first, keep_last

# Sort keys for line arrival order and for determining the latest version of a record.
LINE_ORDER = ("seq", "line_pos")
RECENCY_ORDER = ("fetched_at", "seq")

_SALE_FIELDS = ("quantity", "price")


def flatten_users(raw_users: DataFrame) -> DataFrame:
    """Flatten registry records to the users table's columns, plus `seq` and `fetched_at`."""
    return raw_users.select(
        "seq",
        "fetched_at",
        col("id").alias("user_id"),
        "first_name",
        "last_name",
        "gender",
        "age",
        col("address.address").alias("street"),
        "address.city",
        "address.postal_code",
    )


def flatten_products(raw_products: DataFrame) -> DataFrame:
    """Map catalogue records to the products table's columns, plus `seq` and `fetched_at`."""
    return raw_products.withColumnsRenamed({"id": "product_id", "title": "name"})


def line_items(fields: Sequence[str] = _SALE_FIELDS) -> Column:
    """Return a cart's `products` array with only the ID and the given fields of each line.

    Zipping the fields enables nested schema pruning; exploding the original array would read
    every title and image URL.
    """
    return arrays_zip(*(col("products")[name].alias(name) for name in ("id", *fields)))


def line_count() -> Column:
    """Return the length of a cart's `products` array, or 0 if it is null."""
    return coalesce(array_size("products.id"), lit(0))


def explode_cart_lines(
    raw_carts: DataFrame,
    fields: Sequence[str] = _SALE_FIELDS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per line with `line_pos`, `product_id`, `fields` and the cart's columns.

    Carts without lines are dropped, or yield one row with a null `line_pos` if `keep_empty` is set.
    """
    explode = posexplode_outer if keep_empty else posexplode
    carts = raw_carts.withColumnsRenamed({"id": "cart_id", "total": "total_cart_value"})
    cart_columns = [name for name in carts.columns if name != "products"]
    lines = carts.select(
        *cart_columns, explode(line_items(fields)).alias("line_pos", "line")
    )
    return lines.select(
        *cart_columns,
        "line_pos",
        col("line.id").alias("product_id"),
        *(f"line.{name}" for name in fields),
    )


def get_first_cart_records(raw_carts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of the first record received for each cart, excluding null IDs."""
    return keep_first(
        raw_carts.select("id", "seq", *columns).dropna(subset="id"), "id", "seq"
    )


def get_latest_cart_records(raw_carts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of the latest record fetched for each cart, excluding null IDs."""
    return keep_last(
        raw_carts.select("id", *RECENCY_ORDER, *columns).dropna(subset="id"),
        "id",
        RECENCY_ORDER,
    )


def first_titled_lines(raw_carts: DataFrame) -> DataFrame:
    """Return each sold `product_id` with its first non-null `title`, trimmed."""
    lines = explode_cart_lines(raw_carts.select("seq", "products"), ["title"]).dropna()
    first_lines = keep_first(lines, "product_id", LINE_ORDER)
    return first_lines.select("product_id", strip("title").alias("title"))


def not_in_catalogue(products: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return the `products` that have no catalogue record. Expects one row per `product_id`."""
    catalogue_ids = raw_products.select(col("id").alias("product_id")).distinct()
    return products.join(catalogue_ids, "product_id", "left_anti")


def buyer_ids(raw_carts: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values in the carts, including null."""
    return raw_carts.select("user_id").distinct()
