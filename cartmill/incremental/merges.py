"""Merge incoming records into the base tables, recording each row's change type in `change`.

The tables do not store fetch times, so an incoming record always overwrites the stored row, even a
newer one. Late records must be supplied together with the newer records for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from cartmill.operators.dedup import keep_last
from cartmill.operators.joins import join_lookup
from cartmill.schemas import CARTS, MIN_PRODUCT_PRICE, PRODUCTS, USERS, Table
from cartmill.sources.records import (
    RECENCY_ORDER,
    buyer_ids,
    explode_cart_lines,
    flatten_products,
    flatten_users,
    line_items,
    get_latest_cart_records,
)


def merge_users(
    target: DataFrame, raw_users: DataFrame, raw_carts: DataFrame
) -> DataFrame:
    """Upsert the latest record for each user. Carts only insert buyers that do not exist yet."""
    latest = keep_last(flatten_users(raw_users), "user_id", RECENCY_ORDER)
    updates = _pack_non_key_columns(latest, USERS, "new").join(
        buyer_ids(raw_carts).dropna(), "user_id", "full"
    )
    return _merge_versions(
        _pack_non_key_columns(target, USERS, "old").join(updates, "user_id", "full"),
        USERS,
    )


def merge_products(target: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Upsert each product's latest priced record; delete those at or below `MIN_PRODUCT_PRICE`."""
    latest = keep_last(
        flatten_products(raw_products).dropna(subset="price"),
        "product_id",
        RECENCY_ORDER,
    )
    versions = _pack_non_key_columns(target, PRODUCTS, "old").join(
        _pack_non_key_columns(latest, PRODUCTS, "new"), "product_id", "full"
    )
    is_retained = isnull("new") | (col("new.price") > MIN_PRODUCT_PRICE)
    return _merge_versions(versions.where(is_retained), PRODUCTS)


def merge_carts(target: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Upsert the lines of each incoming cart's latest record, leaving other carts unchanged."""
    incoming_ids = raw_carts.select(col("id").alias("cart_id")).distinct()
    unchanged = join_lookup(target, incoming_ids, "cart_id", "left_anti")
    existing_ids = target.select(col("cart_id").alias("id")).distinct()
    latest = get_latest_cart_records(
        raw_carts, "user_id", "total", line_items().alias("products")
    )
    updates = latest.join(
        existing_ids.withColumn("change", lit("replaced")), "id", "left"
    )
    lines = explode_cart_lines(updates.fillna("inserted", "change")).select(
        *CARTS.columns, "change"
    )
    return unchanged.withColumn("change", lit("kept")).unionByName(lines)


def product_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products that were added or removed, or whose category or price changed."""
    joined = _pack_non_key_columns(old, PRODUCTS, "old").join(
        _pack_non_key_columns(new, PRODUCTS, "new"), "product_id", "full"
    )
    diff_columns = ("category", "price")

    def pack_values(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in diff_columns))

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(pack_values("old") != pack_values("new"), "changed")
    )
    value_columns = (
        col(f"{s}.{name}").alias(f"{s}_{name}")
        for name in diff_columns
        for s in ("old", "new")
    )
    return joined.select(
        "product_id", change_type.alias("change"), *value_columns
    ).dropna(subset="change")


def _pack_non_key_columns(rows: DataFrame, table: Table, struct_name: str) -> DataFrame:
    """Drop rows with null keys and pack non-key columns into a struct for null-safe comparison."""
    valid_rows = rows.dropna(subset=table.key)
    return valid_rows.select(
        *table.key, struct(*table.value_columns).alias(struct_name)
    )


def _merge_versions(versions: DataFrame, table: Table) -> DataFrame:
    change_type = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    latest = versions.withColumns(
        {"latest": coalesce("new", "old"), "change": change_type}
    )
    return latest.select(*table.key, "latest.*", "change")
