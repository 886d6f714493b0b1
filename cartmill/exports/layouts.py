"""Transformations that sort or nest rows into the layout each export requires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    desc_nulls_last,
    from_json,
    isnotnull,
    isnull,
    sort_array,
    struct,
    to_json,
)

from cartmill.operators.constraints import REJECT_REASON, reject_bad_keys
from cartmill.operators.dedup import distinct_partitioned_by
from cartmill.operators.ordered import sort_and_number, sort_globally
from cartmill.schemas import CARTS, CATEGORY_SALES_SUMMARY, Table

# Subdirectory for CSV exports, relative to a job's output directory.
EXPORTS = "exports"


def lines_by_cart_value(lines: DataFrame) -> DataFrame:
    """Return the lines with a `user_id` and a valid key, numbered by descending cart value."""
    is_valid = isnull(REJECT_REASON) & isnotnull("user_id")
    valid_lines = (
        reject_bad_keys(lines, CARTS.key).where(is_valid).select(CARTS.columns)
    )
    sort_keys = (desc_nulls_last("total_cart_value"), asc("cart_id"), asc("product_id"))
    return sort_and_number(valid_lines, "row_no", *sort_keys)


def sort_for_export(df: DataFrame, table: Table) -> DataFrame:
    """Sort a derived table by its key; the category summary sorts by descending sales first."""
    leading_keys = (
        [desc_nulls_last("total_sales")] if table == CATEGORY_SALES_SUMMARY else []
    )
    return sort_globally(df, *leading_keys, *map(asc, table.key))


def cart_documents(lines: DataFrame) -> DataFrame:
    """Build one `cart_json` per cart, with its distinct lines nested in the web service's format.

    A document is a single value, so a cart's distinct lines must be collected in one task. A hot
    cart's lines are deduplicated beforehand, across all tasks.
    """
    line = struct(col("product_id").alias("id"), "quantity", "price")
    carts = (
        distinct_partitioned_by(lines.dropna(subset="cart_id"), "cart_id")
        .groupBy(col("cart_id").alias("id"))
        .agg(
            F.max("user_id").alias("userId"),
            F.max("total_cart_value").alias("total"),
            sort_array(collect_list(line)).alias("products"),
        )
    )
    return carts.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("cart_json")
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each `cart_json` with the `cart_id` and `line_count` parsed from it."""
    cart = from_json("cart_json", "id bigint, products array<struct<id: bigint>>")
    return documents.withColumn("cart", cart).select(
        col("cart.id").alias("cart_id"),
        array_size("cart.products").alias("line_count"),
        "cart_json",
    )
