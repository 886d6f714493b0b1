"""Cart, buyer and sales facts shared by the reports.

carts_table may contain duplicate lines and repeats each cart's total on every line. Reports
therefore deduplicate lines and take one value and user ID per cart: the maximum, if lines conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from cartmill.functions.dates import utc_day
from cartmill.functions.money import line_revenue, money_sum, sum_or_zero
from cartmill.operators.dedup import distinct_partitioned_by
from cartmill.operators.joins import join_distinct
from cartmill.schemas import CARTS, MONEY_SUM
from cartmill.sources.records import get_first_cart_records


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines with a non-null `cart_id`, partitioning by it for later aggregation."""
    return distinct_partitioned_by(lines.dropna(subset="cart_id"), "cart_id")


def cart_totals(lines: DataFrame) -> DataFrame:
    """Return one row per cart, with its `user_id`, `value` and `items`.

    Only `items` depends on whether the input was deduplicated with `distinct_lines`.
    """
    return (
        lines.dropna(subset="cart_id")
        .groupBy("cart_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("total_cart_value").alias("value"),
            F.sum("quantity").alias("items"),
        )
    )


def buyer_totals(lines: DataFrame) -> DataFrame:
    """Return one row per buyer, with `carts`, `total_spend`, `total_items` and `largest_cart`."""
    return (
        cart_totals(lines)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("carts"),
            money_sum("value").alias("total_spend"),
            sum_or_zero("items").alias("total_items"),
            F.max("value").alias("largest_cart"),
        )
    )


def line_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category`, `brand` and `revenue` to distinct lines, using list price as a fallback."""
    details = products.select(
        "product_id", "category", "brand", col("price").alias("list_price")
    )
    joined = join_distinct(lines, details, "product_id", near_key=CARTS.key)
    return joined.withColumn(
        "revenue", col("quantity") * coalesce("price", "list_price")
    )


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product with its `name`, `category`, `revenue`, `units` and `buyers`.

    Unpriced units are valued at the list price after aggregation to avoid a line-level join.
    """
    product_totals = (
        distinct_partitioned_by(
            lines.dropna(subset="product_id"), ["product_id", "user_id"]
        )
        .groupBy("product_id")
        .agg(
            sum_or_zero(line_revenue()).alias("priced_revenue"),
            F.sum(when(isnull("price"), col("quantity"))).alias("unpriced_units"),
            sum_or_zero("quantity").alias("units"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    imputed_revenue = coalesce(col("unpriced_units") * col("price"), lit(0))
    revenue = (col("priced_revenue") + imputed_revenue).cast(MONEY_SUM)
    return product_totals.join(products, "product_id", "left").select(
        "product_id", "name", "category", revenue.alias("revenue"), "units", "buyers"
    )


def dated_carts(raw_carts: DataFrame) -> DataFrame:
    """Return each current-season cart's first record, with `user_id`, `total` and `pull_date`."""
    return get_first_cart_records(
        raw_carts, "user_id", "total", utc_day("fetched_at").alias("pull_date")
    )


def stored_cart_ids(lines: DataFrame) -> DataFrame:
    """Return each warehouse cart's `id`. Matching raw records update last season's carts."""
    return lines.select(col("cart_id").alias("id")).distinct()
