"""Measure user registry and product catalogue coverage of the carts, and fallback accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cartmill.functions.money import line_revenue, money_sum, sum_or_zero
from cartmill.functions.text import strip, thumbnail_category
from cartmill.operators.dedup import keep_first
from cartmill.schemas import MIN_PRODUCT_PRICE
from cartmill.sources.records import (
    LINE_ORDER,
    explode_cart_lines,
    flatten_products,
    line_count,
    not_in_catalogue,
)

PRICE_THRESHOLDS = (0, 25, 50, 100, 250, 1000)


def registry_coverage(raw_users: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Count each user's registry and cart records, and classify users by where they appear."""
    registered = raw_users.groupBy(col("id").alias("user_id")).agg(
        count("*").alias("registry_records")
    )
    buyers = raw_carts.groupBy("user_id").agg(
        count("*").alias("cart_records"),
        count_distinct("id").alias("carts"),
        F.sum(line_count()).alias("lines"),
    )
    status = (
        when(isnull("cart_records"), "no_carts")
        .when(isnull("registry_records"), "unregistered")
        .otherwise("registered_buyer")
    )
    count_columns = ["registry_records", "cart_records", "carts", "lines"]
    joined = registered.join(buyers, "user_id", "full").dropna(subset="user_id")
    return joined.select("user_id", status.alias("status"), *count_columns).fillna(
        0, count_columns
    )


def find_untracked_products(raw_products: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Return sold products missing from the catalogue, with first-line attributes and sales."""
    fields = ("title", "thumbnail", "quantity", "price")
    lines = explode_cart_lines(raw_carts.select("seq", "products"), fields).dropna(
        subset="product_id"
    )
    sold_products = keep_first(
        lines,
        "product_id",
        LINE_ORDER,
        lines=count("*"),
        units=sum_or_zero("quantity"),
        min_price=F.min("price"),
        max_price=F.max("price"),
        is_added=count_if(col("price") > MIN_PRODUCT_PRICE) > 0,
    )
    return not_in_catalogue(sold_products, raw_products).select(
        "product_id",
        strip("title").alias("name"),
        thumbnail_category("thumbnail").alias("category"),
        "lines",
        "units",
        "min_price",
        "max_price",
        "is_added",
    )


def category_agreement(raw_products: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Count lines and products for each pair of catalogue category and thumbnail URL category."""
    catalogue = keep_first(flatten_products(raw_products), "product_id", "seq").select(
        "product_id", col("category").alias("catalogue_category")
    )
    url_category_counts = (
        explode_cart_lines(raw_carts, ["thumbnail"])
        .groupBy("product_id", thumbnail_category("thumbnail").alias("url_category"))
        .count()
    )
    is_match = coalesce(col("catalogue_category") == col("url_category"), lit(False))
    return (
        url_category_counts.join(catalogue, "product_id")
        .groupBy("catalogue_category", "url_category")
        .agg(F.sum("count").alias("lines"), count("*").alias("products"))
        .withColumn("agrees", is_match)
    )


def threshold_impact(
    raw_products: DataFrame,
    raw_carts: DataFrame,
    thresholds: Sequence[int] = PRICE_THRESHOLDS,
) -> DataFrame:
    """Return the lines and revenue that would keep or lose product details at each price threshold.

    A product qualifies by its maximum price across the catalogue and cart lines, so all thresholds
    can be evaluated in a single pass.
    """
    sales = explode_cart_lines(raw_carts).select(
        "product_id", "price", lit(1).alias("lines"), line_revenue().alias("revenue")
    )
    list_prices = flatten_products(raw_products).select("product_id", "price")
    products = (
        sales.unionByName(list_prices, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.max("price").alias("top_price"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )

    def compute_impact(threshold: int) -> Column:
        is_covered = isnotnull("product_id") & (
            col("top_price") > threshold
        ).eqNullSafe(True)
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_covered).alias("products"),
            sum_or_zero(when(is_covered, col("lines"))).alias("covered_lines"),
            sum_or_zero(when(~is_covered, col("lines"))).alias("lost_lines"),
            money_sum(when(is_covered, col("revenue"))).alias("covered_revenue"),
            money_sum(when(~is_covered, col("revenue"))).alias("lost_revenue"),
        )

    impacts = products.agg(array(*map(compute_impact, thresholds)).alias("impacts"))
    return impacts.select(inline("impacts"))
