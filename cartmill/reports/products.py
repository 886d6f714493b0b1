"""Product sales reports based on line revenue (quantity times price)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from cartmill.functions.money import money_sum, ratio, sum_or_zero
from cartmill.operators.dedup import keep_first
from cartmill.operators.ordered import OrderedRows, top_per_group
from cartmill.operators.subtotals import with_subtotals
from cartmill.reports.facts import line_sales, product_sales
from cartmill.schemas import INT, MONEY_SUM
from cartmill.storage.scratch import materialize

# Exclusive upper bounds, per class, on the cumulative revenue share of higher-ranked products.
_CLASS_A_SHARE = Decimal("0.80")
_CLASS_B_SHARE = Decimal("0.95")


def best_categories(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` categories by revenue, with their share of all categories' revenue."""
    categories = materialize(
        line_sales(lines, products)
        .dropna(subset="category")
        .groupBy("category")
        .agg(
            money_sum("revenue").alias("revenue"),
            sum_or_zero("quantity").alias("units"),
            count_distinct("cart_id").alias("carts"),
        )
    )
    total_revenue = categories.agg(F.sum("revenue")).scalar()
    sort_order = (desc("revenue"), asc("category"))
    return (
        categories.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            *categories.columns,
            ratio(col("revenue"), total_revenue).alias("revenue_share"),
        )
    )


def revenue_by_category_and_brand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, units, revenue and distinct buyers by brand, category and grand total."""
    per_buyer = (
        line_sales(lines, products)
        .groupBy("category", "brand", "user_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    totals = with_subtotals(
        per_buyer,
        [["category", "brand"], ["category"]],
        sum_or_zero("lines").alias("lines"),
        sum_or_zero("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        count_distinct("user_id").alias("buyers"),
    )
    return totals.withColumn("level", lit(["total", "category", "brand"])[col("level")])


def top_products(lines: DataFrame, products: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` products by revenue in each category."""
    sales = product_sales(lines, products).dropna(subset="category")
    ranked = top_per_group(sales, "category", top_n, desc("revenue"), "product_id")
    return ranked.select(
        "category", "place", "product_id", "name", "revenue", "units", "buyers"
    )


def top_category_by_city(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each city's highest-revenue category, along with the city's total revenue."""
    per_buyer = (
        line_sales(lines, products)
        .dropna(subset=["user_id", "category", "revenue"])
        .groupBy("user_id", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_category = (
        per_buyer.join(users.select("user_id", "city").dropna(), "user_id")
        .groupBy("city", "category")
        .agg(money_sum("revenue").alias("revenue"), count("*").alias("buyers"))
    )
    return keep_first(
        per_category.withColumn("minus_revenue", -col("revenue")),
        "city",
        ["minus_revenue", "category"],
        city_revenue=money_sum("revenue"),
        categories=count("*").cast(INT),
    ).drop("minus_revenue")


def abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    positive_sales = product_sales(lines, products).where(col("revenue") > 0)
    ordered = OrderedRows.of(
        positive_sales.select(
            "product_id", "revenue", (-col("revenue")).alias("minus_revenue")
        ),
        ["minus_revenue", "product_id"],
    )
    total_revenue = ordered.total("revenue")
    preceding_revenue = col("running_revenue") - col("revenue")
    abc_class = (
        when(preceding_revenue < total_revenue * _CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * _CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ordered.running_sum(
        place=lit(1), running_revenue=col("revenue")
    ).rows.select(
        "product_id",
        "place",
        "revenue",
        col("running_revenue").cast(MONEY_SUM),
        abc_class.alias("abc_class"),
    )
