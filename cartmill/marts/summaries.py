"""Per-user and per-category summaries.

`total_spend` and `total_sales` keep their legacy warehouse definition: the mean cart total over
lines, which weights each cart by its line count. The actual sums are in `cartmill.reports`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartmill.functions.money import exact_mean, sum_or_zero
from cartmill.operators.constraints import REJECT_REASON, text_length_violation
from cartmill.schemas import CATEGORY_SALES_SUMMARY, COUNT, MONEY, MONEY_SUM

# Partial aggregates that summaries are built from. All are additive and can be retracted.
LINE_AGGREGATES = {
    "lines": COUNT,
    "value_sum": MONEY_SUM,
    "valued_lines": COUNT,
    "quantity_sum": COUNT,
    "counted_lines": COUNT,
}


def line_aggregate_exprs() -> list[Column]:
    """Return the expressions that compute `LINE_AGGREGATES` for a group of cart lines."""
    return [
        count("*").alias("lines"),
        sum_or_zero("total_cart_value").alias("value_sum"),
        count("total_cart_value").alias("valued_lines"),
        sum_or_zero("quantity").alias("quantity_sum"),
        count("quantity").alias("counted_lines"),
    ]


def summarize_users(user_transactions: DataFrame) -> DataFrame:
    """Compute each buyer's mean cart value over lines, rounded to three decimals, then to two."""
    aggregates = user_transactions.groupBy("user_id", "first_name", "age", "city").agg(
        *line_aggregate_exprs()
    )
    mean = exact_mean(col("value_sum"), col("valued_lines"), places=3)
    return aggregates.select(
        "user_id",
        "first_name",
        F.round(mean, 2).cast(MONEY).alias("total_spend"),
        _total_items().alias("total_items"),
        "age",
        "city",
    )


def summarize_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's mean cart value over lines and items sold; reject overlong names."""
    return build_category_summary(aggregate_lines_by_category(lines, products))


def build_category_summary(aggregates: DataFrame) -> DataFrame:
    """Build the category_sales_summary rows from each category's `LINE_AGGREGATES`."""
    summary = compute_category_metrics(aggregates)
    reason = text_length_violation(CATEGORY_SALES_SUMMARY.text_columns)
    return summary.select(*CATEGORY_SALES_SUMMARY.columns, reason.alias(REJECT_REASON))


def aggregate_lines_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `LINE_AGGREGATES` for every category that has cart lines.

    Lines are pre-aggregated to one row per product, so hot products cannot skew the join.
    """
    per_product = lines.groupBy("product_id").agg(*line_aggregate_exprs())
    categories = products.select("product_id", "category").dropna()
    return (
        per_product.join(categories, "product_id")
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in LINE_AGGREGATES))
    )


def compute_category_metrics(aggregates: DataFrame) -> DataFrame:
    """Derive `lines`, `total_sales` and `total_items_sold` per category from `LINE_AGGREGATES`."""
    mean = exact_mean(col("value_sum"), col("valued_lines")).cast(MONEY)
    return aggregates.select(
        "category",
        "lines",
        mean.alias("total_sales"),
        _total_items().alias("total_items_sold"),
    )


def _total_items() -> Column:
    return when(col("counted_lines") > 0, col("quantity_sum"))
