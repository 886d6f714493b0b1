"""Jobs that each rebuild one derived table from the base tables and return the stored result.

Rows that violate a table's constraints are quarantined with a reject reason. In strict mode they
fail the job instead, and the table is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.marts import publishing, transactions
from cartmill.schemas import (
    CARTS,
    ENRICHED_TRANSACTIONS,
    PRODUCTS,
    USER_TRANSACTIONS,
    USERS,
)
from cartmill.sources.tables import read_tables
from cartmill.storage.warehouse import Warehouse


def user_transactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild user_transactions: every cart line with its buyer's details.

    The key is user, cart and product. A line is rejected if its key contains a null or is
    duplicated, if its buyer is not in users_table, or if a buyer text field is too long.
    """
    return _rebuild_user_transactions(
        Warehouse.at(spark, output_dir), source_dir, strict
    )


def enriched_transactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild enriched_transactions: every cart line with its product's details.

    Lines with no matching product are kept with null details, and a missing price defaults to the
    list price. The key is cart and product. A line is rejected if its key contains a null or is
    duplicated, or if a product text field is too long.
    """
    lines, products = read_tables(spark, source_dir, CARTS, PRODUCTS)
    warehouse = Warehouse.at(spark, output_dir)
    return publishing.publish_enriched_transactions(
        warehouse, lines, products, strict=strict
    )


def user_summaries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild user_transactions, then derive user_summaries from it: one row per buyer.

    `total_spend` is not a sum but the mean of the cart totals over the buyer's lines, rounded to
    three decimals and then to two. For actual spend per buyer, see `user_true_spend`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    lines = _rebuild_user_transactions(warehouse, source_dir, strict)
    return publishing.publish_user_summaries(warehouse, lines, strict=strict)


def category_sales_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild category_sales_summary: one row per category that has cart lines.

    `total_sales` is not a sum but the mean of the cart totals over the category's lines, including
    duplicates. For actual revenue per category, see `top_categories`.
    """
    lines, products = read_tables(spark, source_dir, CARTS, PRODUCTS)
    warehouse = Warehouse.at(spark, output_dir)
    return publishing.publish_category_summary(
        warehouse, lines, products, strict=strict
    )


def cart_details(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild user_transactions, then derive cart_details from it by dropping the buyer details.

    The key is just cart and product, so a line that is billed to two users is rejected for both.
    """
    warehouse = Warehouse.at(spark, output_dir)
    lines = _rebuild_user_transactions(warehouse, source_dir, strict)
    return publishing.publish_cart_details(warehouse, lines, strict=strict)


def line_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview what the two transaction tables would reject, and the revenue affected.

    Nothing is written. Each table's line counts sum to the row count of carts_table.

    Returns one row per table and outcome, which is `accepted` or the reject reason.
    """
    lines, users, products = read_tables(spark, source_dir, CARTS, USERS, PRODUCTS)
    with_buyers = transactions.with_buyer_details(lines, users)
    with_products = transactions.enriched_lines(lines, products)
    return transactions.rejection_totals(with_buyers, USER_TRANSACTIONS).union(
        transactions.rejection_totals(with_products, ENRICHED_TRANSACTIONS)
    )


def _rebuild_user_transactions(
    warehouse: Warehouse, source_dir: str, strict: bool
) -> DataFrame:
    lines, users = read_tables(warehouse.spark, source_dir, CARTS, USERS)
    return publishing.publish_user_transactions(warehouse, lines, users, strict=strict)
