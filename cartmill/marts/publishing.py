"""Overwrite each derived table in a warehouse, enforcing its key constraint.

The line-level tables reject null and duplicate keys row by row, so their keys stay unique as long
as the joined dimension table has no duplicate keys. Checking that is far cheaper than revalidating
the output. The summaries are small, so their keys are checked on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartmill.marts import summaries, transactions
from cartmill.operators.constraints import check_key
from cartmill.schemas import (
    CART_DETAILS,
    CATEGORY_SALES_SUMMARY,
    ENRICHED_TRANSACTIONS,
    PRODUCTS,
    USER_SUMMARIES,
    USER_TRANSACTIONS,
    USERS,
)
from cartmill.storage.warehouse import Warehouse


def publish_user_transactions(
    warehouse: Warehouse, lines: DataFrame, users: DataFrame, *, strict: bool = False
) -> DataFrame:
    check_key(users.dropna(subset=USERS.key), USERS, "fail")
    df = transactions.with_buyer_details(lines, users)
    return warehouse.replace(USER_TRANSACTIONS, df, strict=strict)


def publish_enriched_transactions(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame, *, strict: bool = False
) -> DataFrame:
    check_key(products.dropna(subset=PRODUCTS.key), PRODUCTS, "fail")
    df = transactions.enriched_lines(lines, products)
    return warehouse.replace(ENRICHED_TRANSACTIONS, df, strict=strict)


def publish_cart_details(
    warehouse: Warehouse, user_transactions: DataFrame, *, strict: bool = False
) -> DataFrame:
    df = transactions.build_cart_details(user_transactions)
    return warehouse.replace(CART_DETAILS, df, strict=strict)


def publish_user_summaries(
    warehouse: Warehouse, user_transactions: DataFrame, *, strict: bool = False
) -> DataFrame:
    df = summaries.summarize_users(user_transactions)
    return warehouse.replace(USER_SUMMARIES, df, strict=strict, key_check="fail")


def publish_category_summary(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame, *, strict: bool = False
) -> DataFrame:
    df = summaries.summarize_categories(lines, products)
    return warehouse.replace(
        CATEGORY_SALES_SUMMARY, df, strict=strict, key_check="fail"
    )
