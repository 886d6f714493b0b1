"""Tables with one row per cart line. Lines that violate a constraint get a `reject_reason`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnull, lit, when

from cartmill.functions.money import line_revenue, money_sum
from cartmill.operators.constraints import (
    REJECT_REASON,
    text_length_violation,
    reject_bad_keys,
)
from cartmill.operators.joins import join_grouped, join_lookup
from cartmill.schemas import (
    CART_DETAILS,
    ENRICHED_TRANSACTIONS,
    PRODUCTS,
    USER_TRANSACTIONS,
    USERS,
    Table,
)


def with_buyer_details(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Join each line to its buyer's details. Lines with no match in `users` are rejected."""
    buyers = users.withColumns(
        {"_known": lit(True), "_fault": text_length_violation(USERS.text_columns)}
    )
    key = USER_TRANSACTIONS.key
    joined = join_grouped(lines, buyers, "user_id", group=key, step=reject_bad_keys)
    reason = coalesce(REJECT_REASON, when(isnull("_known"), "unknown_user"), "_fault")
    return joined.select(*USER_TRANSACTIONS.columns, reason.alias(REJECT_REASON))


def enriched_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the enriched_transactions rows. Unmatched lines are kept with null product details."""
    details = _rename_product_columns(
        products.withColumn("_fault", text_length_violation(PRODUCTS.text_columns))
    )
    key = ENRICHED_TRANSACTIONS.key
    joined = join_grouped(lines, details, "product_id", group=key, step=reject_bad_keys)
    reason = coalesce(REJECT_REASON, "_fault")
    return _fill_missing_prices(joined).select(
        *ENRICHED_TRANSACTIONS.columns, reason.alias(REJECT_REASON)
    )


def with_product_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each line as in `enriched_lines`, but without key or length validation."""
    return _fill_missing_prices(
        join_lookup(lines, _rename_product_columns(products), "product_id")
    )


def build_cart_details(user_transactions: DataFrame) -> DataFrame:
    """Build the cart_details rows. The key is narrower, so a line billed to two users is rejected."""
    return reject_bad_keys(
        user_transactions.select(CART_DETAILS.columns), CART_DETAILS.key
    )


def rejection_totals(validated_lines: DataFrame, table: Table) -> DataFrame:
    """Aggregate `lines` and `revenue` by `outcome`, which is a reject reason or `accepted`."""
    outcome = coalesce(REJECT_REASON, lit("accepted")).alias("outcome")
    return validated_lines.groupBy(lit(table.name).alias("table_name"), outcome).agg(
        count("*").alias("lines"), money_sum(line_revenue()).alias("revenue")
    )


def _rename_product_columns(products: DataFrame) -> DataFrame:
    return products.withColumnsRenamed({"name": "product_name", "price": "_list_price"})


def _fill_missing_prices(lines: DataFrame) -> DataFrame:
    """Fill null line prices with the product's list price."""
    return lines.withColumn("price", coalesce("price", "_list_price")).drop(
        "_list_price"
    )
