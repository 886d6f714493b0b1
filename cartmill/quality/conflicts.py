"""Consistency checks for cart totals, duplicate records and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from cartmill.functions.money import cart_line_sum, money_sum, sum_or_zero
from cartmill.functions.structs import differing_fields
from cartmill.operators.dedup import keep_first, deduplicate_by_sort
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.schemas import MIN_PRODUCT_PRICE, MONEY_SUM, USERS
from cartmill.sources.records import flatten_users

_CATALOGUE_FIELDS = ("title", "category", "brand", "price")


def total_mismatches(raw_carts: DataFrame) -> DataFrame:
    """Return cart records whose stated total differs from the line sum, or where either is null."""
    carts = raw_carts.select(
        "seq",
        col("id").alias("cart_id"),
        col("total").alias("stated_total"),
        cart_line_sum().alias("line_sum"),
    ).withColumn("difference", (col("stated_total") - col("line_sum")).cast(MONEY_SUM))
    problem = (
        when(isnull("line_sum"), "incomplete")
        .when(isnull("stated_total"), "no_total")
        .otherwise("mismatch")
    )
    return carts.where(~col("difference").eqNullSafe(0)).select(
        "seq",
        "cart_id",
        problem.alias("problem"),
        "stated_total",
        "line_sum",
        "difference",
    )


def find_dedup_conflicts(raw_users: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return duplicates that conflict with the first record of their id, with the changed fields."""
    eligible_products = raw_products.where(col("price") > MIN_PRODUCT_PRICE)
    users = flatten_users(raw_users).withColumnRenamed("user_id", "id")
    return _diff_against_first_record(users, "users", USERS.value_columns).union(
        _diff_against_first_record(eligible_products, "products", _CATALOGUE_FIELDS)
    )


def price_differences(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return products sold above or below their list price, with the net revenue impact."""
    priced_lines = lines.dropna(subset=["product_id", "price"])
    per_price = deduplicate_by_sort(priced_lines).groupBy("product_id", "price")
    sales = per_price.agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    list_prices = products.select(
        "product_id", col("price").alias("list_price")
    ).dropna()
    price_diff = col("price") - col("list_price")
    return (
        join_lookup(sales, list_prices, HotKeys(priced_lines, "product_id"), "inner")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("lines").alias("priced_lines"),
            sum_or_zero(when(price_diff != 0, col("lines"))).alias("differing_lines"),
            count("*").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            money_sum(col("units") * price_diff).alias("revenue_gap"),
        )
        .where(col("differing_lines") > 0)
    )


def _diff_against_first_record(
    df: DataFrame, collection: str, fields: Sequence[str]
) -> DataFrame:
    # Wrap the id in a struct for a null-safe join key: null struct fields compare as equal.
    df = df.select(
        struct("id").alias("key"), "id", "seq", struct(*fields).alias("values")
    )
    first_records = keep_first(df, "key", "seq", records=count("*"))
    retained = first_records.where(col("records") > 1).select(
        "key", col("seq").alias("kept_seq"), col("values").alias("kept")
    )
    conflicts = join_lookup(df, retained, "key", "inner").where(
        col("values") != col("kept")
    )
    return conflicts.select(
        lit(collection).alias("collection"),
        "seq",
        "id",
        "kept_seq",
        differing_fields("values", "kept", fields).alias("changed"),
    )
