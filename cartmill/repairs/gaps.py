"""Backfill missing values from other sources, recording the provenance of each row."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    when,
)

from cartmill.operators.as_of import join_as_of
from cartmill.operators.dedup import merge_by_priority, keep_first, keep_last
from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.schemas import TEXT, USERS
from cartmill.sources.records import (
    buyer_ids,
    explode_cart_lines,
    first_titled_lines,
    flatten_products,
    flatten_users,
    not_in_catalogue,
)

BACKFILLED_USERS = USERS.extended(source=TEXT)


def brands_from_titles(raw_products: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Match each product found only in carts to the longest catalogue brand prefixing its title.

    Titles are exploded into word prefixes, up to the maximum word count of any brand. This allows
    an equi-join, whereas `startswith` would compare each title with every brand.
    """
    brands = raw_products.where(col("brand") != "").select("brand").distinct()
    (max_brand_words,) = brands.agg(F.max(size(split("brand", " ")))).first()
    products = materialize_lookup(
        not_in_catalogue(first_titled_lines(raw_carts), raw_products)
    )
    word_limit = least(size(split("title", " ")), lit(max_brand_words or 1))
    prefixes = products.withColumn(
        "words", explode(sequence(lit(1), word_limit))
    ).withColumn("opening", lower(expr("substring_index(title, ' ', words)")))
    matches = join_lookup(
        prefixes, brands.withColumn("opening", lower("brand")), "opening"
    )
    negated_length = coalesce(-length("brand"), lit(0)).alias("minus_length")
    candidates = matches.select("product_id", "title", "brand", negated_length)
    return keep_first(candidates, "product_id", ["minus_length", "brand"]).select(
        "product_id",
        col("title").alias("name"),
        coalesce("brand", "title").alias("brand"),
        isnotnull("brand").alias("recovered"),
    )


def prices_at_pull_time(raw_carts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Join cart lines to catalogue prices as of fetch time, using them to fill missing prices."""
    price_history = flatten_products(raw_products).dropna(
        subset=["product_id", "price"]
    )
    prices = keep_last(price_history, ["product_id", "fetched_at"], "seq")
    lines = join_as_of(
        explode_cart_lines(
            raw_carts.select("seq", "id", "fetched_at", "products"), ["price"]
        ),
        prices.withColumnRenamed("price", "catalogue_price"),
        key="product_id",
        time="fetched_at",
        value="catalogue_price",
    )
    price_source = (
        when(isnotnull("price"), "line")
        .when(isnotnull("catalogue_price"), "catalogue")
        .otherwise("none")
    )
    return lines.select(
        "seq",
        "line_pos",
        "cart_id",
        "product_id",
        "catalogue_price",
        coalesce("price", "catalogue_price").alias("price"),
        price_source.alias("price_source"),
    )


def backfill_users_from_history(
    raw_users: DataFrame, raw_carts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return this season's users, sourced from `registry`, else `history`, else an empty `stub`."""
    registered = flatten_users(raw_users).withColumn("source", lit("registry"))
    has_details = reduce(operator.or_, map(isnotnull, USERS.value_columns))
    buyers = buyer_ids(raw_carts).dropna().join(history, "user_id", "left")
    backfilled = buyers.withColumn(
        "source", when(has_details, "history").otherwise("stub")
    )
    users = merge_by_priority(
        [registered.dropna(subset="user_id"), backfilled], "user_id", "seq"
    )
    return users.select(BACKFILLED_USERS.columns)
