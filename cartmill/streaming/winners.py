"""Streaming aggregations that deduplicate records by key, and the totals derived from them.

Totals cannot be a chained streaming aggregation, since replacing a record must retract its
contribution. They are updated incrementally from changes to the deduplicated table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, coalesce, count, isnull, lit

from cartmill.functions.dates import utc_hour
from cartmill.functions.money import money_sum
from cartmill.operators.dedup import merge_by_priority, keep_first
from cartmill.schemas import (
    COUNT,
    FLAG,
    ID,
    INSTANT,
    INT,
    MONEY,
    MONEY_SUM,
    USERS,
    Table,
    record,
)
from cartmill.sources.records import flatten_users, line_count, get_latest_cart_records

FIRST_CARTS = Table(
    "first_cart_records",
    record(
        cart_id=ID,
        seq=ID,
        user_id=ID,
        total=MONEY,
        fetched_at=INSTANT,
        line_count=INT,
        deliveries=COUNT,
    ),
    key=("cart_id",),
)
LIVE_USERS = replace(USERS.extended(is_stub=FLAG), name="live_users")
LATEST_CARTS = Table(
    "newest_cart_records",
    record(id=ID, user_id=ID, total=MONEY, items=COUNT),
    key=("id",),
)
USER_SPEND = Table(
    "user_spend",
    record(user_id=ID, carts=COUNT, total_spend=MONEY_SUM, total_items=COUNT),
    key=("user_id",),
)
HOURLY_CARTS = Table(
    "hourly_cart_records",
    record(hour_start=INSTANT, id=ID, total=MONEY, line_count=INT),
    key=("hour_start", "id"),
)
HOURLY_SALES = Table(
    "hourly_sales",
    record(hour_start=INSTANT, carts=COUNT, lines=COUNT, sales=MONEY_SUM),
    key=("hour_start",),
)


def get_first_carts(raw_carts: DataFrame) -> DataFrame:
    """Return each cart's record with the lowest `seq`, plus its record count as `deliveries`."""
    records = _extract_cart_headers(raw_carts).withColumnRenamed("id", "cart_id")
    return keep_first(records, "cart_id", "seq", deliveries=count("*"))


def build_live_users(raw_users: DataFrame, raw_carts: DataFrame) -> DataFrame:
    """Return each user's first registry record, or a stub for users seen only in carts so far."""
    registered_users = (
        flatten_users(raw_users).drop("fetched_at").dropna(subset="user_id")
    )
    users = merge_by_priority(
        [registered_users, raw_carts.select("user_id").dropna()], "user_id", "seq"
    )
    return users.withColumn("is_stub", isnull("seq"))


def get_latest_carts(raw_carts: DataFrame) -> DataFrame:
    """Return the user id, total and item count from each cart's latest record."""
    zero = lit(0).cast(COUNT)
    item_count = aggregate(
        array_compact("products.quantity"), zero, lambda acc, x: acc + x
    )
    return get_latest_cart_records(
        raw_carts, "user_id", "total", coalesce(item_count, zero).alias("items")
    )


def spend_per_user(carts: DataFrame) -> DataFrame:
    """Aggregate `LATEST_CARTS` rows into their contribution to `USER_SPEND`."""
    return (
        carts.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("carts"),
            money_sum("total").alias("total_spend"),
            F.sum("items").alias("total_items"),
        )
    )


def deduplicate_carts_by_hour(raw_carts: DataFrame) -> DataFrame:
    """Return the first record for each cart and UTC fetch hour."""
    records = _extract_cart_headers(raw_carts).withColumn(
        "hour_start", utc_hour("fetched_at")
    )
    return keep_first(
        records.select(*HOURLY_CARTS.columns, "seq"), HOURLY_CARTS.key, "seq"
    )


def sales_per_hour(carts: DataFrame) -> DataFrame:
    """Aggregate `HOURLY_CARTS` rows into their contribution to `HOURLY_SALES`."""
    return carts.groupBy("hour_start").agg(
        count("*").alias("carts"),
        F.sum("line_count").alias("lines"),
        money_sum("total").alias("sales"),
    )


def _extract_cart_headers(raw_carts: DataFrame) -> DataFrame:
    return (
        raw_carts.dropna(subset="id")
        .withColumn("line_count", line_count())
        .drop("products")
    )
