"""Type 2 slowly changing dimension (SCD) history for user addresses and product prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from cartmill.operators.dedup import keep_last
from cartmill.operators.ordered import OrderedRows
from cartmill.operators.skew import HotKeys
from cartmill.schemas import FLAG, ID, INSTANT, INT, MONEY, TEXT, Table, record
from cartmill.sources.records import flatten_products, flatten_users

_PERIOD = {"valid_from": INSTANT, "valid_to": INSTANT, "is_current": FLAG}
ADDRESS_HISTORY = Table(
    "user_address_history",
    record(
        user_id=ID, version=INT, street=TEXT, city=TEXT, postal_code=TEXT, **_PERIOD
    ),
    key=("user_id", "version"),
)
PRICE_HISTORY = Table(
    "product_price_history",
    record(product_id=ID, version=INT, price=MONEY, **_PERIOD),
    key=("product_id", "version"),
)


def address_periods(raw_users: DataFrame) -> DataFrame:
    """Return one row per user and contiguous period at the same address."""
    return validity_periods(
        flatten_users(raw_users), "user_id", ["street", "city", "postal_code"]
    )


def price_periods(raw_products: DataFrame) -> DataFrame:
    """Return one row per product and contiguous period at the same price, ignoring null prices."""
    priced = flatten_products(raw_products).dropna(subset="price")
    return validity_periods(priced, "product_id", ["price"])


def validity_periods(
    records: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive records with equal `tracked_columns` into validity periods.

    Records are ordered by `fetched_at`. For equal timestamps, only the highest `seq` is kept.
    """
    states = records.dropna(subset=key).select(
        key,
        "seq",
        col("fetched_at").alias("valid_from"),
        struct(*tracked_columns).alias("state"),
    )
    deduplicated = keep_last(states, [key, "valid_from"], "seq").drop("seq")
    periods = (
        OrderedRows.of(deduplicated, "valid_from", HotKeys(states, key))
        .previous(earlier_state=col("state"))
        .where(~col("state").eqNullSafe(col("earlier_state")))
        .running_sum(version=lit(1))
        .following(valid_to=col("valid_from"))
    )
    return periods.rows.select(
        key,
        col("version").cast(INT),
        "state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
