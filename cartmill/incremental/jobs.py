"""Jobs that incrementally update stored tables.

Merges target the table in `output_dir`. On the first run, the target is seeded from the table in
`source_dir`, which is never modified. The latest record for an id is chosen by fetch time, with
ties broken by arrival order. Records with a null id are not merged.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartmill.incremental import history, late_days, merges
from cartmill.incremental.category_totals import CategorySummary
from cartmill.incremental.live_warehouse import LiveWarehouse
from cartmill.ingest.datasets import products_dataset
from cartmill.schemas import (
    CARTS,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    TEXT,
    USERS,
    Table,
)
from cartmill.sources.tables import read_table, read_tables
from cartmill.storage.scratch import resolve_output_folder
from cartmill.storage.warehouse import Warehouse


def upsert_users_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically upsert the latest user records and all new buyers into users_table.

    Unlike a full refresh, this retains users missing from the input, and a cart never nulls out an
    existing user. Returns the table with each row marked `inserted`, `updated` or `unchanged`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    raw_dfs = read_tables(spark, source_dir, RAW_USERS, RAW_CARTS)
    merged = merges.merge_users(_read_target(warehouse, source_dir, USERS), *raw_dfs)
    return warehouse.replace(USERS.extended(change=TEXT), merged, key_check="fail")


def upsert_products_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically upsert each product's latest record with a non-null price into products_table.

    Products whose price has dropped to 50 or less are deleted. Returns the table with each row
    marked `inserted`, `updated` or `unchanged`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    raw_products = read_table(spark, source_dir, RAW_PRODUCTS)
    merged = merges.merge_products(
        _read_target(warehouse, source_dir, PRODUCTS), raw_products
    )
    return warehouse.replace(PRODUCTS.extended(change=TEXT), merged, key_check="fail")


def merge_cart_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically merge new and updated carts into carts_table.

    An incoming cart's latest record replaces all of its stored lines, so an emptied cart is
    deleted. Returns the table with each line marked `inserted`, `replaced` or `kept`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    raw_carts = read_table(spark, source_dir, RAW_CARTS)
    merged = merges.merge_carts(_read_target(warehouse, source_dir, CARTS), raw_carts)
    return warehouse.replace(CARTS.extended(change=TEXT), merged)


def incremental_warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Refresh all eight tables, recomputing only the rows affected by the raw records.

    Tables are stored under `live` in the output folder. Records are applied in `batches` in arrival
    order; replayed records and records older than the stored row are ignored. Returns each table's
    row counts before and after, and the number of rows added and removed.
    """
    warehouse = LiveWarehouse(
        Warehouse(resolve_output_folder(spark, output_dir) / "live")
    )
    warehouse.start(*read_tables(spark, source_dir, USERS, PRODUCTS, CARTS))
    before = warehouse.snapshot()
    raw_dfs = read_tables(spark, source_dir, RAW_USERS, RAW_PRODUCTS, RAW_CARTS)
    for batch in zip(
        *(_split_into_batches(records, batches) for records in raw_dfs), strict=True
    ):
        warehouse.apply(*batch)
    return warehouse.changes_since(before)


def product_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview a full refresh of products_table from the raw tables, without writing.

    Returns one row per product that would be `added`, `removed` or `changed` in category or price,
    with the old and new values.
    """
    stored, *raw_dfs = read_tables(spark, source_dir, PRODUCTS, RAW_PRODUCTS, RAW_CARTS)
    return merges.product_changes(stored, products_dataset(*raw_dfs))


def incremental_category_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored category summary from the incoming carts.

    The first run initializes the summary from carts_table. Every run then subtracts each incoming
    cart's previous contribution and adds its latest lines, so reruns are idempotent.

    Returns the summary, which matches a full recomputation from the merged lines.
    """
    lines, products, raw_carts = read_tables(
        spark, source_dir, CARTS, PRODUCTS, RAW_CARTS
    )
    summary = CategorySummary(Warehouse.at(spark, output_dir), products)
    summary.start_from(lines)
    summary.apply(raw_carts)
    return summary.read()


def user_address_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 user address history, so past sales can be attributed to an address.

    Returns the table: one row per contiguous period at an address, numbered by `version`. Each
    period ends when the next begins; the latest is open-ended and flagged `is_current`.
    """
    periods = history.address_periods(read_table(spark, source_dir, RAW_USERS))
    return Warehouse.at(spark, output_dir).replace(history.ADDRESS_HISTORY, periods)


def product_price_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 price history; products_table stores only one price per product.

    Returns the table: one row per contiguous period at a price, as in `user_address_history`.
    """
    periods = history.price_periods(read_table(spark, source_dir, RAW_PRODUCTS))
    return Warehouse.at(spark, output_dir).replace(history.PRICE_HISTORY, periods)


def reload_late_days(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cart lines partitioned by pull date, then backfill only partitions with late records.

    A record is late if it arrives after a record with a later pull date. The resulting
    daily_cart_lines table matches a single full load, and subsequent runs write only partitions
    with new lines. Returns line counts and revenue for each stored day.
    """
    table_dir = resolve_output_folder(spark, output_dir) / "daily_cart_lines"
    records = late_days.with_lateness(
        read_table(spark, source_dir, RAW_CARTS), table_dir
    )
    late_days.load_new_days(records, table_dir)
    late_days.repair_days(records, table_dir)
    return late_days.day_totals(late_days.read_days(table_dir))


def _read_target(warehouse: Warehouse, source_dir: str, table: Table) -> DataFrame:
    if warehouse.has(table):
        return warehouse.read(table)
    return read_table(warehouse.spark, source_dir, table)


def _split_into_batches(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the records into `num_batches` equal-width ranges of `seq`."""
    min_seq, max_seq = (
        seq or 0 for seq in records.agg(F.min("seq"), F.max("seq")).first()
    )
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        records.where(col("seq").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
