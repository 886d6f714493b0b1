"""Streaming jobs. Each returns its output table once the query has stopped.

Rerunning a job with the same `output_dir` resumes from its checkpoint without loss or duplicates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartmill.incremental.totals import add_to_totals
from cartmill.incremental.upserts import KeyedTable
from cartmill.marts.summaries import (
    LINE_AGGREGATES,
    compute_category_metrics,
    aggregate_lines_by_category,
)
from cartmill.schemas import (
    API_RESPONSES,
    PRODUCTS,
    RAW_CARTS,
    RAW_USERS,
    TEXT,
    Table,
    record,
)
from cartmill.sources.records import explode_cart_lines
from cartmill.sources.tables import read_table
from cartmill.streaming import late_details, lines, winners
from cartmill.streaming.feed import AVAILABLE_NOW, StreamRunner, TriggerConfig

LIVE_CATEGORY_TOTALS = Table(
    "live_category_totals", record(category=TEXT, **LINE_AGGREGATES), key=("category",)
)


def stream_cart_json_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest cart API responses as cart lines, quarantining invalid responses.

    Values are parsed as in `read_carts_json`. Returns ingested_cart_lines: one row per line, keyed
    by response id, cart position in the response and line position in the cart.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    return runner.append(
        lines.INGESTED_LINES, runner.read(API_RESPONSES), lines.ingested_lines
    )


def stream_enriched_transactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich incoming cart lines with product details, using the list price as a fallback.

    products_table is reloaded for each micro-batch, so a refresh takes effect without a restart.
    Returns enriched_cart_lines: one row per line of every record, with none rejected.
    """

    def enrich(raw_carts: DataFrame) -> DataFrame:
        return lines.enrich_cart_lines(
            raw_carts, read_table(spark, source_dir, PRODUCTS)
        )

    runner = StreamRunner(spark, source_dir, output_dir, pace)
    return runner.append(lines.ENRICHED_LINES, runner.read(RAW_CARTS), enrich)


def stream_dedup_carts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate carts, keeping the record with the lowest `seq` even if it arrives late.

    Returns first_cart_records: one row per cart, with its record count in `deliveries`.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    return runner.upsert(
        winners.FIRST_CARTS, winners.get_first_carts(runner.read(RAW_CARTS))
    )


def stream_users_gapfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a users table from the registry and cart streams, regardless of arrival order.

    A buyer has an id-only row flagged `is_stub` until their first registry record arrives. Returns
    live_users: one row per user.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    users = winners.build_live_users(runner.read(RAW_USERS), runner.read(RAW_CARTS))
    return runner.upsert(winners.LIVE_USERS, users)


def stream_category_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the category sales summary by adding each micro-batch to the running totals.

    Lines are not deduplicated. Returns one row per category, as in `category_sales_summary`.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    totals = KeyedTable(runner.warehouse, LIVE_CATEGORY_TOTALS)

    def update_totals(raw_carts: DataFrame, version: int) -> None:
        batch_totals = aggregate_lines_by_category(
            explode_cart_lines(raw_carts), read_table(spark, source_dir, PRODUCTS)
        )
        add_to_totals(totals, batch_totals, version)

    runner.once_per_batch(LIVE_CATEGORY_TOTALS, runner.read(RAW_CARTS), update_totals)
    return compute_category_metrics(totals.read())


def stream_user_spend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each buyer's spend as carts are created, updated or reassigned to another user.

    Only a cart's most recently fetched record counts; earlier contributions are retracted.
    Returns user_spend: one row per user who still has a cart.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    carts = winners.get_latest_carts(runner.read(RAW_CARTS))
    return runner.total(
        winners.LATEST_CARTS, carts, winners.USER_SPEND, winners.spend_per_user
    )


def stream_hourly_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sales totals by UTC fetch hour, updating past hours when late data arrives.

    A cart counts once per hour in which it was fetched, using that hour's first record. Returns
    hourly_sales: one row per hour that has carts.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    carts = winners.deduplicate_carts_by_hour(runner.read(RAW_CARTS))
    return runner.total(
        winners.HOURLY_CARTS, carts, winners.HOURLY_SALES, winners.sales_per_hour
    )


def stream_late_user_details(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each cart to its buyer's registry records from the next 7 days, in any arrival order.

    Users often register or move just after buying, so their sales can be backfilled with the newer
    details. Returns late_user_details: one row per matched pair, with the delay between the two.
    """
    runner = StreamRunner(spark, source_dir, output_dir, pace)
    records = late_details.union_buyer_records(
        runner.read(RAW_CARTS), runner.read(RAW_USERS)
    )
    write_batch = partial(late_details.store_batch, runner.warehouse)
    runner.once_per_batch(late_details.LATE_DETAILS, records, write_batch)
    return runner.appended(late_details.LATE_DETAILS)
