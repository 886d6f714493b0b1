"""Data quality reporting jobs. They do not write any tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartmill.quality import (
    accounts,
    conflicts,
    coverage,
    deliveries,
    integrity,
    profiles,
    source_health,
)
from cartmill.schemas import (
    BASE_TABLES,
    CARTS,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    USERS,
)
from cartmill.sources.required_keys import find_missing_keys
from cartmill.sources.tables import read_responses, read_table, read_tables


def key_violations(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """List every null or duplicate key in the base tables and the raw carts.

    Violations are logged as warnings; in strict mode any violation raises `KeyViolationError`.

    Returns one row per table and offending key, with its row count.
    """
    tables = (
        (table, read_table(spark, source_dir, table))
        for table in (*BASE_TABLES, RAW_CARTS)
    )
    return integrity.audit_keys(tables, "fail" if strict else "warn")


def declared_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strings and item counts that would overflow their database column types on insert.

    Returns one row per string that exceeds its column's length limit and per user whose total
    quantity overflows a 32-bit integer, with the `found` and `allowed` values.
    """
    users, products, lines = read_tables(spark, source_dir, USERS, PRODUCTS, CARTS)
    return (
        integrity.overlong_values(users, USERS)
        .union(integrity.overlong_values(products, PRODUCTS))
        .union(integrity.overflowing_item_counts(lines))
    )


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the user and product ids on cart lines that are missing from their parent tables.

    products_table intentionally excludes low-priced products, so a missing one that never sold
    above 50 is marked as `expected`. Returns one row per missing id, with line and cart counts.
    """
    return integrity.find_orphan_keys(
        *read_tables(spark, source_dir, CARTS, USERS, PRODUCTS)
    )


def registry_cart_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify users as registered buyers, registered users without carts or unregistered buyers.

    Returns one row per user in either raw collection, with record, cart and line counts.
    """
    return coverage.registry_coverage(
        *read_tables(spark, source_dir, RAW_USERS, RAW_CARTS)
    )


def untracked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """List sold products missing from the catalogue, so that its maintainers can add them.

    Returns one row per product: the name and category from its first cart line, its sales, and
    whether it `is_added` to the clean dataset because it sold above 50.
    """
    return coverage.find_untracked_products(
        *read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    )


def thumbnail_category_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how often the category in a thumbnail URL matches the catalogue category.

    The URL category is the fallback for products missing from the catalogue. Returns a confusion
    matrix for catalogued products: one row per category pair, with line and product counts.
    """
    return coverage.category_agreement(
        *read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    )


def price_filter_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how changing the price threshold from 50 would affect product detail coverage.

    Returns one row per threshold: the number of products with any price above it, and the covered
    and lost lines and revenue.
    """
    return coverage.threshold_impact(
        *read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    )


def cart_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List cart records whose stated total does not match the sum of their lines to the cent.

    Returns one row per such record. Its `problem` is `incomplete` if a line has no quantity or
    price, `no_total` if the stated total is null, and `mismatch` otherwise.
    """
    return conflicts.total_mismatches(read_table(spark, source_dir, RAW_CARTS))


def dedup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the user and product updates lost when deduplication keeps the first record per id.

    Returns one row per dropped record that is not an exact duplicate, with its `changed` fields.
    """
    return conflicts.find_dedup_conflicts(
        *read_tables(spark, source_dir, RAW_USERS, RAW_PRODUCTS)
    )


def cart_amendments(spark: SparkSession, source_dir: str) -> DataFrame:
    """List carts that were redelivered with a different buyer, total or lines.

    Trend reports use the first version received while merges use the latest version pulled, so
    these carts explain discrepancies between them. Returns one row per cart, with its `changed`
    fields and the change in its total.
    """
    return deliveries.amended_carts(read_table(spark, source_dir, RAW_CARTS))


def arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how many days late raw records arrive, to determine when daily metrics are final.

    Returns one row per collection and delay, with the cumulative share of records received.
    """
    return deliveries.summarize_arrival_delays(_raw_collections(spark, source_dir))


def daily_volume_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days on which a collection's record count is anomalously high or low.

    A pull can succeed and still be incomplete, which status codes do not reveal. Returns one row
    per collection and calendar day, compared with the same weekday in the previous four weeks.
    """
    return deliveries.check_daily_volumes(_raw_collections(spark, source_dir))


def cart_price_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products sold above or below their list price and measure the revenue impact.

    Returns one row per such product, aggregated over its distinct priced lines. Its `revenue_gap`
    is negative when discounts outweigh surcharges.
    """
    return conflicts.price_differences(*read_tables(spark, source_dir, CARTS, PRODUCTS))


def duplicate_account_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person or household, regardless of id.

    Two accounts are linked if they match on last name, postal code and either first name or street,
    ignoring case and surrounding whitespace. Returns one row per linked account, with its cluster.
    """
    return accounts.account_clusters(read_table(spark, source_dir, USERS))


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the base tables after a load: nulls, blanks, distinct values and maximum length.

    Returns one row per column. All counts are exact.
    """
    cells = (
        profiles.unpivot_to_cells(read_table(spark, source_dir, table), table)
        for table in BASE_TABLES
    )
    return profiles.profile_columns(reduce(DataFrame.union, cells))


def source_pull_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count failed API pulls and how many of them were recovered by a retry.

    A failure is recovered if the same URL returned HTTP 200 between 5 and 60 seconds later.
    Returns one row per collection and UTC day, marked `healthy` if all failures were recovered.
    """
    return source_health.pull_report(read_responses(spark, source_dir))


def repeated_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List responses that duplicate an earlier response from the same URL.

    The daily run loads their lines twice, and the derived tables then reject both copies. Returns
    one row per duplicate, with the first response that had the same body.
    """
    return source_health.find_duplicate_responses(read_responses(spark, source_dir))


def json_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the keys and JSON types of the API records to detect schema drift.

    The parsers silently turn a renamed or retyped field into nulls. Returns one row per collection,
    key and type: how many records have it or are missing the key, and when it was seen.
    """
    return source_health.profile_json_keys(read_responses(spark, source_dir))


def missing_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List keys the parsers expect, including nested ones, that are missing from response records.

    Returns one row per response and key. A `fatal` row aborts a daily refresh run with
    `require_keys` before anything is overwritten.
    """
    return find_missing_keys(read_responses(spark, source_dir))


def _raw_collections(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = {"users": RAW_USERS, "products": RAW_PRODUCTS, "carts": RAW_CARTS}
    return {
        name: read_table(spark, source_dir, table) for name, table in tables.items()
    }
