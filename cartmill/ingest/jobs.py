"""Jobs that ingest API data into the lake and the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartmill.ingest import datasets, landing, loading
from cartmill.schemas import (
    CARTS,
    MIN_PRODUCT_PRICE,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    USERS,
    Table,
)
from cartmill.sources.records import explode_cart_lines, flatten_users
from cartmill.sources.responses import (
    CARTS_COLLECTION,
    PRODUCTS_COLLECTION,
    USERS_COLLECTION,
    ApiCollection,
    to_raw_collection,
)
from cartmill.sources.tables import read_responses, read_table, read_tables
from cartmill.storage.scratch import resolve_output_folder
from cartmill.storage.warehouse import Warehouse


def land_raw_collections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Land valid responses as raw JSON, named after their URLs, and quarantine the rest.

    A response is valid if its status is 200 and its body is a single well-formed JSON value.
    Storing raw responses lets downstream steps be rerun without calling the API again. A rerun
    overwrites the landed data. In strict mode, any invalid response fails the job and nothing is
    landed.

    Returns one row per response, with its outcome, raw key and record count.
    """
    lake = resolve_output_folder(spark, output_dir)
    landing.land(read_responses(spark, source_dir), lake, strict=strict)
    return landing.read_log(lake).drop("stored_at")


def read_users_json(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the users responses into flat records; a value of the wrong JSON type becomes null.

    The records are stored as parsed_users. A response that failed, is not JSON or has no `users`
    array is quarantined. In strict mode, such a response or a source with no users fails the job.

    Returns one row per record, identified by its response and its position in that response.
    """
    records = _parse(spark, source_dir, output_dir, USERS_COLLECTION, strict)
    return flatten_users(to_raw_collection(records)).select("seq.*", *USERS.columns)


def read_products_json(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the catalogue responses into records, rounding prices from their exact decimal text.

    The records are stored as parsed_products, regardless of price. Type mismatches, invalid
    responses and strict mode are handled as in `read_users_json`.

    Returns one row per record, identified by its response and its position in that response.
    """
    records = _parse(spark, source_dir, output_dir, PRODUCTS_COLLECTION, strict)
    return records.withColumnRenamed("id", "product_id").drop("fetched_at")


def read_carts_json(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the carts responses into cart lines with their positions.

    The carts are stored, still nested, as parsed_carts. Type mismatches, invalid responses and
    strict mode are handled as in `read_users_json`.

    Returns one row per line; an empty cart yields one row with a null `line_pos`.
    """
    fields = ("title", "thumbnail", "quantity", "price")
    records = _parse(spark, source_dir, output_dir, CARTS_COLLECTION, strict)
    return explode_cart_lines(records, fields, keep_empty=True).select(
        "response_id",
        col("record_pos").alias("cart_pos"),
        "line_pos",
        "cart_id",
        "user_id",
        "total_cart_value",
        "product_id",
        *fields,
    )


def build_users_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean users files: one row per registered user or buyer.

    Each user's first registry record is kept, without merging fields from duplicates. Buyers
    missing from the registry get an id-only stub row so that joins do not drop their sales.

    Returns the rows as read back from clean_data/users.
    """
    users = datasets.users_dataset(
        *read_tables(spark, source_dir, RAW_USERS, RAW_CARTS)
    )
    return _write_clean(spark, output_dir, USERS, users)


def stub_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the buyers with id-only rows in the users dataset, for follow-up with the registry.

    Returns one row per unregistered buyer, with a cart record count and first and last fetch times.
    """
    return datasets.unregistered_buyers(
        *read_tables(spark, source_dir, RAW_USERS, RAW_CARTS)
    )


def build_products_dataset(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    min_price: float = MIN_PRODUCT_PRICE,
) -> DataFrame:
    """Write the clean products files: products priced above 50, from the catalogue or the carts.

    Keeps each product's first catalogue record priced above `min_price`, falling back to its first
    qualifying cart line as in `products_seen_in_carts`. In strict mode, a thumbnail URL that is
    too short to contain a category fails the job.

    Returns the rows as read back from clean_data/products.
    """
    raw_products, raw_carts = read_tables(spark, source_dir, RAW_PRODUCTS, RAW_CARTS)
    if strict:
        datasets.require_thumbnail_categories(raw_carts)
    products = datasets.products_dataset(raw_products, raw_carts, min_price)
    return _write_clean(spark, output_dir, PRODUCTS, products)


def products_seen_in_carts(
    spark: SparkSession, source_dir: str, *, min_price: float = MIN_PRODUCT_PRICE
) -> DataFrame:
    """Derive products from cart lines only, as a fallback for missing catalogue records.

    Cart lines have no brand, so the stripped title is used as both name and brand. The category is
    parsed from the thumbnail URL.

    Returns one row per product id, from its first line priced above `min_price`.
    """
    raw_carts = read_table(spark, source_dir, RAW_CARTS)
    return datasets.extract_products_from_carts(raw_carts, min_price).select(
        PRODUCTS.columns
    )


def build_cart_lines_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean cart files: one row per line, including the cart's id, user and total.

    All ingested lines are kept unchanged; validation is left to downstream steps.

    Returns the rows as read back from clean_data/carts.
    """
    lines = datasets.cart_lines_dataset(read_table(spark, source_dir, RAW_CARTS))
    return _write_clean(spark, output_dir, CARTS, lines)


def load_users_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite users_table with the clean CSV records, quarantining malformed ones.

    The schema is explicit rather than inferred, so postal codes keep their leading zeros and a city
    named NA is not read as null. Null and duplicate ids are loaded with a warning.

    Returns the loaded table.
    """
    return _load(spark, source_dir, output_dir, USERS, strict)


def load_products_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite products_table with the clean CSV records, quarantining malformed ones.

    Prices are rounded to cents from their exact decimal text. Null and duplicate ids are loaded
    with a warning.

    Returns the loaded table.
    """
    return _load(spark, source_dir, output_dir, PRODUCTS, strict)


def load_carts_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite carts_table with the clean CSV records, quarantining malformed ones.

    Amounts are rounded to cents from their exact decimal text. Lines with a null or duplicate
    (cart, product) key are loaded with a warning.

    Returns the loaded table.
    """
    return _load(spark, source_dir, output_dir, CARTS, strict)


def _parse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    collection: ApiCollection,
    strict: bool,
) -> DataFrame:
    responses = read_responses(spark, source_dir)
    warehouse = Warehouse.at(spark, output_dir)
    return loading.store_collection(warehouse, responses, collection, strict=strict)


def _write_clean(
    spark: SparkSession, output_dir: str | None, table: Table, df: DataFrame
) -> DataFrame:
    lake = resolve_output_folder(spark, output_dir)
    loading.write_clean_files(lake, table, df)
    return loading.read_clean_files(lake, table, keep_empty_text=True)


def _load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    table: Table,
    strict: bool,
) -> DataFrame:
    records = loading.read_pending_records(spark, source_dir, table)
    return loading.load_base_table(
        Warehouse.at(spark, output_dir), table, records, strict=strict
    )
