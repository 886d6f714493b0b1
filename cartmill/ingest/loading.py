"""Load steps for parsed collections, clean files and base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.errors import BadDataError
from cartmill.schemas import CARTS, CLEAN_CSV_LINES, PRODUCTS, USERS, Table
from cartmill.sources.csv_records import parse_csv_files, parse_csv_records
from cartmill.sources.responses import ApiCollection, parse_records
from cartmill.sources.tables import resolve_parquet_path, read_table
from cartmill.storage.csv_files import read_csv, write_csv
from cartmill.storage.folders import Folder
from cartmill.storage.warehouse import Warehouse

_CLEAN_ZONE = "clean_data"
_DATASETS = {USERS.name: "users", PRODUCTS.name: "products", CARTS.name: "carts"}


def clean_folder(table: Table) -> str:
    """Return the path of a base table's clean CSV files, relative to the lake root."""
    return f"{_CLEAN_ZONE}/{_DATASETS[table.name]}"


def store_collection(
    warehouse: Warehouse,
    responses: DataFrame,
    collection: ApiCollection,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse a collection's responses into its table and quarantine the invalid ones.

    In strict mode, fail without publishing if any response is invalid or the source has no records.
    """
    records = parse_records(responses, collection)
    if strict and records.isEmpty():
        raise BadDataError(f"the source holds no {collection.name}")
    return warehouse.replace(collection.parsed, records, strict=strict)


def write_clean_files(lake: Folder, table: Table, df: DataFrame) -> None:
    """Overwrite the clean CSV files staged for loading into `table`."""
    write_csv(df.select(table.columns), lake / _CLEAN_ZONE, _DATASETS[table.name])


def read_clean_files(
    lake: Folder, table: Table, *, keep_empty_text: bool = False
) -> DataFrame:
    return read_csv(
        lake / clean_folder(table), table.schema, keep_empty_text=keep_empty_text
    )


def read_pending_records(
    spark: SparkSession, source_dir: str, table: Table
) -> DataFrame:
    """Read a base table's records from `clean_csv_lines`, or its clean files if that is missing."""
    source = Folder(spark, source_dir)
    csv_dir = source / clean_folder(table)
    if csv_dir.exists() and not resolve_parquet_path(source, CLEAN_CSV_LINES).exists():
        return parse_csv_files(csv_dir, table)
    csv_lines = read_table(spark, source_dir, CLEAN_CSV_LINES)
    return parse_csv_records(csv_lines, clean_folder(table), table)


def load_base_table(
    warehouse: Warehouse, table: Table, df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Overwrite a base table. Null and duplicate keys are loaded with a warning."""
    return warehouse.replace(table, df, strict=strict, key_check="warn")
