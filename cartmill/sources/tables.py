"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, unix_millis, xxhash64
from pyspark.sql.types import ArrayType, DataType, StructType

from cartmill.errors import SchemaError
from cartmill.functions.text import file_stem
from cartmill.schemas import API_RESPONSES, Table
from cartmill.sources.responses import HTTP_OK
from cartmill.storage.folders import Folder
from cartmill.storage.warehouse import Warehouse

# Modulus for the path hash that breaks ties between files modified in the same millisecond.
_FILES_PER_MILLISECOND = 1_000_000


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read `<source_dir>/<name>.parquet`, falling back to the warehouse table in `source_dir`.

    Fails if a declared column is missing, since the Parquet reader would silently return nulls.
    """
    folder = Folder(spark, source_dir)
    parquet_path = resolve_parquet_path(folder, table)
    if not parquet_path.exists():
        return Warehouse(folder).read(table)
    inferred_df = spark.read.parquet(parquet_path.pattern)
    if inferred_df.schema == table.schema:
        return inferred_df
    require_columns(inferred_df.schema, table)
    return (
        spark.read.schema(table.schema)
        .parquet(parquet_path.pattern)
        .select(table.columns)
    )


def read_tables(
    spark: SparkSession, source_dir: str, *tables: Table
) -> list[DataFrame]:
    return [read_table(spark, source_dir, table) for table in tables]


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `api_responses` table, falling back to the JSON envelopes in `<source_dir>/raw`."""
    folder = Folder(spark, source_dir)
    if (
        not resolve_parquet_path(folder, API_RESPONSES).exists()
        and (folder / "raw").exists()
    ):
        return _read_envelope_files(folder / "raw")
    return read_table(spark, source_dir, API_RESPONSES)


def resolve_parquet_path(folder: Folder, table: Table) -> Folder:
    """Return the path to an input table's Parquet file or folder."""
    return folder / f"{table.name}.parquet"


def require_columns(actual_schema: StructType, table: Table) -> None:
    """Raise `SchemaError` if `actual_schema` lacks any table column, including nested fields."""
    actual_paths = set(_leaf_paths(actual_schema))
    missing = [path for path in _leaf_paths(table.schema) if path not in actual_paths]
    if missing:
        raise SchemaError(f"{table.name} lacks the columns {', '.join(missing)}")


def _read_envelope_files(folder: Folder) -> DataFrame:
    """Read each file, such as `users.json` or `carts.page-2.json`, as one successful response.

    The file name determines the collection, and the modification time determines arrival order.
    """
    modified_at = col("_metadata.file_modification_time")
    tiebreaker = pmod(xxhash64("_metadata.file_path"), lit(_FILES_PER_MILLISECOND))
    return folder.spark.read.text(folder.pattern, wholetext=True).select(
        (unix_millis(modified_at) * _FILES_PER_MILLISECOND + tiebreaker).alias(
            "response_id"
        ),
        concat(lit("/"), file_stem("_metadata.file_name")).alias("url"),
        modified_at.alias("fetched_at"),
        lit(HTTP_OK).alias("status_code"),
        col("value").alias("body"),
    )


def _leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, path)
    else:
        yield path[1:]
