"""Tests that tables and files are replaced atomically and previous versions are retained."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from cartmill.errors import BadDataError, KeyViolationError, SchemaError, StorageError
from cartmill.operators.constraints import reject_bad_keys
from cartmill.schemas import ID, INT, MONEY, RAW_USERS, TEXT, Table, record
from cartmill.session import session_settings
from cartmill.sources.tables import read_table
from cartmill.storage.csv_files import read_csv, write_csv
from cartmill.storage.folders import Folder
from cartmill.storage.scratch import materialize, materialized, resolve_output_folder
from cartmill.storage.warehouse import Warehouse, conform_to_schema
from tests.compare import assert_rows_equal
from tests.odd_shop import TEXTS
from tests.shop import create_df, raw_user

NOTES = Table("notes", record(id=ID, text=TEXT), key=("id",))


@pytest.fixture
def notes(spark):
    return lambda *values: create_df(spark, NOTES, values)


def inject_failure(df):
    return df.withColumn("text", raise_error(lit("lost on purpose")).cast(TEXT))


def test_replace_overwrites_rows_and_preserves_existing_reader_snapshots(
    warehouse, notes
):
    snapshot = warehouse.replace(NOTES, notes((1, "old"), (2, "old")))
    warehouse.replace(NOTES, notes((2, "new")))
    assert_rows_equal(warehouse.read(NOTES), [(2, "new")])
    assert_rows_equal(snapshot, [(1, "old"), (2, "old")])


def test_failed_write_or_validation_leaves_table_unchanged(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "old")))
    duplicates = notes((2, "a"), (2, "b"))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(NOTES, inject_failure(duplicates))
    with pytest.raises(KeyViolationError):
        warehouse.replace(NOTES, duplicates, key_check="fail")
    with pytest.raises(BadDataError):
        warehouse.replace(NOTES, reject_bad_keys(duplicates, NOTES.key), strict=True)
    assert_rows_equal(warehouse.read(NOTES), [(1, "old")])


def test_quarantine_stores_rejected_rows_and_is_replaced_with_table(warehouse, notes):
    stored = warehouse.replace(NOTES, reject_bad_keys(notes((None, "a")), NOTES.key))
    assert_rows_equal(stored, [])
    assert_rows_equal(warehouse.rejected(NOTES), [(None, "a", "null_key")])
    warehouse.replace(NOTES, reject_bad_keys(notes((1, "a")), NOTES.key))
    assert_rows_equal(warehouse.rejected(NOTES), [])


def test_append_is_idempotent_per_version(warehouse, notes):
    for version in (1, 2, 2, 1, 10):
        warehouse.append(NOTES, notes((version, "a")), version)
    assert_rows_equal(warehouse.read(NOTES), [(1, "a"), (2, "a"), (10, "a")])


def test_reading_a_missing_table_fails(warehouse):
    with pytest.raises(StorageError, match="no table notes"):
        warehouse.read(NOTES)


def test_output_is_readable_as_source_when_path_contains_glob_characters(
    spark, tmp_path, notes
):
    folder = str(tmp_path / "shop [1] {a,b}")
    Warehouse.at(spark, folder).replace(NOTES, notes((1, "a")))
    assert_rows_equal(read_table(spark, folder, NOTES), [(1, "a")])


def test_read_fails_on_missing_nested_column(spark, tmp_path):
    users = create_df(spark, RAW_USERS, [raw_user(1, 1)])
    without_city = users.withColumn("address", col("address").dropFields("city"))
    without_city.write.parquet(str(tmp_path / "raw_users.parquet"))
    with pytest.raises(SchemaError, match="address.city"):
        read_table(spark, str(tmp_path), RAW_USERS)


def test_read_ignores_extra_columns_and_column_order(spark, tmp_path, notes):
    with_extra_column = notes((1, "a")).select("text", lit(0).alias("extra"), "id")
    with_extra_column.write.parquet(str(tmp_path / "notes.parquet"))
    assert_rows_equal(read_table(spark, str(tmp_path), NOTES), [(1, "a")])


def test_conform_to_schema_rounds_amounts_and_raises_on_overflow(spark):
    table = Table("sales", record(items=INT, total=MONEY))
    sales = create_df(
        spark, "total decimal(20,3), items bigint", [(Decimal("1.005"), 7)]
    )
    assert_rows_equal(conform_to_schema(sales, table), [(7, Decimal("1.01"))])
    with pytest.raises(ArithmeticException):
        conform_to_schema(
            sales.withColumn("items", col("items") * 2**31), table
        ).collect()


def test_csv_round_trip_preserves_edge_case_strings(spark, output, notes):
    texts = [
        *TEXTS,
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '\\"',
        "a\0b",
        "\ufeffa",
        "y" * 100_000,
    ]
    folder = Folder(spark, output)
    write_csv(notes(*enumerate(texts), (None, None)), folder, "notes")
    expected = [*enumerate(texts), (None, None)]
    assert_rows_equal(
        read_csv(folder / "notes", NOTES.schema, keep_empty_text=True), expected
    )
    assert_rows_equal(
        read_csv(folder / "notes", NOTES.schema), [(n, t or None) for n, t in expected]
    )


def test_csv_read_fails_on_header_mismatch(spark, output, notes):
    folder = Folder(spark, output)
    write_csv(notes((1, "a")).toDF("id", "title"), folder, "notes")
    with pytest.raises(Py4JJavaError):
        read_csv(folder / "notes", NOTES.schema).collect()


def test_csv_overwrite_is_atomic_and_archives_previous_files(spark, output, notes):
    folder = Folder(spark, output)
    write_csv(notes((1, "old")), folder, "notes")
    write_csv(notes((2, "new")), folder, "notes")
    with pytest.raises(SparkRuntimeException):
        write_csv(inject_failure(notes((3, "lost"))), folder, "notes")
    assert_rows_equal(read_csv(folder / "notes", NOTES.schema), [(2, "new")])
    assert [
        "old" in file.read_text() for file in output.glob("_replaced/*/notes/*.csv")
    ] == [True]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, notes):
    (file,) = materialize(notes((1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_table_is_deleted_on_context_exit(notes):
    with materialized(notes((1, "a"))) as stored:
        (file,) = (Path(urlparse(uri).path) for uri in stored.inputFiles())
        assert file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=context), None)


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(spark, settings):
        assert settings.items() <= spark.conf.getAll.items()
        raise KeyError
    assert spark.conf.getAll == original_conf
