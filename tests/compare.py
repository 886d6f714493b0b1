"""Helpers to compare rows regardless of order and compute expected results with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from tests.shop import INPUT_TABLES


def records(result):
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples."""
    return [tuple(record.values()) for record in records(result)]


def assert_rows_equal(result, expected):
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, side)) for side in (rows(result), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def run_sql(sql, source_dir):
    """Run a DuckDB query over the input tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_row(row):
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
