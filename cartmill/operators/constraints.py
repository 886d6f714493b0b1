"""Validate primary key and text length constraints, which Parquet does not enforce."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnull, length, when

from cartmill.errors import BadDataError, KeyViolationError
from cartmill.operators.names import Names
from cartmill.operators.skew import HotKeys
from cartmill.schemas import Table, text_limit

log = logging.getLogger(__name__)

REJECT_REASON = "reject_reason"
KeyCheck = Literal["warn", "fail"]


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns))


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key value with its `row_count` and `problem`."""
    violation = when(any_null(key), "null_key").when(col("row_count") > 1, "repeated")
    key_counts = rows.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.withColumn("problem", violation).where(col("problem").isNotNull())


def check_key(rows: DataFrame, table: Table, on_violation: KeyCheck) -> None:
    """Warn or fail if `rows` contains null or duplicate values of the table's primary key."""
    num_keys, num_rows = (
        key_violations(rows, table.key).agg(count("*"), F.sum("row_count")).first()
    )
    if num_keys:
        report_violations(table, num_keys, num_rows, on_violation)


def report_violations(
    table: Table, num_keys: int, rows: int, on_violation: KeyCheck
) -> None:
    """Log a table's key violations as a warning, or raise them as an error."""
    key = ", ".join(table.key)
    message = f"{table.name}: {num_keys} values of ({key}) are null or repeated, in {rows} rows"
    if on_violation != "warn":
        raise KeyViolationError(message)
    log.warning(message)


def reject_bad_keys(rows: DataFrame, key: Names | HotKeys) -> DataFrame:
    """Set `reject_reason` on rows with a null or duplicate key, including the first occurrence."""
    hot_keys = HotKeys.of(rows, key)
    reason = when(any_null(hot_keys.key), "null_key").when(
        col("_copies") > 1, "repeated_key"
    )
    return _with_key_counts(rows, hot_keys).select(
        *rows.columns, reason.alias(REJECT_REASON)
    )


def text_length_violation(columns: Iterable[str]) -> Column:
    """Return a reason such as `city_too_long` for the first column over its limit, or null."""
    return coalesce(
        *(when(length(name) > text_limit(name), f"{name}_too_long") for name in columns)
    )


def fail_on_any(invalid_rows: DataFrame, message: str) -> None:
    """Raise `BadDataError` with an example row if `invalid_rows` is not empty."""
    example = invalid_rows.first()
    if example is not None:
        raise BadDataError(f"{message}, such as {example.asDict()}")


def _with_key_counts(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the row count per key as `_copies`, using one shuffle that excludes hot-key rows."""
    key = hot_keys.key
    key_count = count("*").over(Window.partitionBy(*key))
    if not hot_keys.exist:
        return rows.withColumn("_copies", key_count)
    hot_df, other_df = hot_keys.split(rows)
    # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
    counts = broadcast(hot_df.groupBy(*key).agg(count("*").alias("_copies")))
    return other_df.withColumn("_copies", key_count).unionByName(
        hot_df.join(counts, key, "left")
    )
