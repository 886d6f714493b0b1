"""Integrity checks for primary key violations, column overflows and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from cartmill.operators.constraints import KeyCheck, key_violations, report_violations
from cartmill.operators.joins import join_lookup
from cartmill.schemas import CARTS, COUNT, ID, MIN_PRODUCT_PRICE, Table, text_limit
from cartmill.storage.scratch import materialize

_INT_MAX = 2**31 - 1


def audit_keys(
    tables: Iterable[tuple[Table, DataFrame]], on_violation: KeyCheck
) -> DataFrame:
    """Return the null and duplicate keys in `tables`, warning or failing per `on_violation`."""
    tables = list(tables)
    violations = materialize(
        reduce(DataFrame.union, (_table_key_violations(*pair) for pair in tables))
    )
    tables_by_name = {table.name: table for table, _ in tables}
    violation_counts = violations.groupBy("table_name").agg(
        count("*"), F.sum("row_count")
    )
    for name, key_count, row_count in sorted(violation_counts.collect()):
        report_violations(tables_by_name[name], key_count, row_count, on_violation)
    return violations


def overlong_values(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per string value that exceeds its column's length limit."""
    (key,) = table.key
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            length(name).cast(COUNT).alias("found"),
            lit(text_limit(name)).cast(COUNT).alias("allowed"),
        )
        for name in table.text_columns
    )
    value_lengths = df.dropna(subset=key).select(
        lit(table.name).alias("table_name"),
        col(key).alias("row_id"),
        inline(array(*length_structs)),
    )
    return value_lengths.where(col("found") > col("allowed"))


def overflowing_item_counts(lines: DataFrame) -> DataFrame:
    """Return one row per user whose total quantity overflows a 32-bit integer."""
    totals = (
        lines.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.sum("quantity").alias("found"))
    )
    return totals.where(~col("found").between(-_INT_MAX - 1, _INT_MAX)).select(
        lit(CARTS.name).alias("table_name"),
        col("user_id").alias("row_id"),
        lit("quantity").alias("column_name"),
        "found",
        lit(_INT_MAX).cast(COUNT).alias("allowed"),
    )


def find_orphan_keys(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the foreign keys on cart lines that are missing from their parent table.

    A product that never sold above the price threshold is `expected` to be missing.
    """
    never_above_threshold = count_if(col("price") > MIN_PRODUCT_PRICE) == 0
    return _missing_ids(lines, users, "user_id", lit(False)).union(
        _missing_ids(lines, products, "product_id", never_above_threshold)
    )


def _table_key_violations(table: Table, df: DataFrame) -> DataFrame:
    first_key, second_key, *_ = *map(col, table.key), lit(None)
    return key_violations(df, table.key).select(
        lit(table.name).alias("table_name"),
        first_key.alias("key_1"),
        second_key.cast(ID).alias("key_2"),
        "row_count",
        "problem",
    )


def _missing_ids(
    lines: DataFrame, parent: DataFrame, key: str, is_expected: Column
) -> DataFrame:
    unmatched = join_lookup(
        lines.dropna(subset=key), parent.select(key), key, "left_anti"
    )
    grouped = unmatched.groupBy(
        lit(key).alias("column_name"), col(key).alias("missing_id")
    )
    return grouped.agg(
        count("*").alias("lines"),
        count_distinct("cart_id").alias("carts"),
        is_expected.alias("expected"),
    )
