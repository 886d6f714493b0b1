"""Deduplicate rows, either by key with an explicit ordering or across all columns.

Partial aggregation reduces rows before the shuffle, so hot keys cost no more than other keys. Null
is treated as a regular key value, and the ordering must be unique within each key. Deduplication by
key is an aggregation, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from cartmill.operators.names import Names, as_list
from cartmill.operators.skew import HotKeys


def keep_first(df: DataFrame, key: Names, order: Names, **aggs: Column) -> DataFrame:
    """Return the first row per key by `order`, with any `aggs` computed over all the key's rows."""
    return _select_row_per_key(df, as_list(key), as_list(order), min_by, aggs)


def keep_last(df: DataFrame, key: Names, order: Names, **aggs: Column) -> DataFrame:
    """Return the last row per key by `order`, with any `aggs` computed over all the key's rows."""
    return _select_row_per_key(df, as_list(key), as_list(order), max_by, aggs)


def merge_by_priority(
    sources: Sequence[DataFrame], key: Names, order: Names = ()
) -> DataFrame:
    """Return the first row per key by `order`, taken from the first source containing that key.

    Columns missing from a source are null. Values from different rows are never combined.
    """
    combined = sources[0].withColumn("_source", lit(0))
    for priority, source in enumerate(sources[1:], start=1):
        fallback = source.withColumn("_source", lit(priority))
        combined = combined.unionByName(fallback, allowMissingColumns=True)
    return keep_first(combined, key, ["_source", *as_list(order)]).drop("_source")


def deduplicate_by_sort(df: DataFrame, leading: Names = ()) -> DataFrame:
    """Compute `df.distinct()` by sorting, which is faster than hashing when duplicates are rare.

    Sorts by the `leading` columns first so a subsequent join on them can reuse the sort order.
    """
    columns = list(dict.fromkeys([*as_list(leading), *df.columns]))
    row_number = F.row_number().over(Window.partitionBy(columns).orderBy(columns[0]))
    return df.withColumn("_copy", row_number).where(col("_copy") == 1).drop("_copy")


def distinct_partitioned_by(df: DataFrame, key: Names) -> DataFrame:
    """Return distinct rows partitioned by `key`, so grouping by it avoids a second shuffle.

    If any key is hot, rows are partitioned by all columns instead and the grouping still shuffles.
    """
    if not HotKeys(df, key).exist:
        df = df.repartition(*as_list(key))
    return deduplicate_by_sort(df)


def _select_row_per_key(
    df: DataFrame,
    key: list[str],
    order: list[str],
    selector: Callable[[Column, Column], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    if len(order) == 1:
        # Per-column aggregation keeps numeric types in a hash aggregate and allows column pruning.
        value_exprs = [
            selector(col(name), col(order[0])).alias(name) for name in value_cols
        ]
        return df.groupBy(*key).agg(*value_exprs, *agg_exprs)
    row_expr = selector(struct(*value_cols), struct(*order)).alias("_row")
    return df.groupBy(*key).agg(row_expr, *agg_exprs).select(*key, "_row.*", *aggs)
