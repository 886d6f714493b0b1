"""Subtotals and grand totals using grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, grouping_id, lit

from cartmill.operators.dedup import merge_by_priority


def with_subtotals(
    df: DataFrame, levels: Sequence[Sequence[str]], *aggs: Column
) -> DataFrame:
    """Compute `aggs` for each grouping set in `levels`, plus a grand total, in one pass.

    The first set must list all grouping columns. The output column `level` is the number of columns
    a row is grouped by. Unlike rollup or cube, this returns a grand total even for empty input.
    """
    group_cols = list(levels[0])
    level = (len(group_cols) - bit_count(grouping_id())).alias("level")
    grouped = df.groupingSets([*levels, []], *group_cols).agg(level, *aggs)
    fallback_total = df.limit(0).agg(lit(0).alias("level"), *aggs)
    return merge_by_priority([grouped, fallback_total], ["level", *group_cols])
