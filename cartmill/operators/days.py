"""Fill date gaps in daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from cartmill.operators.names import Names, as_list


def fill_missing_days(
    df: DataFrame, date_col: str, group: Names = (), until: Column | None = None
) -> DataFrame:
    """Zero-fill missing dates from each group's first date through its last, or through `until`.

    `df` must have one row per group and date, so a window partition has at most one row per day.
    """
    group = as_list(group)
    end = date_add(date_col if until is None else until, 1)
    next_date = coalesce(
        lead(date_col).over(Window.partitionBy(*group).orderBy(date_col)), end
    )
    metrics = (name for name in df.columns if name not in (*group, date_col))
    return (
        df.withColumn("_span", datediff(next_date, date_col))
        .withColumn("_idle", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *group,
            date_add(date_col, "_idle").alias(date_col),
            *(
                when(col("_idle") == 0, col(name)).otherwise(0).alias(name)
                for name in metrics
            ),
        )
    )
