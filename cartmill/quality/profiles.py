"""Column profiling for loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from cartmill.functions.money import sum_or_zero
from cartmill.functions.text import is_blank
from cartmill.schemas import COUNT, MONEY, TEXT, Table


def unpivot_to_cells(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell, holding a `text` or an integer `number` and a `weight` of 1.

    An all-null placeholder row with weight 0 is added so an empty table still reports its columns.
    """
    placeholder = df.sparkSession.range(1).select(lit(0).alias("weight"))
    weighted = df.withColumn("weight", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    return weighted.select(
        lit(table.name).alias("table_name"),
        inline(array(*map(_cell, table.schema))),
        "weight",
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts and its maximum length.

    Cells are aggregated by value first, so all columns share one shuffle and each distinct string
    is evaluated once.
    """
    column = ("table_name", "column_name")
    value_counts = cells.groupBy(*column, "text", "number").agg(
        F.sum("weight").alias("rows")
    )
    is_null = isnull("text") & isnull("number")
    return value_counts.groupBy(*column).agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(is_null, col("rows"))).alias("null_count"),
        sum_or_zero(when(is_blank("text"), col("rows"))).alias("blank_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
    )


def _cell(column: StructField) -> Column:
    value = col(column.name) * 100 if column.dataType == MONEY else col(column.name)
    text, number = (value, lit(None)) if column.dataType == TEXT else (lit(None), value)
    return struct(
        lit(column.name).alias("column_name"),
        text.cast(TEXT).alias("text"),
        number.cast(COUNT).alias("number"),
    )
