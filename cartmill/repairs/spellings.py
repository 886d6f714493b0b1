"""Detect spelling variants that split a city or category into separate groups in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower, min_by, struct

from cartmill.functions.text import strip
from cartmill.operators.joins import join_lookup
from cartmill.storage.scratch import materialize


def spelling_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` of each non-null `spelling` in a column, tagged with `column_name`."""
    spellings = df.select(
        lit(column).alias("column_name"), col(column).alias("spelling")
    )
    return (
        spellings.dropna().groupBy(spellings.columns).agg(count("*").alias("row_count"))
    )


def find_spelling_corrections(counts: DataFrame) -> DataFrame:
    """Map case and padding variants to their most frequent (`preferred`) spelling."""
    group_keys = ["column_name", "folded"]
    spellings = materialize(counts.withColumn("folded", lower(strip("spelling"))))
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    preferred = spellings.groupBy(group_keys).agg(most_frequent.alias("preferred"))
    return (
        join_lookup(spellings, preferred, group_keys, "inner")
        .where(col("spelling") != col("preferred"))
        .select("column_name", "spelling", "preferred", "row_count")
    )
