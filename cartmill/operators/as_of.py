"""As-of joins for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lead

from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.operators.ordered import OrderedRows
from cartmill.operators.skew import HotKeys

SHORT_HISTORY_THRESHOLD = 32


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Join each fact to the `value` of its key's latest version at or before the fact's `time`.

    `versions` must have one row per key and time, with a non-null value. Keys with short histories
    use a range join. Longer histories are merged with their facts in time order, which avoids
    O(facts * versions) comparisons.
    """
    versions = materialize_lookup(versions.select(key, time, value))
    counts = versions.groupBy(key).count()
    long_keys = materialize_lookup(
        counts.where(col("count") > SHORT_HISTORY_THRESHOLD).select(key)
    )
    if long_keys.isEmpty():
        return _as_of_by_range_join(facts, versions, key, time)

    sides = [(df, HotKeys(df, key)) for df in (facts, versions)]
    short_dfs = (
        join_lookup(df, long_keys, hot_keys, "left_anti") for df, hot_keys in sides
    )
    long_dfs = (
        join_lookup(df, long_keys, hot_keys, "left_semi") for df, hot_keys in sides
    )
    return _as_of_by_range_join(*short_dfs, key, time).unionByName(
        _as_of_by_merge(*long_dfs, key, time, value)
    )


def _as_of_by_range_join(
    facts: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    valid_to = lead(time).over(Window.partitionBy(key).orderBy(time))
    periods = versions.withColumn("_until", valid_to).withColumnRenamed(time, "_since")
    not_expired = isnull("_until") | (col(time) < col("_until"))
    in_period = (col("_since") <= col(time)) & not_expired
    return join_lookup(facts, periods, key, condition=in_period).drop(
        "_since", "_until"
    )


def _as_of_by_merge(
    facts: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    fact_times = facts.select(key, time).dropna().distinct()
    timeline = versions.unionByName(fact_times, allowMissingColumns=True)
    # Versions sort before facts with the same timestamp, so the forward fill includes exact matches.
    ordered = OrderedRows.of(
        timeline.withColumn("_asks", isnull(value)), [time, "_asks"], key
    )
    filled = ordered.previous(_held=col(value)).rows.where("_asks")
    return join_lookup(
        facts, filled.select(key, time, col("_held").alias(value)), [key, time]
    )
