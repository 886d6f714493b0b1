"""Cart lines partitioned by pull date, with backfill for late-arriving records.

Collects and windows here operate on one row per calendar day, regardless of cart volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, count, count_if, desc, xxhash64

from cartmill.functions.dates import utc_day, utc_midnight
from cartmill.functions.money import line_revenue, money_sum
from cartmill.operators.joins import join_lookup
from cartmill.schemas import CARTS, DAY, FLAG, ID, INT
from cartmill.session import empty_dataframe
from cartmill.sources.records import explode_cart_lines, line_count
from cartmill.storage.folders import Folder
from cartmill.storage.scratch import materialize, materialized

_DAILY_LINES = CARTS.extended(seq=ID, line_pos=INT, is_late=FLAG, pull_date=DAY)


def with_lateness(raw_carts: DataFrame, table_dir: Folder) -> DataFrame:
    """Add `pull_date` and an `is_late` flag for records that arrived after their day closed.

    A day closes when the first record of any later day arrives. This is computed from each day's
    minimum `seq` across incoming and stored records, avoiding the global sort of a running maximum.
    """
    records = raw_carts.withColumn("pull_date", utc_day("fetched_at"))
    later_days = Window.orderBy(desc("pull_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closed_at = F.min(F.min("seq")).over(later_days).alias("closed_at")
    arrivals = records.select("pull_date", "seq").union(
        read_days(table_dir).select("pull_date", "seq")
    )
    daily_cutoffs = arrivals.groupBy("pull_date").agg(closed_at)
    is_late = (col("seq") > col("closed_at")).eqNullSafe(True)
    joined = join_lookup(records, materialize(daily_cutoffs), "pull_date", "inner")
    return joined.select(*records.columns, is_late.alias("is_late"))


def load_new_days(records: DataFrame, table_dir: Folder) -> None:
    """Write the day partitions that do not exist yet, excluding late records."""
    partition_exists = col("pull_date").isin(_distinct_pull_dates(read_days(table_dir)))
    _overwrite_day_partitions(
        _to_daily_lines(records.where(~partition_exists & ~col("is_late"))), table_dir
    )


def repair_days(records: DataFrame, table_dir: Folder) -> None:
    """Backfill missing records, rewriting only the affected day partitions.

    `records` may be the full history or an incremental batch. Row-level comparison runs only for
    days whose checksum differs from that of the stored partition.
    """
    records, lines = records.where(line_count() > 0), read_days(table_dir)
    stored = lines.where(col("line_pos") == 0)
    mismatched_days = [day for day, *_ in _checksums(records) - _checksums(stored)]
    if not mismatched_days:
        return
    is_mismatched = col("pull_date").isin(mismatched_days)
    # Late records are usually recent, and a timestamp lower bound lets the scan skip old files.
    candidates = records.where(
        is_mismatched & (col("fetched_at") >= utc_midnight(min(mismatched_days)))
    )
    with materialized(
        _to_daily_lines(candidates.join(stored.where(is_mismatched), "seq", "anti"))
    ) as missing:
        if affected_days := _distinct_pull_dates(missing):
            _overwrite_day_partitions(
                lines.where(col("pull_date").isin(affected_days)).union(missing),
                table_dir,
            )


def read_days(table_dir: Folder) -> DataFrame:
    if not table_dir.names():
        return empty_dataframe(table_dir.spark, _DAILY_LINES.schema)
    return table_dir.spark.read.schema(_DAILY_LINES.schema).parquet(table_dir.pattern)


def day_totals(daily_lines: DataFrame) -> DataFrame:
    """Return the line count, late line count and revenue per day."""
    return daily_lines.groupBy("pull_date").agg(
        count("*").alias("lines"),
        count_if("is_late").alias("late_lines"),
        bool_or("is_late").alias("rewritten"),
        money_sum(line_revenue()).alias("revenue"),
    )


def _distinct_pull_dates(lines: DataFrame) -> list[date]:
    return [row.pull_date for row in lines.select("pull_date").distinct().collect()]


def _checksums(records: DataFrame) -> set[tuple[date, int, int]]:
    checksums = records.groupBy("pull_date").agg(count("*"), bit_xor(xxhash64("seq")))
    return set(map(tuple, checksums.collect()))


def _to_daily_lines(records: DataFrame) -> DataFrame:
    return explode_cart_lines(records).select(_DAILY_LINES.columns)


def _overwrite_day_partitions(lines: DataFrame, table_dir: Folder) -> None:
    # Records arrive roughly in time order, so each task writes few partitions without a shuffle.
    with table_dir.staging() as staging_dir:
        lines.write.partitionBy("pull_date").parquet(staging_dir.path)
