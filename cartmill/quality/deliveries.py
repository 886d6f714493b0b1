"""Delivery checks for raw records: amended carts, late-arriving data and volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lit,
    max_by,
    min_by,
    percentile,
    sqrt,
    struct,
    weekday,
    when,
)

from cartmill.functions.dates import utc_day
from cartmill.functions.money import ratio
from cartmill.functions.structs import differing_fields
from cartmill.operators.days import fill_missing_days
from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.operators.ordered import OrderedRows
from cartmill.schemas import MONEY_SUM
from cartmill.sources.records import RECENCY_ORDER, line_items

_CART_CONTENT = ("user_id", "total", "products")
# A day's baseline comes from the same weekday in the preceding weeks. An anomaly must exceed both
# the relative threshold and the deviation threshold, measured in Poisson standard deviations.
_WEEKS_COMPARED = 4
_ANOMALY_RELATIVE_THRESHOLD = 0.25
_ANOMALY_DEVIATION_THRESHOLD = 4


def amended_carts(raw_carts: DataFrame) -> DataFrame:
    """Return carts whose latest record differs from the first received, with the changed fields."""
    carts = raw_carts.dropna(subset="id").withColumn("products", line_items())
    # Duplicate carts are rare, so find their ids first to avoid shuffling every other cart's lines.
    duplicate_ids = materialize_lookup(
        carts.groupBy("id").count().where(col("count") > 1).select("id")
    )
    content = struct("seq", *_CART_CONTENT)
    versions = (
        join_lookup(carts, duplicate_ids, "id", "left_semi")
        .groupBy(col("id").alias("cart_id"))
        .agg(
            count("*").alias("deliveries"),
            min_by(content, "seq").alias("first"),
            max_by(content, struct(*RECENCY_ORDER)).alias("newest"),
        )
    )
    return versions.select(
        "cart_id",
        "deliveries",
        col("first.seq").alias("first_seq"),
        col("newest.seq").alias("newest_seq"),
        differing_fields("first", "newest", _CART_CONTENT).alias("changed"),
        (col("newest.total") - col("first.total"))
        .cast(MONEY_SUM)
        .alias("total_change"),
    ).where(col("changed") != "")


def summarize_arrival_delays(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Count records by collection and days late, with the cumulative share that has arrived.

    Lateness is the number of days from a record's pull date to the latest pull date seen so far.
    """
    arrivals = OrderedRows.of(_union_pull_dates(collections), "seq", "collection")
    counts = (
        arrivals.running_max(newest_date=col("pull_date"))
        .rows.groupBy(
            "collection", datediff("newest_date", "pull_date").alias("days_late")
        )
        .agg(count("*").alias("records"))
    )
    # Window partitions stay small: one row per distinct delay.
    window = Window.partitionBy("collection")
    running_total = F.sum("records").over(window.orderBy("days_late"))
    return counts.withColumn(
        "share_arrived", ratio(running_total, F.sum("records").over(window))
    )


def check_daily_volumes(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return `records`, the `expected` count and an `is_unusual` flag per collection and day.

    The baseline is a median, so one outlier does not distort the following weeks. The first day is
    excluded from it because the initial load contains all history. Missing days are filled up to
    the latest date across all collections, so one that stops delivering data is flagged.
    """
    counts = _union_pull_dates(collections).groupBy("collection", "pull_date").count()
    last_day = F.max("pull_date").over(Window.partitionBy())
    volumes = fill_missing_days(
        counts.withColumnRenamed("count", "records"),
        "pull_date",
        "collection",
        until=last_day,
    )
    first_day = F.min("pull_date").over(Window.partitionBy("collection"))
    volumes = volumes.withColumn(
        "guide", when(col("pull_date") > first_day, col("records"))
    )
    weekday_window = Window.partitionBy("collection", weekday("pull_date")).orderBy(
        "pull_date"
    )
    expected = percentile("guide", 0.5).over(
        weekday_window.rowsBetween(-_WEEKS_COMPARED, -1)
    )
    tolerance = greatest(
        expected * _ANOMALY_RELATIVE_THRESHOLD,
        sqrt(expected + 1) * _ANOMALY_DEVIATION_THRESHOLD,
    )
    is_unusual = (F.abs(col("records") - expected) > tolerance).eqNullSafe(True)
    return volumes.withColumns({"expected": expected, "is_unusual": is_unusual}).drop(
        "guide"
    )


def _union_pull_dates(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `collection`, `seq` and `pull_date` of every record across all collections."""
    pull_date = utc_day("fetched_at").alias("pull_date")
    pull_date_dfs = (
        df.select(lit(name).alias("collection"), "seq", pull_date)
        for name, df in collections.items()
    )
    return reduce(DataFrame.union, pull_date_dfs)
