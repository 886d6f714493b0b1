"""Approximate distinct counts, quantiles and heavy hitters using sketches built per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
)
from pyspark.sql.types import BinaryType

from cartmill.functions.dates import utc_day
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.schemas import COUNT, DAY, ID, Table, record

DAILY_BUYERS = Table(
    "daily_buyer_sketches",
    record(pull_date=DAY, records=COUNT, buyers=BinaryType(), last_seq=ID),
    key=("pull_date",),
)

# 2^14 HyperLogLog registers use 16 KB with a 0.8% standard error, a sixth of the 5% tolerance.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many keys keeps the count error below 0.03% of all rows. A 0.45% threshold therefore
# reports every key with at least 0.5% of the rows and none with less than 0.4%.
_TRACKED_KEYS = 20_000
_HEAVY_HITTER_THRESHOLD = 0.0045
# Pre-aggregate per-task sketches into this many groups so that no single task merges them all.
_TASK_GROUPS = 256


def distinct_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact line counts and approximate buyer and cart counts per category, including null."""
    categorized = join_lookup(
        lines, products.select("product_id", "category"), "product_id"
    )
    sketches = categorized.groupBy("category", _task_group()).agg(
        count("*").alias("lines"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("buyers"),
        hll_sketch_agg("cart_id", _HLL_BITS).alias("carts"),
    )
    return sketches.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        _distinct_count(hll_union_agg("buyers")).alias("approx_buyers"),
        _distinct_count(hll_union_agg("carts")).alias("approx_carts"),
    )


def daily_buyer_sketches(raw_carts: DataFrame, stored_sketches: DataFrame) -> DataFrame:
    """Return `DAILY_BUYERS` rows for days with new cart records, merged with `stored_sketches`.

    A record is new if its `seq` exceeds that day's high-water mark, `last_seq`, or the day has none.
    """
    dated_carts = raw_carts.dropna(subset="user_id").withColumn(
        "pull_date", utc_day("fetched_at")
    )
    # Small enough to broadcast: one row per calendar day.
    high_water_marks = broadcast(stored_sketches.select("pull_date", "last_seq"))
    new_sketches = (
        dated_carts.join(high_water_marks, "pull_date", "left")
        .where(isnull("last_seq") | (col("seq") > col("last_seq")))
        .groupBy("pull_date")
        .agg(count("*"), hll_sketch_agg("user_id", _HLL_BITS), F.max("seq"), lit(True))
    )
    return (
        stored_sketches.withColumn("is_new", lit(False))
        .union(new_sketches)
        .groupBy("pull_date")
        .agg(
            F.sum("records").alias("records"),
            hll_union_agg("buyers").alias("buyers"),
            F.max("last_seq").alias("last_seq"),
            bool_or("is_new").alias("has_changed"),
        )
        .where("has_changed")
        .select(DAILY_BUYERS.columns)
    )


def rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and season-to-date distinct buyers from daily sketches."""
    date_window = Window.orderBy(unix_date("pull_date"))
    merged_sketch = hll_union_agg("buyers")
    return sketches.select(
        "pull_date",
        "records",
        _distinct_count(col("buyers")).alias("buyers_day"),
        _distinct_count(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "buyers_7_days"
        ),
        _distinct_count(merged_sketch.over(date_window)).alias("buyers_to_date"),
    )


def carts_with_city(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per cart with its `value`, number of `lines` and buyer's `city`, if any."""
    carts = (
        lines.dropna(subset="cart_id")
        .groupBy("cart_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("total_cart_value").alias("value"),
            count("*").alias("lines"),
        )
    )
    return join_lookup(
        carts, users.select("user_id", "city"), HotKeys(lines, "user_id")
    )


def cart_value_quantiles(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of non-null cart values per city."""
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        carts_with_city(lines, users)
        .dropna(subset="value")
        .groupBy("city")
        .agg(
            count("*").alias("carts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values with a frequency of at least 0.5% in each column. Only sketches are shuffled."""

    def summarize_column(column: str) -> Column:
        max_items = lit(_TRACKED_KEYS)
        return struct(
            lit(column).alias("column_name"),
            call_function("approx_top_k", col(column), max_items, max_items).alias(
                "frequent"
            ),
            count(column).alias("lines"),
        )

    sketches = df.groupBy(_task_group()).agg(
        array(*map(summarize_column, columns)).alias("columns")
    )
    total_lines = F.sum("lines").over(Window.partitionBy("column_name"))
    return (
        sketches.select(inline("columns"))
        .withColumn("total_lines", total_lines)
        .select(
            "column_name", "total_lines", inline("frequent").alias("key_value", "lines")
        )
        .dropna(subset="key_value")
        .groupBy("column_name", "key_value")
        .agg(
            F.sum("lines").alias("approx_lines"),
            F.max("total_lines").alias("total_lines"),
        )
        .where(col("approx_lines") >= col("total_lines") * _HEAVY_HITTER_THRESHOLD)
    )


def _task_group() -> Column:
    return (spark_partition_id() % _TASK_GROUPS).alias("task_group")


def _distinct_count(sketch: Column) -> Column:
    """Return an order-independent distinct count estimate from an HLL sketch.

    The estimate of an unmerged sketch depends on insertion order. A self-union removes that
    dependency, so duplicating or repartitioning rows cannot change the result.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
