"""Trend reports: daily sales, cohort retention and season-over-season comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from cartmill.functions.dates import week_start
from cartmill.functions.money import line_revenue, money_sum, ratio, sum_or_zero
from cartmill.operators.days import fill_missing_days
from cartmill.operators.dedup import merge_by_priority, keep_first, deduplicate_by_sort
from cartmill.operators.joins import join_lookup
from cartmill.reports.facts import dated_carts, stored_cart_ids
from cartmill.schemas import MONEY_SUM
from cartmill.sources.records import (
    explode_cart_lines,
    get_first_cart_records,
    flatten_products,
    flatten_users,
    line_items,
)


def daily_sales(raw_carts: DataFrame) -> DataFrame:
    """Aggregate carts, buyers and sales by day, with rolling seven-day and season-to-date sales.

    The unpartitioned windows process only one row per calendar day, regardless of cart volume.
    """
    daily_totals = (
        dated_carts(raw_carts)
        .groupBy("pull_date")
        .agg(
            count("*").alias("carts"),
            count_distinct("user_id").alias("buyers"),
            money_sum("total").alias("sales"),
        )
    )
    date_window = Window.orderBy("pull_date")
    return fill_missing_days(daily_totals, "pull_date").withColumns(
        {
            "sales_7_days": F.sum("sales").over(date_window.rowsBetween(-6, 0)),
            "season_to_date": F.sum("sales").over(date_window),
        }
    )


def retention_cohorts(raw_carts: DataFrame) -> DataFrame:
    """Compute weekly active buyers, retention and sales for each first-purchase-week cohort."""
    buyer_weeks = (
        dated_carts(raw_carts)
        .dropna(subset="user_id")
        .groupBy("user_id", week_start(col("pull_date")).alias("week"))
        .agg(F.sum("total").alias("sales"))
    )
    # In both windows, each partition has at most one row per week.
    cohort_activity = buyer_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_size = F.max(count("*")).over(Window.partitionBy("cohort_week"))
    return cohort_activity.groupBy("cohort_week", weeks_since).agg(
        cohort_size.alias("cohort_size"),
        count("*").alias("active_buyers"),
        ratio(count("*"), cohort_size).alias("retention"),
        money_sum("sales").alias("sales"),
    )


def category_growth(
    lines: DataFrame, products: DataFrame, raw_carts: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Compare lines and revenue per category across seasons, preferring current categories."""
    first_records = get_first_cart_records(raw_carts, line_items().alias("products"))
    new_lines = explode_cart_lines(
        first_records.join(stored_cart_ids(lines), "id", "left_anti")
    )

    def aggregate_by_product(season_lines: DataFrame, season: str) -> DataFrame:
        return season_lines.groupBy("product_id").agg(
            count("*").alias(f"lines_{season}"),
            F.sum(line_revenue()).alias(f"revenue_{season}"),
        )

    catalogue = (
        flatten_products(raw_products).select("product_id", "category", "seq").dropna()
    )
    categories = merge_by_priority(
        [catalogue, products.select("product_id", "category")], "product_id", "seq"
    )
    prior = col("revenue_before")
    current = col("revenue_now")
    return (
        aggregate_by_product(deduplicate_by_sort(lines), "before")
        .unionByName(aggregate_by_product(new_lines, "now"), allowMissingColumns=True)
        .join(categories, "product_id", "left")
        .groupBy("category")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("lines_before", "lines_now")),
            *(
                money_sum(name).alias(name)
                for name in ("revenue_before", "revenue_now")
            ),
        )
        .withColumn(
            "growth", when(prior > 0, ratio((current - prior).cast(MONEY_SUM), prior))
        )
    )


def buyer_turnover(
    lines: DataFrame, users: DataFrame, raw_carts: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Count returning, new and lapsed buyers per city, relative to last season."""
    cart_records = raw_carts.select("id", "user_id").dropna()
    new_carts = join_lookup(cart_records, stored_cart_ids(lines), "id", "left_anti")
    buyers = (
        lines.select("user_id", lit(False).alias("is_new"))
        .union(new_carts.select("user_id", lit(True)))
        .dropna()
        .groupBy("user_id")
        .agg(bool_or(~col("is_new")).alias("before"), bool_or("is_new").alias("now"))
    )
    registered = keep_first(flatten_users(raw_users), "user_id", "seq")
    new_cities = registered.select("user_id", col("city").alias("new_city"))
    old_cities = users.select("user_id", col("city").alias("old_city"))
    was_active = col("before")
    is_active = col("now")
    return (
        buyers.join(new_cities, "user_id", "left")
        .join(old_cities, "user_id", "left")
        .groupBy(coalesce("new_city", "old_city").alias("city"))
        .agg(
            count_if(was_active & is_active).alias("returning_buyers"),
            count_if(~was_active).alias("new_buyers"),
            count_if(~is_active).alias("lapsed_buyers"),
        )
    )
