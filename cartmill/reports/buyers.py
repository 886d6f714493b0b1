"""Buyer reports: spend, location, demographics and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    unix_date,
    when,
)

from cartmill.functions.money import exact_mean, money_sum, sum_or_zero
from cartmill.operators.as_of import join_as_of
from cartmill.operators.dedup import keep_last
from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import count_below
from cartmill.operators.subtotals import with_subtotals
from cartmill.reports.facts import (
    buyer_totals,
    dated_carts,
    distinct_lines,
    cart_totals,
)
from cartmill.schemas import INT, MONEY, MONEY_SUM, TEXT
from cartmill.sources.records import (
    RECENCY_ORDER,
    get_first_cart_records,
    flatten_users,
)
from cartmill.storage.scratch import materialize

_UNKNOWN = "unknown"
_PLAUSIBLE_AGES = (1, 120)
_TOP_SCORE = 5


def season_totals(lines: DataFrame) -> DataFrame:
    """Return one row with the season's carts, buyers, sales, items and mean cart value."""
    return cart_totals(distinct_lines(lines)).agg(
        count("*").alias("carts"),
        count_distinct("user_id").alias("buyers"),
        money_sum("value").alias("total_sales"),
        sum_or_zero("items").alias("total_items"),
        exact_mean(F.sum("value"), count("value")).cast(MONEY).alias("mean_cart_value"),
    )


def spend_by_city(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate buyers, carts, spend and items by city, grouping unknown cities under null."""
    return (
        buyer_totals(distinct_lines(lines))
        .join(users, "user_id", "left")
        .groupBy("city")
        .agg(
            count("*").alias("buyers"),
            F.sum("carts").alias("carts"),
            money_sum("total_spend").alias("total_spend"),
            F.sum("total_items").alias("total_items"),
        )
    )


def sales_by_city_as_of_pull(raw_carts: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Aggregate buyers, carts and sales by the buyer's city as of each cart's fetch time."""
    registry = (
        flatten_users(raw_users)
        .select("user_id", *RECENCY_ORDER, "city")
        .dropna(subset="user_id")
    )
    # Wrap the city in a struct so that a null city also supersedes the previous value.
    city_history = registry.withColumn("home", struct("city")).drop("city")
    city_history = keep_last(city_history, ["user_id", "fetched_at"], "seq")
    carts = materialize(
        get_first_cart_records(raw_carts, "user_id", "total", "fetched_at")
    )
    return (
        join_as_of(carts, city_history, key="user_id", time="fetched_at", value="home")
        .groupBy("home.city")
        .agg(
            count_distinct("user_id").alias("buyers"),
            count("*").alias("carts"),
            money_sum("total").alias("sales"),
        )
    )


def ranked_spend(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return each buyer's totals and rank by descending spend; ties share a rank."""
    user_details = users.select("user_id", "first_name", "city")
    buyers = materialize(
        user_details.join(buyer_totals(distinct_lines(lines)), "user_id", "right")
    )
    with_sort_key = buyers.withColumn("minus_spend", -col("total_spend"))
    ranks = count_below(with_sort_key, "minus_spend").select(
        "minus_spend", (col("below") + 1).alias("spend_rank")
    )
    return join_lookup(with_sort_key, ranks, "minus_spend", "inner").drop("minus_spend")


def spend_by_age_and_gender(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate buyers, carts and spend by ten-year age band and gender; null marks a subtotal."""
    age = when(col("age").between(*_PLAUSIBLE_AGES), col("age"))
    buyers = buyer_totals(lines).join(users, "user_id", "left")
    segment_totals = buyers.groupBy(
        coalesce((age - age % 10).cast(TEXT), lit(_UNKNOWN)).alias("age_band"),
        coalesce(lower("gender"), lit(_UNKNOWN)).alias("gender"),
    ).agg(
        count("*").alias("buyers"),
        F.sum("carts").alias("carts"),
        F.sum("total_spend").alias("total_spend"),
    )
    return with_subtotals(
        segment_totals,
        [["age_band", "gender"], ["age_band"], ["gender"]],
        sum_or_zero("buyers").alias("buyers"),
        sum_or_zero("carts").alias("carts"),
        money_sum("total_spend").alias("total_spend"),
    ).drop("level")


def rfm_scores(raw_carts: DataFrame) -> DataFrame:
    """Compute each buyer's recency, frequency and spend, and score each by quintile."""
    buyers = materialize(
        dated_carts(raw_carts)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            unix_date(F.max("pull_date")).alias("last_day"),
            count("*").alias("carts"),
            money_sum("total").alias("spend"),
        )
    )
    buyer_count, latest_day = buyers.agg(count("*"), F.max("last_day")).first()
    measures = {
        "recency_score": "last_day",
        "frequency_score": "carts",
        "spend_score": "spend",
    }
    scores = dict.fromkeys(measures, lit(1))
    for name, score, threshold in _score_thresholds(buyers, measures, buyer_count):
        scores[name] = when(col(measures[name]) >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.select(
        "user_id",
        (lit(latest_day) - col("last_day")).cast(INT).alias("recency_days"),
        "carts",
        "spend",
        *(score.alias(name) for name, score in scores.items()),
    )


def _score_thresholds(
    buyers: DataFrame, measures: dict[str, str], buyer_count: int
) -> list[tuple]:
    """Collect the exact minimum value per measure and score, sorted ascending (at most 15 rows)."""
    values = [
        col(column).cast(MONEY_SUM).alias(name) for name, column in measures.items()
    ]
    counts = count_below(
        buyers.unpivot([], values, "measure", "value"), "value", "measure"
    )
    score = call_function("div", col("below") * _TOP_SCORE, lit(buyer_count)) + 1
    thresholds = counts.groupBy("measure", score).agg(F.min("value"))
    return sorted(map(tuple, thresholds.collect()))
