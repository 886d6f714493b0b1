"""Forecast daily cart lines per category as a weekly trend times day-of-week seasonality.

Days and weeks are offsets from the cutoff, so historical ones are negative. Low-volume categories
are too noisy to show a trend or seasonality, so their estimates are shrunk towards the global ones.
The fewer lines a category has, the stronger the shrinkage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from cartmill.functions.dates import utc_day, utc_midnight
from cartmill.operators.joins import join_lookup
from cartmill.sources.records import explode_cart_lines
from cartmill.storage.scratch import materialize

_DAYS_PER_WEEK = 7
_WEEKDAY_COLUMNS = [f"weekday_{i}" for i in range(_DAYS_PER_WEEK)]
# Half-life of the exponential decay used to weight weeks by recency.
_HALF_LIFE_WEEKS = 8
# At this many recent lines, a category's trend and seasonality weigh as much as the global ones.
_PRIOR_LINES = 20_000
# The lead-in period ends at the first week that reaches this share of a typical week's lines.
_LEAD_IN_SHARE = 0.5
# Added to the variance of the week offsets to damp trends estimated from only a few weeks.
_TREND_DAMPING = 0.5


@dataclass(frozen=True)
class _WeekdayStats:
    """Total weight, and weighted mean and variance of the week offset, for each weekday."""

    weight: list[float]
    middle: list[float]
    variance: list[float]

    @classmethod
    def of(cls, lines_by_day: dict[int, int]) -> _WeekdayStats:
        """Compute weighted statistics over all days from the first with lines up to the cutoff.

        Lead-in weeks are down-weighted in proportion to their volume, so an isolated early cart
        followed by empty weeks is not mistaken for steep growth.
        """
        first_day = min(lines_by_day, default=-1)
        days = np.arange(first_day // _DAYS_PER_WEEK * _DAYS_PER_WEEK, 0).reshape(
            -1, _DAYS_PER_WEEK
        )
        weeks = days // _DAYS_PER_WEEK
        weekly_counts = np.array(
            [sum(lines_by_day.get(day, 0) for day in week) for week in days.tolist()]
        )
        sorted_counts = np.sort(weekly_counts)
        typical_count = sorted_counts[
            sorted_counts.cumsum().searchsorted(sorted_counts.sum() / 2)
        ]
        lead_in_weights = weekly_counts / max(_LEAD_IN_SHARE * typical_count, 1)
        lead_in_weights[(lead_in_weights >= 1).argmax() :] = 1

        weights = (
            _recency_weight(weeks) * lead_in_weights[:, None] * (days >= first_day)
        )
        total_weight = np.where(weights.any(axis=0), weights.sum(axis=0), 1)
        mean = (weights * weeks).sum(axis=0) / total_weight
        variance = (weights * (weeks - mean) ** 2).sum(axis=0) / total_weight
        return cls(total_weight.tolist(), mean.tolist(), variance.tolist())


def forecast_demand(
    raw_carts: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return a daily `forecast` per category for `horizon_days` from `cutoff`, using all prior days."""
    history = materialize(_daily_demand(raw_carts, products, cutoff))
    weekday_stats = _WeekdayStats.of(
        dict(history.groupBy("day").agg(F.sum("lines")).collect())
    )
    agg_exprs = _weighted_sums(weekday_stats)
    global_sums = history.agg(*agg_exprs).first()
    category_sums = history.groupBy("category").agg(
        F.sum("lines").alias("history_lines"), *agg_exprs
    )

    trend = 1 + _shrink_to_global("growth", global_sums) * (
        _week() - _lookup_by_weekday(weekday_stats.middle)
    )
    weekday_share = array(
        *(_shrink_to_global(name, global_sums) for name in _WEEKDAY_COLUMNS)
    )[_weekday()]
    forecast = greatest(col("mean_week") * trend * weekday_share, lit(0.0))
    return category_sums.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        "category",
        date_add(lit(cutoff), "day").alias("forecast_date"),
        "history_lines",
        F.round(forecast, 4).alias("forecast"),
    )


def _daily_demand(raw_carts: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Count `lines` per `category` and `day` before the cutoff."""
    lines = explode_cart_lines(
        raw_carts.where(col("fetched_at") < utc_midnight(cutoff)), []
    )
    categories = products.select("product_id", "category").dropna()
    return (
        join_lookup(lines, categories, "product_id", "inner")
        .groupBy("category", datediff(utc_day("fetched_at"), lit(cutoff)).alias("day"))
        .agg(count("*").alias("lines"))
    )


def _weighted_sums(weekday_stats: _WeekdayStats) -> list[Column]:
    """Return sums that, divided by `mean_week`, give the weekly `growth` and each weekday's share.

    Growth is the damped least-squares slope of the weekly line counts, relative to their mean.
    """
    weighted_lines = col("lines") * _recency_weight(_week())
    normalized_lines = weighted_lines / _lookup_by_weekday(weekday_stats.weight)
    damped_variance = _lookup_by_weekday(weekday_stats.variance) + _TREND_DAMPING
    weekday_sums = (
        F.sum(when(_weekday() == i, normalized_lines).otherwise(0)).alias(name)
        for i, name in enumerate(_WEEKDAY_COLUMNS)
    )
    growth = F.sum(
        normalized_lines
        * (_week() - _lookup_by_weekday(weekday_stats.middle))
        / damped_variance
    ).alias("growth")
    return [
        F.sum(weighted_lines).alias("recent"),
        F.sum(normalized_lines).alias("mean_week"),
        growth,
        *weekday_sums,
    ]


def _shrink_to_global(name: str, global_sums: Row) -> Column:
    """Shrink a category's growth or weekday share towards the global estimate."""
    global_estimate = (
        global_sums[name] / global_sums.mean_week if global_sums.mean_week else 0.0
    )
    weighted_estimate = col("recent") * try_divide(name, "mean_week")
    return (weighted_estimate + global_estimate * _PRIOR_LINES) / (
        col("recent") + _PRIOR_LINES
    )


def _recency_weight(week: Column | np.ndarray) -> Column | np.ndarray:
    return 0.5 ** (-week / _HALF_LIFE_WEEKS)


def _lookup_by_weekday(values: list[float]) -> Column:
    return lit(values)[_weekday()]


def _week() -> Column:
    return floor(col("day") / _DAYS_PER_WEEK)


def _weekday() -> Column:
    return pmod("day", lit(_DAYS_PER_WEEK))
