"""Predict the probability of a repeat purchase within four weeks using logistic regression.

Training uses features as of four weeks before the cutoff, labeled by whether the buyer purchased
again. Features are normalized by history length so they also apply to the longer scoring history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    unix_micros,
    when,
)

from cartmill.functions.dates import DAY, utc_midnight
from cartmill.storage.scratch import materialize

_HORIZON_DAYS = 28


def repeat_probabilities(
    raw_carts: DataFrame, cutoff: date, min_examples: int = 1
) -> DataFrame:
    """Return `carts_before` and repeat purchase `probability` for buyers seen before the cutoff.

    Training requires at least `min_examples` buyers in each class (repeat and non-repeat).
    """
    buyers = materialize(_activity(raw_carts, cutoff))
    was_buyer = isnotnull("earlier_last_day")
    is_repeat = col("last_day") >= -_HORIZON_DAYS
    minority_count = least(
        count_if(was_buyer & is_repeat), count_if(was_buyer & ~is_repeat)
    )
    first_day, minority_class_size = buyers.agg(
        F.min("first_day"), minority_count
    ).first()
    num_days = max(-(first_day or 0), 1)

    if minority_class_size < max(min_examples, 1):
        # Not enough training data: fall back to a Poisson model using the historical purchase rate.
        expected = (
            greatest("carts_before", lit(1))
            * _HORIZON_DAYS
            / (num_days + _HORIZON_DAYS)
        )
        probability = 1 - exp(-expected)
    else:
        training_recency = -col("earlier_last_day") - _HORIZON_DAYS
        training_df = buyers.where(was_buyer).select(
            _features(col("earlier_carts"), training_recency, num_days - _HORIZON_DAYS),
            is_repeat.cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001).fit(training_df)
        scoring_features = _features(col("carts_before"), -col("last_day"), num_days)
        buyers = model.transform(buyers.select("*", scoring_features))
        probability = vector_to_array(col("probability"))[1]
    return buyers.select(
        "user_id", "carts_before", F.round(probability, 6).alias("probability")
    )


def _activity(raw_carts: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate cart counts and activity days per buyer, with days relative to the cutoff.

    The `earlier_` columns only cover activity more than `_HORIZON_DAYS` before the cutoff.
    """
    cutoff_ts = utc_midnight(cutoff)
    day_offset = (unix_micros("fetched_at") - unix_micros(cutoff_ts)) / DAY
    earlier_day_offset = when(day_offset < -_HORIZON_DAYS, day_offset)
    return (
        raw_carts.where(isnotnull("user_id") & (col("fetched_at") < cutoff_ts))
        .groupBy("user_id", "id")
        .agg(
            F.min(day_offset).alias("first_day"),
            F.max(day_offset).alias("last_day"),
            F.max(earlier_day_offset).alias("earlier_last_day"),
        )
        .groupBy("user_id")
        .agg(
            count("id").alias("carts_before"),
            count(when(isnotnull("earlier_last_day"), col("id"))).alias(
                "earlier_carts"
            ),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("earlier_last_day").alias("earlier_last_day"),
        )
    )


def _features(cart_count: Column, recency_days: Column, history_days: float) -> Column:
    log_frequency = log1p(cart_count * _HORIZON_DAYS / history_days)
    return array_to_vector(array(log_frequency, recency_days / history_days)).alias(
        "features"
    )
