"""Estimate a buyer's age from their purchased categories using ridge regression."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, lit, when

from cartmill.models.tastes import (
    count_lines_by_user_category,
    build_preference_vectors,
)
from cartmill.storage.scratch import materialize

_YOUNGEST, _OLDEST = 16.0, 100.0
# User ids divisible by this are held out of training, so that the error can be measured.
_HOLDOUT_DIVISOR = 5
_PRIOR_LINES = 3
# Total L2 penalty across all examples, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 5.0


def estimate_ages(users: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Predict an `estimated_age` for each buyer whose `role` is `holdout` or `missing`.

    Buyers who purchased only unknown products fall back to the mean age of the training set.
    """
    has_valid_age = col("age").between(_YOUNGEST, _OLDEST)
    role = (
        when(has_valid_age & (col("user_id") % _HOLDOUT_DIVISOR == 0), "holdout")
        .when(has_valid_age, "training")
        .otherwise("missing")
    )
    preferences = build_preference_vectors(
        count_lines_by_user_category(lines, products), _PRIOR_LINES
    )
    buyers = materialize(
        users.join(lines.select("user_id").distinct(), "user_id")
        .join(preferences, "user_id", "left")
        .select("user_id", role.alias("role"), "age", "features")
    )
    training = buyers.where(col("role") == "training")
    to_predict = buyers.where(col("role") != "training").drop("age")
    mean_age, num_examples = training.agg(avg("age"), count("features")).first()

    estimates = to_predict.withColumn("prediction", lit(mean_age).cast("double"))
    if num_examples:
        ridge = LinearRegression(
            labelCol="age",
            regParam=_RIDGE_PENALTY / num_examples,
            standardization=False,
        )
        model = ridge.fit(training.dropna(subset="features"))
        predictions = model.transform(to_predict.dropna(subset="features"))
        estimates = predictions.unionByName(estimates.where(isnull("features")))
    age = F.round("prediction", 2)
    clamped_age = (
        when(age < _YOUNGEST, _YOUNGEST).when(age > _OLDEST, _OLDEST).otherwise(age)
    )
    return estimates.select("user_id", "role", clamped_age.alias("estimated_age"))
