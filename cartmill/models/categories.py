"""Predict a product's category from the words in its title using naive Bayes.

The model is a table of counts per word and category, so it is joined and never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    upper,
)

from cartmill.operators.dedup import keep_first
from cartmill.operators.joins import join_lookup
from cartmill.schemas import TEXT
from cartmill.storage.scratch import materialize

# Additive smoothing: the pseudocount for a word that was never seen in a category.
_SMOOTHING = 0.1
# Log-likelihoods are summed in fixed point, so identical titles tie exactly in any summation order.
_LOG_LIKELIHOOD_TYPE = "decimal(8,6)"


def labelled_titles(raw_products: DataFrame) -> DataFrame:
    """Return `title` and `category` from each product's first catalogue record, if it has both."""
    first_records = keep_first(raw_products.dropna(subset="id"), "id", "seq")
    return first_records.select("title", "category").dropna()


def classify(products: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each `product_id` and `title` with its predicted `category` and `confidence`.

    The confidence is the category's probability among those that share a word with the title. A
    title with no known words falls back to the most frequent category and its share of examples.
    """
    examples = materialize(examples)
    products = materialize(products)
    category_stats = materialize(
        examples.groupBy("category").agg(
            count("*").alias("titles"), F.sum(size(_words())).alias("words")
        )
    )
    default_category, default_confidence = category_stats.agg(
        min_by("category", struct(-col("titles"), "category")),
        F.max("titles") / F.sum("titles"),
    ).first()
    return products.join(
        _predict_top_category(products, examples, category_stats), "product_id", "left"
    ).select(
        "product_id",
        "title",
        coalesce("category", lit(default_category).cast(TEXT)).alias("category"),
        F.round(coalesce("confidence", lit(default_confidence)), 6).alias("confidence"),
    )


def _predict_top_category(
    products: DataFrame, examples: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Return each product's most probable `category`, with its probability as the `confidence`."""
    model = materialize(_word_log_likelihood_ratios(examples))
    min_neg_log_prob = F.min("surprise").over(Window.partitionBy("product_id"))
    odds = exp(min_neg_log_prob - col("surprise"))
    return keep_first(
        _negative_log_probabilities(products, model, category_stats).withColumn(
            "odds", odds
        ),
        "product_id",
        ["surprise", "category"],
        confidence=1 / F.sum("odds"),
    )


def _word_log_likelihood_ratios(examples: DataFrame) -> DataFrame:
    """Compute `evidence` per `word` and `category`: the log-likelihood ratio to an unseen word.

    Exactly one row per word has a `mark` of 1, so summing `mark` counts distinct words.
    """
    is_first_row = (
        row_number().over(Window.partitionBy("word").orderBy("category")) == 1
    )
    return (
        examples.select("category", explode(_words()).alias("word"))
        .groupBy("word", "category")
        .agg(
            log1p(count("*") / _SMOOTHING).cast(_LOG_LIKELIHOOD_TYPE).alias("evidence")
        )
        .withColumn("mark", is_first_row.cast("int"))
    )


def _negative_log_probabilities(
    products: DataFrame, model: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Compute `surprise`, the negative log-probability, per category sharing a word with a title."""
    (vocab_size,) = model.agg(coalesce(F.sum("mark"), lit(0))).first()
    words = products.select("product_id", explode(_words()).alias("word"))
    candidates = (
        join_lookup(words, model, "word", "inner")
        .groupBy("product_id", "category")
        .agg(F.sum("evidence").alias("evidence"), F.sum("mark").alias("marks"))
    )
    # Score every known word as unseen in the category, then subtract its log-likelihood ratio.
    num_known_words = F.sum("marks").over(Window.partitionBy("product_id"))
    unseen_word_cost = log(col("words") + _SMOOTHING * vocab_size)
    neg_log_prob = num_known_words * unseen_word_cost - col("evidence") - log("titles")
    return join_lookup(candidates, category_stats, "category", "inner").select(
        "product_id", "category", neg_log_prob.alias("surprise")
    )


def _words() -> Column:
    """Tokenize `title` into distinct words. Lowercasing then uppercasing makes ẞ, ß and SS match."""
    words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0)
    return array_distinct(transform(words, upper))
