"""Recommend products that a buyer has not purchased, scored by popularity and association rules.

A product's score is the share of buyers who purchased it, plus the gain in its cart probability
from each product this buyer has purchased. The top-k results are exact: a product with no matching
rule can only rank on popularity, and the most popular products are always candidates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from cartmill.baskets.contents import Baskets
from cartmill.baskets.pairs import MIN_BASKETS_TOGETHER, frequent_pairs
from cartmill.functions.dates import utc_midnight
from cartmill.functions.money import ratio, sum_or_zero
from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import OrderedRows, top_per_group
from cartmill.session import shuffle_partitions
from cartmill.sources.records import explode_cart_lines
from cartmill.storage.scratch import materialize

# Default minimum probability gain for a rule. A product's confidences sum to its mean basket size,
# so this caps its number of rules at fifty times that size.
MIN_GAIN = 0.02
# Pseudocount of single-product carts, which smooths the rule confidence of rarely sold products.
_PRIOR_CARTS = 10
# Gains are summed in fixed point, so results do not depend on summation order. Spark sums decimals
# of up to eight digits as plain integers.
_GAIN_TYPE = "decimal(8,7)"
_RANKS_PER_BLOCK = 1000


def recommend(
    raw_carts: DataFrame,
    cutoff: date,
    count: int = 10,
    min_gain: float = MIN_GAIN,
    min_baskets: int = MIN_BASKETS_TOGETHER,
) -> DataFrame:
    """Return each buyer's top `count` products with `place` and `score`, from carts before `cutoff`.

    A rule needs a support of at least `min_baskets` carts and a gain of at least `min_gain`.
    """
    history = raw_carts.where(col("fetched_at") < utc_midnight(cutoff))
    lines = explode_cart_lines(history, []).dropna(subset=["user_id", "product_id"])
    purchases = materialize(lines.select("user_id", "product_id").distinct())
    buyers = materialize(purchases.groupBy("user_id").agg(F.count("*").alias("bought")))
    popularity = _popularity(purchases, buyers.count())
    rules = _rules(Baskets.of(lines), popularity, min_gain, min_baskets)

    rule_candidates = join_lookup(
        purchases.toDF("user_id", "owned"), rules, "owned", "inner"
    )
    scored = (
        rule_candidates.unionByName(
            _most_popular(buyers, popularity, count), allowMissingColumns=True
        )
        .unionByName(
            purchases.withColumn("is_bought", lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(
            (F.max("popularity") + sum_or_zero("gain")).alias("score"),
            F.count("is_bought").alias("purchases"),
        )
        .where(col("purchases") == 0)
    )
    top_products = top_per_group(scored, "user_id", count, desc("score"), "product_id")
    return top_products.select("user_id", "place", "product_id", "score")


def _popularity(purchases: DataFrame, buyer_count: int) -> DataFrame:
    """Compute each product's share of all buyers and its `rank` by that share."""
    products = purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("minus_buyers")
    )
    ordered = OrderedRows.of(products, ["minus_buyers", "product_id"])
    ranked = ordered.running_sum(rank=lit(1)).rows
    buyer_share = ratio(-col("minus_buyers"), lit(buyer_count))
    return materialize(
        ranked.select("product_id", "rank", buyer_share.alias("popularity"))
    )


def _rules(
    baskets: Baskets, popularity: DataFrame, min_gain: float, min_baskets: int
) -> DataFrame:
    """Mine association rules. `gain` is how much `owned` raises another product's cart probability."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = col("together") / (col(f"carts_{antecedent}") + _PRIOR_CARTS)
        base_rate = ratio(col(f"carts_{consequent}"), lit(baskets.count))
        return struct(
            col(f"product_{antecedent}").alias("owned"),
            col(f"product_{consequent}").alias("product_id"),
            (confidence - base_rate).cast(_GAIN_TYPE).alias("gain"),
        )

    both_directions = inline(array(build_rule("a", "b"), build_rule("b", "a")))
    strong_rules = (
        frequent_pairs(baskets, min_baskets)
        .select(both_directions)
        .where(col("gain") >= min_gain)
    )
    return materialize(
        join_lookup(strong_rules, popularity.drop("rank"), "product_id", "inner")
    )


def _most_popular(buyers: DataFrame, popularity: DataFrame, count: int) -> DataFrame:
    """Return enough of the most popular products per buyer to include `count` unpurchased ones.

    Ranks are generated in blocks to limit skew, as one buyer may have bought most of the catalogue.
    """
    last_rank = col("bought") + count
    block_starts = explode(sequence(lit(1), last_rank, lit(_RANKS_PER_BLOCK)))
    num_partitions = shuffle_partitions(buyers.sparkSession)
    blocks = buyers.withColumn("start", block_starts).repartition(
        num_partitions, "user_id", "start"
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_BLOCK - 1, last_rank))
    candidate_ranks = blocks.select("user_id", explode(ranks).alias("rank"))
    return join_lookup(candidate_ranks, popularity, "rank", "inner")
