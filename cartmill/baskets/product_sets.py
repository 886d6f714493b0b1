"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000).

An itemset is a prefix (`stem`) plus one product. Each basket that contains a frequent prefix keeps
only the products that are frequent with it, and only these are tried as extensions at the next
level. Each level is an aggregation and a join, so unlike with MLlib's FPGrowth, no task has to hold
all of a product's baskets in memory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from cartmill.baskets.contents import MEMBERSHIP_KEY, Baskets
from cartmill.baskets.pairs import PAIR_KEY, find_shared_baskets, count_pairs
from cartmill.functions.money import ratio
from cartmill.operators.joins import join_lookup
from cartmill.storage.scratch import materialize

# A frequent itemset must meet both the relative (1 / divisor) and the absolute minimum support.
_MIN_SUPPORT_DIVISOR = 5000
_MIN_SUPPORT_COUNT = 5
_ITEMSET_KEY = ["stem", "product_id"]


def frequent_itemsets(lines: DataFrame) -> DataFrame:
    """Return all frequent itemsets of two or more products, with their cart count and support."""
    members = lines.select(MEMBERSHIP_KEY).dropna()
    basket_count = members.select("cart_id").distinct().count()
    min_baskets = max(
        _MIN_SUPPORT_COUNT, math.ceil(basket_count / _MIN_SUPPORT_DIVISOR)
    )
    # Prune products with too few lines to be in a frequent itemset: nearly all, in a large shop.
    frequent = members.groupBy("product_id").count().where(col("count") >= min_baskets)
    baskets = Baskets.of(
        join_lookup(members, materialize(frequent), "product_id", "left_semi")
    )

    itemsets, occurrences = _frequent_pair_itemsets(baskets, min_baskets)
    levels = [itemsets]
    while not (
        projected_baskets := materialize(_collect_extensions(occurrences))
    ).isEmpty():
        candidates = _generate_candidates(projected_baskets)
        support_counts = candidates.groupBy(_ITEMSET_KEY).agg(count("*").alias("carts"))
        itemsets = materialize(support_counts.where(col("carts") >= min_baskets))
        levels.append(itemsets)
        occurrences = join_lookup(
            candidates, itemsets.select(_ITEMSET_KEY), _ITEMSET_KEY, "left_semi"
        )

    product_ids = sort_array(array_append("stem", col("product_id")))
    return reduce(DataFrame.unionByName, levels).select(
        array_join(product_ids.cast("array<string>"), ",").alias("product_ids"),
        size(product_ids).alias("set_size"),
        "carts",
        ratio(col("carts"), lit(basket_count)).alias("support"),
    )


def _frequent_pair_itemsets(
    baskets: Baskets, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs as itemsets, and their occurrences in baskets.

    The less frequent product is the prefix, so best sellers do not accumulate many extensions.
    """
    a, b = map(col, PAIR_KEY)
    a_is_rarer = col("carts_a") <= col("carts_b")
    pairs = count_pairs(baskets, min_baskets).select(
        *PAIR_KEY,
        array(when(a_is_rarer, a).otherwise(b)).alias("stem"),
        when(a_is_rarer, b).otherwise(a).alias("product_id"),
        col("together").alias("carts"),
    )
    pairs = materialize(pairs)
    basket_pairs = baskets.ordinary_companions()
    if baskets.oversized is not None:
        basket_pairs = basket_pairs.unionByName(
            find_shared_baskets(
                pairs.select(PAIR_KEY), baskets.oversized, baskets.oversized
            )
        )
    return pairs.select(*_ITEMSET_KEY, "carts"), join_lookup(
        basket_pairs, pairs, PAIR_KEY, "inner"
    )


def _collect_extensions(occurrences: DataFrame) -> DataFrame:
    """Collect the frequent `extensions` per basket and prefix, keeping rows with at least two.

    The array size is bounded by the number of frequent itemsets with that prefix.
    """
    extensions = sort_array(collect_list("product_id")).alias("extensions")
    grouped = occurrences.groupBy("cart_id", "stem").agg(extensions)
    return grouped.where(size("extensions") > 1)


def _generate_candidates(projected_baskets: DataFrame) -> DataFrame:
    """Append each extension to its prefix, then pair the new prefix with each later extension."""
    exploded = projected_baskets.select(
        "*", posexplode("extensions").alias("position", "added")
    )
    later_extensions = F.slice("extensions", col("position") + 2, size("extensions"))
    return exploded.select(
        "cart_id",
        array_append("stem", col("added")).alias("stem"),
        explode(later_extensions).alias("product_id"),
    )
