"""Exact product co-occurrence counts, without exploding the largest baskets into pairs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    count,
    explode,
    inline,
    lit,
    xxhash64,
)

from cartmill.baskets.contents import Baskets
from cartmill.functions.money import ratio
from cartmill.operators.joins import join_in_tiles, join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import materialize, materialized

MIN_BASKETS_TOGETHER = 3
PAIR_KEY = ["product_a", "product_b"]
_REPRESENTATIVE_PAIR_KEY = ["leader_a", "leader_b"]


def frequent_pairs(
    baskets: Baskets, min_baskets: int = MIN_BASKETS_TOGETHER
) -> DataFrame:
    """Return pairs in at least `min_baskets` baskets, with `together`, `carts_a` and `carts_b`.

    Products below that threshold cannot be in a frequent pair, so they are pruned before pairing.
    """
    frequent = (
        baskets.product_counts().where(col("carts") >= min_baskets).select("product_id")
    )
    members = join_lookup(
        baskets.members, materialize(frequent), "product_id", "left_semi"
    )
    with materialized(members) as pruned_members:
        return count_pairs(Baskets.of(pruned_members), min_baskets)


def count_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Compute `frequent_pairs` for baskets already pruned of infrequent products."""
    if baskets.oversized is None:
        counts = (
            baskets.ordinary_companions()
            .groupBy(PAIR_KEY)
            .agg(count("*").alias("together"))
        )
    else:
        counts = _count_with_oversized(baskets, min_baskets)
    pairs = frequent = materialize(counts.where(col("together") >= min_baskets))
    product_counts = materialize(
        baskets.product_counts().where(col("carts") >= min_baskets)
    )
    for side in ("a", "b"):
        side_counts = product_counts.toDF(f"product_{side}", f"carts_{side}")
        pairs = join_lookup(
            pairs, side_counts, HotKeys(frequent, f"product_{side}"), "inner"
        )
    return pairs


def association_metrics(baskets: Baskets) -> DataFrame:
    """Return the frequent pairs with their lift and their confidence in both directions."""
    count_columns = ("together", "carts_a", "carts_b")
    together, carts_a, carts_b = (col(name).cast("double") for name in count_columns)
    return frequent_pairs(baskets).withColumns(
        {
            "confidence_ab": ratio(together, carts_a),
            "confidence_ba": ratio(together, carts_b),
            "lift": ratio(together * baskets.count, carts_a * carts_b),
        }
    )


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Count the distinct `neighbours` of each `product_id` that shares a basket with another.

    Products in exactly the same oversized baskets have the same neighbours there, so these are
    counted once per group, for a representative product. Neighbours in its largest basket are
    counted from the basket size, and only those outside that basket are enumerated.
    """
    pairs = baskets.ordinary_companions().select(PAIR_KEY)
    if baskets.oversized is None:
        endpoints = pairs.distinct().select(
            explode(array(*PAIR_KEY)).alias("product_id")
        )
        return endpoints.groupBy("product_id").agg(count("*").alias("neighbours"))

    groups = _group_by_cart_set(baskets.oversized)
    representatives = groups.where(col("product_id") == col("leader")).drop("leader")
    members = materialize(
        join_lookup(baskets.oversized, representatives, "product_id", "inner")
    )
    largest, remaining = replace(baskets, oversized=members).split_oversized(1)
    members_b = _alias_product_id("leader_b", members)

    def exclude_largest_basket(candidates: DataFrame) -> DataFrame:
        with_largest = join_lookup(
            candidates, _alias_product_id("leader_a", largest), "leader_a"
        )
        return join_lookup(with_largest, members_b, members_b.columns, "left_anti")

    group_pairs = (
        join_in_tiles(_alias_product_id("leader_a", remaining), members_b, "cart_id")
        .select(_REPRESENTATIVE_PAIR_KEY)
        .distinct()
    )
    outside_largest = materialize(
        exclude_largest_basket(materialize(group_pairs)).select(
            _REPRESENTATIVE_PAIR_KEY
        )
    )
    with_group_sizes = join_lookup(
        outside_largest, representatives.toDF("leader_b", "twins"), "leader_b", "inner"
    )
    oversized_degrees = (
        largest.join(members, largest.columns)
        .select(
            col("product_id").alias("leader"),
            (col("basket_size") - 1).alias("neighbours"),
        )
        .union(with_group_sizes.select("leader_a", "twins"))
        .groupBy("leader")
        .agg(F.sum("neighbours").alias("neighbours"))
    )

    both_directions = arrays_zip(array(*PAIR_KEY), array(*reversed(PAIR_KEY)))
    edges = ordinary_edges = materialize(pairs.distinct()).select(
        inline(both_directions).alias(*PAIR_KEY)
    )
    for product_col, representative_col in zip(
        PAIR_KEY, _REPRESENTATIVE_PAIR_KEY, strict=True
    ):
        representative_lookup = groups.drop("twins").toDF(
            product_col, representative_col
        )
        edges = join_lookup(
            edges, representative_lookup, HotKeys(ordinary_edges, product_col)
        )
    ordinary_only = join_lookup(
        exclude_largest_basket(materialize(edges)),
        outside_largest,
        _REPRESENTATIVE_PAIR_KEY,
        "left_anti",
    )
    return (
        join_lookup(groups, oversized_degrees, "leader", "inner")
        .select("product_id", "neighbours")
        .union(ordinary_only.select("product_a", lit(1)))
        .groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbours"))
        .where(col("neighbours") > 0)
    )


def find_shared_baskets(
    pairs: DataFrame, members_a: DataFrame, members_b: DataFrame
) -> DataFrame:
    """Join the two-column `pairs` to every `cart_id` that contains both products.

    The first product is looked up in `members_a` and the second in `members_b`.
    """
    col_a, col_b = pairs.columns
    carts_with_a = join_lookup(
        pairs, _alias_product_id(col_a, members_a), col_a, "inner"
    )
    return join_lookup(
        carts_with_a,
        _alias_product_id(col_b, members_b),
        ["cart_id", col_b],
        "left_semi",
    )


def _count_with_oversized(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Compute exact counts for all pairs that can reach `min_baskets`, using prefix filtering.

    A frequent pair's smallest basket is not among the `min_baskets - 1` largest of either product
    (Chaudhuri, Ganti and Kaushik, 2006). Those baskets are therefore skipped during candidate
    generation and only probed for the candidates generated from the other baskets.
    """
    largest, remaining = baskets.split_oversized(min_baskets - 1)
    prefix_pairs = join_in_tiles(
        _alias_product_id("product_a", remaining),
        _alias_product_id("product_b", remaining),
        "cart_id",
    )
    candidates = materialize(
        prefix_pairs.where(col("product_a") < col("product_b"))
        .unionByName(baskets.ordinary_companions())
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("together"))
        .where(col("together") + baskets.oversized_count >= min_baskets)
    )
    in_largest_of_a = find_shared_baskets(
        candidates.select(PAIR_KEY), largest, baskets.oversized
    )
    in_largest_of_b_only = find_shared_baskets(
        candidates.select(*reversed(PAIR_KEY)), largest, remaining
    )
    matches = in_largest_of_a.unionByName(in_largest_of_b_only).select(
        *PAIR_KEY, lit(1)
    )
    return (
        candidates.union(matches)
        .groupBy(PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )


def _group_by_cart_set(members: DataFrame) -> DataFrame:
    """Group products that appear in exactly the same carts.

    Returns each `product_id` with its group's size (`twins`) and lowest product ID (`leader`).
    Cart sets are compared by a 128-bit digest, since a best seller's may be too large to collect.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "cart_id")) for seed in (0, 1))
    digests = materialize(
        members.groupBy("product_id").agg(array(*hashes).alias("carts"))
    )
    groups = digests.groupBy("carts").agg(
        F.min("product_id").alias("leader"), count("*").alias("twins")
    )
    return materialize(join_lookup(digests, groups, "carts", "inner").drop("carts"))


def _alias_product_id(alias: str, members: DataFrame) -> DataFrame:
    return members.select("cart_id", col("product_id").alias(alias))
