"""Baskets built from cart lines, in a representation that scales to any basket size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
)

from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.operators.ordered import top_per_group
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import materialize

MAX_ORDINARY_LINES = 512
MEMBERSHIP_KEY = ["cart_id", "product_id"]


@dataclass(frozen=True)
class Baskets:
    """All non-empty baskets (`count` in total), split by size to handle skew.

    `ordinary` has one row per cart, with a sorted `products` array of bounded length.
    `oversized` has one row per cart and product, with `basket_size`, for the remaining
    `oversized_count` baskets; it is None if there are none. The split affects only how results are
    computed, never their values.
    """

    count: int
    ordinary: DataFrame
    oversized_count: int
    oversized: DataFrame | None

    @classmethod
    def of(cls, lines: DataFrame) -> Baskets:
        members = lines.select(MEMBERSHIP_KEY).dropna()
        line_counts = members.groupBy("cart_id").agg(F.count("*").alias("lines"))
        is_oversized = col("lines") > MAX_ORDINARY_LINES
        count, oversized_count = line_counts.agg(
            F.count("*"), count_if(is_oversized)
        ).first()
        oversized = None
        if oversized_count:
            oversized_ids = materialize_lookup(
                line_counts.where(is_oversized).select("cart_id")
            )
            hot_carts = HotKeys(members, "cart_id")
            oversized = _with_basket_sizes(
                join_lookup(members, oversized_ids, hot_carts, "left_semi")
            )
            members = join_lookup(members, oversized_ids, hot_carts, "left_anti")
        products = sort_array(collect_set("product_id")).alias("products")
        ordinary = materialize(members.groupBy("cart_id").agg(products))
        return cls(count, ordinary, oversized_count, oversized)

    @property
    def ordinary_members(self) -> DataFrame:
        """One row per `cart_id` and `product_id` in the ordinary baskets."""
        return self.ordinary.select("cart_id", explode("products").alias("product_id"))

    @property
    def members(self) -> DataFrame:
        """One row per `cart_id` and `product_id` across all baskets."""
        if self.oversized is None:
            return self.ordinary_members
        return self.ordinary_members.union(self.oversized.select(MEMBERSHIP_KEY))

    def product_counts(self) -> DataFrame:
        """Count the `carts` that contain each `product_id`."""
        return self.members.groupBy("product_id").agg(F.count("*").alias("carts"))

    def ordinary_companions(self) -> DataFrame:
        """Explode each ordinary basket into product pairs with `product_a` < `product_b`.

        Basket size is bounded, so the row count stays within a constant factor of the input lines.
        """
        members = self.ordinary.select(
            "*", posexplode("products").alias("position", "product_a")
        )
        higher_ids = F.slice("products", col("position") + 2, size("products"))
        return members.select(
            "cart_id", "product_a", explode(higher_ids).alias("product_b")
        )

    def split_oversized(self, count: int) -> tuple[DataFrame, DataFrame]:
        """Split oversized memberships into each product's `count` largest baskets and the rest."""
        by_size = (desc("basket_size"), "cart_id")
        largest = top_per_group(self.oversized, "product_id", count, *by_size)
        largest = materialize(largest.select(MEMBERSHIP_KEY))
        remaining = self.oversized.select(MEMBERSHIP_KEY).join(
            largest, MEMBERSHIP_KEY, "left_anti"
        )
        return largest, materialize(remaining)


def _with_basket_sizes(members: DataFrame) -> DataFrame:
    """Deduplicate the membership rows and add a `basket_size` column."""
    members = materialize(members.distinct())
    sizes = members.groupBy("cart_id").agg(F.count("*").alias("basket_size"))
    return materialize(
        join_lookup(members, materialize_lookup(sizes), "cart_id", "inner")
    )
