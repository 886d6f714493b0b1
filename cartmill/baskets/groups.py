"""Product groups: connected components of the graph of strong co-purchase links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from cartmill.baskets.contents import Baskets
from cartmill.baskets.pairs import PAIR_KEY, frequent_pairs
from cartmill.operators.components import connected_components

# Two products are linked if the Jaccard similarity of their basket sets is at least 1 / this value.
_LINK_THRESHOLD_DIVISOR = 20


def product_groups(baskets: Baskets) -> DataFrame:
    """Return each product's connected component and degree in the graph of strong links."""
    union_size = col("carts_a") + col("carts_b") - col("together")
    edges = (
        frequent_pairs(baskets)
        .where(col("together") * _LINK_THRESHOLD_DIVISOR >= union_size)
        .select(PAIR_KEY)
    )
    degrees = (
        edges.select(explode(array(*PAIR_KEY)).alias("node")).groupBy("node").count()
    )
    components = connected_components(edges).join(degrees, "node")
    products = baskets.members.select("product_id").distinct()
    return products.join(components, col("product_id") == col("node"), "left").select(
        "product_id",
        coalesce("component", "product_id").alias("group_id"),
        coalesce("component_size", lit(1)).alias("group_size"),
        coalesce("count", lit(0)).alias("links"),
    )
