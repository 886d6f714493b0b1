"""Market basket analysis jobs. Baskets of every size are included, and all counts are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.baskets import centrality, groups, pairs, product_sets
from cartmill.baskets.contents import Baskets
from cartmill.schemas import CARTS
from cartmill.sources.tables import read_table


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that appear together in at least three carts.

    Returns one row per pair. Confidence is the fraction of one product's carts that also contain
    the other, and `lift` is the ratio of observed co-occurrence to that expected by chance.
    """
    return pairs.association_metrics(_read_baskets(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of any size, as candidates for product bundles.

    Minimum support is one in 5,000 carts, and at least five carts. Returns one row per itemset of
    two or more products.
    """
    return product_sets.frequent_itemsets(read_table(spark, source_dir, CARTS))


def co_purchase_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products connected by strong co-purchase links, without using catalogue categories.

    A link is strong if the products share at least three carts and at least 5% of the carts that
    contain either. Returns one row per sold product; a product with no links forms its own group.
    """
    return groups.product_groups(_read_baskets(spark, source_dir))


def product_co_purchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each product by its centrality in the co-purchase graph.

    The score is PageRank, weighted by shared carts and accurate to within 0.1%. Returns one row per
    product that shares a cart with another product; the scores sum to 1.
    """
    return centrality.page_rank(_read_baskets(spark, source_dir))


def _read_baskets(spark: SparkSession, source_dir: str) -> Baskets:
    return Baskets.of(read_table(spark, source_dir, CARTS))
