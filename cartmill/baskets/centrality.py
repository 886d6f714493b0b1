"""Weighted PageRank of products, where an edge weight is the number of baskets two products share.

Given the weight matrix W and the diagonal matrix S of its row sums (`strength`), the scores are
proportional to S y, where y is the `solution` of (S - 0.85 W) y = 1. The system is symmetric, so
the conjugate gradient method solves it in about ten passes over the baskets, whereas power
iteration may take fifty. W is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, size

from cartmill.baskets.contents import MEMBERSHIP_KEY, Baskets
from cartmill.baskets.pairs import count_neighbours
from cartmill.errors import ConvergenceError
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import IterationMaterializer, materialize

DAMPING = 0.85
# Convergence threshold on the maximum absolute residual, which also bounds the relative error of
# every score.
_TOLERANCE = 9e-4
# At this damping factor each iteration cuts the error by at least 44%, so far fewer are needed.
_MAX_ITERATIONS = 100


def page_rank(baskets: Baskets) -> DataFrame:
    """Return the PageRank `score` and number of `neighbours` of each co-purchased product."""
    strength = col("strength")
    solution = col("solution")
    residual = col("residual")
    direction = col("direction")
    matvec = strength * direction - DAMPING * col("neighbour_sum")
    error_sum = F.sum(residual * residual / strength)
    curvature_sum = F.sum(direction * matvec)
    convergence_aggs = (error_sum, F.max(F.abs(residual)), F.sum(strength * solution))

    materializer = IterationMaterializer()
    state = _initial_state(baskets)
    with _neighbour_sum_operator(baskets) as sum_neighbours:
        for _ in range(_MAX_ITERATIONS):
            state = materializer.store(state.join(sum_neighbours(state), "product_id"))
            error, curvature = state.agg(error_sum, curvature_sum).first()
            step = error / curvature if curvature else 0.0
            state = state.withColumns(
                {
                    "solution": solution + step * direction,
                    "residual": residual - step * matvec,
                }
            )
            new_error, max_residual, total = state.agg(*convergence_aggs).first()
            if max_residual is None or max_residual <= _TOLERANCE:
                score = (strength * solution / total).alias("score")
                return state.select("product_id", "neighbours", score)
            next_direction = residual / strength + (new_error / error) * direction
            state = state.withColumn("direction", next_direction).drop("neighbour_sum")
    raise ConvergenceError(f"the scores did not settle in {_MAX_ITERATIONS} steps")


def _initial_state(baskets: Baskets) -> DataFrame:
    """Initialize scores in proportion to strength. Every iteration preserves their correct sum."""
    sized = baskets.ordinary.select("products", size("products").alias("basket_size"))
    members = sized.select(explode("products").alias("product_id"), "basket_size")
    if baskets.oversized is not None:
        members = members.union(baskets.oversized.select(members.columns))
    strengths = members.groupBy("product_id").agg(
        F.sum(col("basket_size") - 1).alias("strength")
    )
    products = materialize(count_neighbours(baskets).join(strengths, "product_id"))
    mean_strength = products.agg(avg("strength")).first()[0] or 1.0
    residual = 1 - col("strength") / mean_strength
    return products.withColumns(
        {
            "solution": lit(1 / ((1 - DAMPING) * mean_strength)),
            "residual": residual,
            "direction": residual / col("strength"),
        }
    )


@contextmanager
def _neighbour_sum_operator(
    baskets: Baskets,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes the weighted sum of `direction` over a product's neighbours.

    This is the sum, over the product's baskets, of the basket total minus the product's own value.
    Ordinary baskets stay partitioned by cart across iterations; oversized ones are pre-aggregated.
    """
    ordinary = baskets.ordinary_members.repartition("cart_id").sortWithinPartitions(
        "cart_id"
    )
    hot_products = HotKeys(baskets.members, "product_id")
    hot_carts = HotKeys(baskets.members, "cart_id")

    def sum_neighbours(state: DataFrame) -> DataFrame:
        values = state.select("product_id", "direction")
        total = F.sum("direction")
        members = join_lookup(ordinary, values, hot_products, "inner")
        members = members.withColumn("total", total.over(Window.partitionBy("cart_id")))
        if baskets.oversized is not None:
            oversized = join_lookup(
                baskets.oversized.select(MEMBERSHIP_KEY), values, hot_products, "inner"
            )
            totals = oversized.groupBy("cart_id").agg(total.alias("total"))
            members = members.unionByName(
                join_lookup(oversized, totals, hot_carts, "inner")
            )
        neighbour_sum = F.sum(col("total") - col("direction"))
        return members.groupBy("product_id").agg(neighbour_sum.alias("neighbour_sum"))

    ordinary.persist()
    try:
        yield sum_neighbours
    finally:
        ordinary.unpersist()
