"""Cart-level stratified sampling."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, xxhash64
from pyspark.sql.types import DoubleType

from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import OrderedRows
from cartmill.schemas import CARTS, COUNT, ID, TEXT, Table, record

SAMPLED_CARTS = Table(
    "sampled_carts",
    record(
        cart_id=ID, city=TEXT, lines=COUNT, stratum_carts=COUNT, weight=DoubleType()
    ),
    key=("cart_id",),
)
SAMPLED_LINES = replace(CARTS.extended(weight=DoubleType()), name="sampled_cart_lines")


def stratified_sample_by_city(
    carts: DataFrame, seed: int, downsample_factor: int = 10
) -> DataFrame:
    """Sample exactly 1 / `downsample_factor` of each city's carts, rounded up, and add a `weight`.

    Selects the carts with the lowest seeded ID hash, so the sample is deterministic for a given
    seed regardless of input order or partitioning.
    """
    hashed_carts = carts.select(
        "cart_id", "city", "lines", xxhash64(lit(seed), "cart_id").alias("lot")
    )
    ordered = OrderedRows.of(hashed_carts, ["lot", "cart_id"], "city")
    ranked_carts = (
        ordered.running_sum(place=lit(1)).remaining_sum(remaining=lit(1)).rows
    )
    stratum_size = col("place") + col("remaining") - 1
    sample_size = ceil(stratum_size / downsample_factor)
    return ranked_carts.where(col("place") <= sample_size).select(
        "cart_id",
        "city",
        "lines",
        stratum_size.alias("stratum_carts"),
        (stratum_size / sample_size).alias("weight"),
    )


def get_sampled_lines(sampled_carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all lines of the sampled carts, each with its cart's sampling `weight`."""
    return join_lookup(
        lines, sampled_carts.select("cart_id", "weight"), "cart_id", "inner"
    )
