"""Connected components of an undirected graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    xxhash64,
)

from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import IterationMaterializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` and `component_size` of each `node` in a two-column edge list.

    A component's ID is its smallest node. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node picks the nearby node with the lowest hash as its
    representative, and the representatives form the next, smaller graph. The iteration count is
    logarithmic even for long chains, and adjacency lists are never collected.
    """
    materializer = IterationMaterializer()
    mappings = []
    edges = materializer.store(edges.toDF("a", "b"))
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = materializer.store(_contract_edges(edges, representatives))

    members = reduce(_propagate_representatives, reversed(mappings))
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(members, components, "leader", "inner").drop("leader")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops.

    Two hops collapse a star graph in a single iteration, whereas one hop would at most halve it.
    """

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        representative = min_by("leader", xxhash64("leader", lit(seed)))
        return candidates.groupBy("node").agg(representative.alias("leader"))

    both_directions = arrays_zip(array("a", "b"), array("b", "a"))
    adjacency = edges.select(inline(both_directions).alias("node", "neighbour"))
    one_hop = select_min_hash(
        adjacency.select("node", explode(array("node", "neighbour")).alias("leader"))
    )
    return select_min_hash(
        join_lookup(
            adjacency, one_hop.toDF("neighbour", "leader"), "neighbour", "inner"
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    mapped = edges
    for col in ("a", "b"):
        mapped = join_lookup(
            mapped, mapping.toDF(col, f"leader_{col}"), HotKeys(edges, col), "inner"
        )
    endpoints = ("leader_a", "leader_b")
    normalized = mapped.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return normalized.where(F.col("a") != F.col("b")).distinct()


def _propagate_representatives(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve the nodes of an earlier iteration to their final representatives."""
    joined = join_lookup(earlier, later.toDF("leader", "final"), "leader")
    return materialize(
        joined.select("node", coalesce("final", "leader").alias("leader"))
    )
