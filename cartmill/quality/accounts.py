"""Entity resolution for accounts that likely belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, nullif

from cartmill.functions.text import strip
from cartmill.operators.components import connected_components
from cartmill.operators.joins import join_lookup

# Two accounts are linked if they share the full household key and at least one match column.
_HOUSEHOLD_KEY = ("last_name", "postal_code")
_MATCH_COLUMNS = ("first_name", "street")


def account_clusters(users: DataFrame) -> DataFrame:
    """Return each linked account with its cluster's id (the lowest user id) and size.

    Each account gets an edge to the lowest id in its match group. This yields the same connected
    components as pairwise edges, with only one edge per account in each group.
    """
    normalized_columns = {
        name: nullif(lower(strip(name)), lit(""))
        for name in (*_HOUSEHOLD_KEY, *_MATCH_COLUMNS)
    }
    match_key = [*_HOUSEHOLD_KEY, "clue", "text"]
    attributes = users.withColumns(normalized_columns).unpivot(
        ["user_id", *_HOUSEHOLD_KEY], _MATCH_COLUMNS, "clue", "text"
    )
    attributes = attributes.dropna()
    match_groups = (
        attributes.groupBy(match_key)
        .agg(F.min("user_id").alias("lowest_id"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    edges = join_lookup(attributes, match_groups, match_key, "inner").select(
        "user_id", "lowest_id"
    )
    return connected_components(edges).toDF("user_id", "cluster_id", "cluster_size")
