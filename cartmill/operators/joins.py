"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cartmill.operators.dedup import deduplicate_by_sort
from cartmill.operators.names import Names
from cartmill.operators.skew import SALT_COUNT_COLUMN, HotKeys, is_broadcastable
from cartmill.session import shuffle_partitions
from cartmill.storage.scratch import materialize

_LOOKUP_JOINS = ("left", "inner", "left_semi", "left_anti")
_SALT = "_salt"
_TILE_SIDE = 1024


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Names | HotKeys,
    how: str = "left",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Perform a skew-aware equivalent of `facts.join(lookup, on, how)`.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, facts with hot
    keys are salted and the matching lookup rows are replicated per salt. Unlike AQE skew handling,
    this also works when either side is an aggregate. Pass `HotKeys` as `on` to reuse hot key
    detection across joins, or to run it on a DataFrame that is cheaper to compute than `facts`.
    """
    hot_keys = HotKeys.of(facts, on)
    if is_broadcastable(lookup):
        # Hint explicitly: Spark underestimates exploded facts and might broadcast them instead.
        return _equi_join(facts, broadcast(lookup), hot_keys.key, how, condition)
    if not hot_keys.exist:
        return _equi_join(facts, lookup, hot_keys.key, how, condition)
    # Salting by input partition ID also spreads identical rows and is stable across task retries.
    # A random salt would drop or duplicate rows when an executor is lost.
    salted_facts = _add_salt(
        facts, hot_keys, spark_partition_id() % col(SALT_COUNT_COLUMN)
    )
    return _join_salted(salted_facts, lookup, hot_keys, how, condition)


def join_grouped(
    facts: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    group: Names,
    step: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply `step` to each `group` of facts, then join to `lookup`, using a single shuffle.

    `group` must include the join key. Salting by the group hash spreads hot keys while keeping each
    group in one partition, so `step` and the join share a partitioning. If a group is itself hot,
    they shuffle separately. `step` receives the grouping columns as `HotKeys`.
    """
    hot_keys, hot_groups = HotKeys.together(facts, on, group)
    if is_broadcastable(lookup) or hot_groups.exist:
        return join_lookup(step(facts, hot_groups), lookup, hot_keys, how)
    salted_key = [*hot_keys.key, _SALT]
    salted_group = salted_key + [
        name for name in hot_groups.key if name not in salted_key
    ]
    salted_facts = _add_salt(
        facts, hot_keys, pmod(xxhash64(*hot_groups.key), SALT_COUNT_COLUMN)
    )
    grouped = step(salted_facts.repartition(*salted_key), HotKeys.none(salted_group))
    return _join_salted(grouped, lookup, hot_keys, how)


def join_distinct(
    facts: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    near_key: Names = (),
) -> DataFrame:
    """Perform a skew-aware `facts.distinct().join(lookup, on, how)`, shuffling the facts once.

    `near_key` is a small, nearly unique set of columns that includes `on`. If provided, hot key
    detection reads only these columns.
    """

    def deduplicate(df: DataFrame, group_keys: HotKeys) -> DataFrame:
        return deduplicate_by_sort(df, leading=group_keys.key)

    return join_grouped(
        facts, lookup, on, how, group=near_key or facts.columns, step=deduplicate
    )


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on keys that have many distinct rows on both sides.

    Each key's cross product is split into tiles of about a thousand rows per side and distributed
    across tasks. The cost is still proportional to the output size, so filter both sides first.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(F.count("*") / _TILE_SIDE).alias(name))

    grid_sizes = materialize(
        count_buckets(left, "_rows").join(count_buckets(right, "_columns"), key)
    )

    def partition_by_tile(
        df: DataFrame, tile_row: Column, tile_col: Column
    ) -> DataFrame:
        joined = join_lookup(df, grid_sizes, key, "inner")
        tiled = joined.select(
            *df.columns, tile_row.alias("_row"), tile_col.alias("_column")
        )
        return tiled.repartition(
            shuffle_partitions(df.sparkSession), key, "_row", "_column"
        )

    left_tiles = partition_by_tile(
        left, pmod(xxhash64(*left.columns), "_rows"), _explode_range("_columns")
    )
    right_tiles = partition_by_tile(
        right, _explode_range("_rows"), pmod(xxhash64(*right.columns), "_columns")
    )
    return left_tiles.join(right_tiles, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup whose size Spark likely overestimates, unless already broadcastable.

    An accurate size at planning time can enable a broadcast join and avoid shuffling the facts.
    """
    return lookup if is_broadcastable(lookup) else materialize(lookup)


def _add_salt(df: DataFrame, hot_keys: HotKeys, salt: Column) -> DataFrame:
    return hot_keys.with_pieces(df).select(*df.columns, salt.alias(_SALT))


def _join_salted(
    salted_facts: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    salted_lookup = _add_salt(lookup, hot_keys, _explode_range(SALT_COUNT_COLUMN))
    return _equi_join(
        salted_facts, salted_lookup, [*hot_keys.key, _SALT], how, condition
    ).drop(_SALT)


def _equi_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"how must be one of {_LOOKUP_JOINS}")
    aliases = {name: f"_lookup_{name}" for name in key}
    predicates = [col(name) == col(alias) for name, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(lookup.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
