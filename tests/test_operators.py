"""Tests for generic operators on skewed data, against plain Spark and Python equivalents."""

import logging
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, spark_partition_id

from cartmill.errors import KeyViolationError
from cartmill.operators import joins
from cartmill.operators.as_of import SHORT_HISTORY_THRESHOLD, join_as_of
from cartmill.operators.components import connected_components
from cartmill.operators.constraints import check_key, reject_bad_keys
from cartmill.operators.dedup import (
    distinct_partitioned_by,
    merge_by_priority,
    keep_first,
    keep_last,
)
from cartmill.operators.ordered import OrderedRows, count_below, sort_and_number
from cartmill.operators.skew import HotKeys
from cartmill.operators.subtotals import with_subtotals
from cartmill.schemas import CARTS
from tests.compare import assert_rows_equal, rows
from tests.shop import create_df, make_cart_line

HOT_KEY = 1


@pytest.fixture(scope="module")
def facts(spark):
    """Return 600 rows in four partitions: half with the hot key, some with a null `key` or `value`."""
    rng = random.Random(0)
    keys = [HOT_KEY] * 300 + [None] * 6 + [rng.randrange(2, 90) for _ in range(294)]
    rng.shuffle(keys)
    values = [
        (key, number, rng.choice([None, None, -2, 3, 7]))
        for number, key in enumerate(keys)
    ]
    return create_df(spark, "key bigint, number int, value int", values).repartition(
        4, "number"
    )


def max_partition_size(df):
    return max(Counter(rows(df.select(spark_partition_id()))).values())


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    schema = "key int, seq int, text string"
    df = create_df(
        spark, schema, [(1, 2, "b"), (1, 1, None), (None, 4, "d"), (None, 3, "c")]
    )
    assert_rows_equal(keep_first(df, "key", "seq"), [(1, 1, None), (None, 3, "c")])
    assert_rows_equal(
        keep_last(df, "key", ["seq", "text"]), [(1, 2, "b"), (None, 4, "d")]
    )


def test_lower_priority_source_only_adds_missing_keys(spark):
    primary = create_df(
        spark, "key int, seq int, text string", [(1, 9, None), (1, 10, "late")]
    )
    fallback = create_df(spark, "key int, seq int", [(1, 1), (2, 3), (2, 2)])
    assert_rows_equal(
        merge_by_priority([primary, fallback], "key", "seq"),
        [(1, 9, None), (2, 2, None)],
    )


@pytest.mark.usefixtures("any_size")
def test_distinct_partitioned_by_matches_distinct(facts):
    duplicated_df = facts.drop("number")
    assert_rows_equal(
        distinct_partitioned_by(duplicated_df, "key"), set(rows(duplicated_df))
    )


@pytest.mark.usefixtures("as_if_large")
def test_split_isolates_only_hot_keys(facts):
    hot_df, remaining_df = HotKeys(facts, "key").split(facts)
    assert_rows_equal(hot_df.groupBy("key").count(), [(HOT_KEY, 300)])
    assert remaining_df.count() == 300
    assert not HotKeys(facts, "number").exist


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup = create_df(
        spark,
        "key int, name string",
        [(HOT_KEY, "a"), (HOT_KEY, "b"), (5, "c"), (None, "d")],
    )
    assert_rows_equal(
        joins.join_lookup(facts, lookup, "key", how),
        rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(spark, facts):
    lookup = create_df(spark, "key bigint, name string", [(HOT_KEY, "a")])
    assert max_partition_size(facts.join(lookup, "key", "left")) > 300
    assert max_partition_size(joins.join_lookup(facts, lookup, "key")) < 300


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "columns", [["key", "number"], ["key"]], ids=["hot_key", "hot_copies"]
)
def test_join_distinct_matches_distinct_then_join(spark, facts, columns):
    duplicated_df = facts.union(facts).select(columns)
    lookup = create_df(spark, "key bigint, name string", [(HOT_KEY, "a"), (5, "c")])
    joined_df = joins.join_distinct(duplicated_df, lookup, "key")
    assert_rows_equal(
        joined_df, rows(duplicated_df.distinct().join(lookup, "key", "left"))
    )
    assert max_partition_size(joined_df) < 300


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts):
    with pytest.raises(ValueError, match="how must be"):
        joins.join_lookup(facts, facts, "key", "full")


def test_tiled_join_matches_plain_join(facts, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_SIDE", 16)
    left = facts.where("number < 100").select("key", "number")
    right = facts.where("number >= 500").select("key", "value")
    assert_rows_equal(
        joins.join_in_tiles(left, right, "key"), rows(left.join(right, "key"))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group", [[], ["key"]])
def test_partitioned_scans_match_window_functions(facts, group):
    value = col("value")
    window = Window.partitionBy(*group).orderBy("number")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = facts.select(
        "*",
        F.sum(value).over(window),
        F.max(value).over(window),
        last(value, ignorenulls=True).over(preceding_window),
        first(value, ignorenulls=True).over(following_window),
        F.sum(value).over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    ordered = OrderedRows.of(facts, "number", group)
    scanned = (
        ordered.running_sum(a=value)
        .running_max(b=value)
        .previous(c=value)
        .following(d=value)
    )
    assert_rows_equal(scanned.remaining_sum(e=value).rows, rows(expected))


@pytest.mark.usefixtures("as_if_large")
def test_count_below_counts_strictly_smaller_values(facts):
    keys = [key for (key,) in rows(facts.select("key").dropna())]
    expected = [
        (key, keys.count(key), sum(other < key for other in keys)) for key in set(keys)
    ]
    assert_rows_equal(count_below(facts.dropna(subset="key"), "key"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_partitions_in_order(facts):
    numbered_df = sort_and_number(facts, "place", desc("number")).select(
        "place", "number"
    )
    assert rows(numbered_df) == [
        (row_number, 600 - row_number) for row_number in range(1, 601)
    ]
    assert max_partition_size(numbered_df) < 300


@pytest.mark.usefixtures("any_size")
def test_as_of_join_finds_latest_version_in_long_and_short_histories(spark, facts):
    history = [
        (HOT_KEY, time, -time)
        for time in range(50, 50 + 10 * SHORT_HISTORY_THRESHOLD, 5)
    ]
    history += [(key, time, key + time) for key in range(2, 60) for time in (100, 300)]
    versions = create_df(spark, "key bigint, number int, held int", history)

    def get_value_as_of(key, time):
        candidates = [
            (valid_from, value)
            for k, valid_from, value in history
            if k == key and valid_from <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (key, time, value, get_value_as_of(key, time))
        for key, time, value in rows(facts)
    ]
    assert_rows_equal(join_as_of(facts, versions, "key", "number", "held"), expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *((1000, leaf) for leaf in range(900, 950)), (-7, -7)]
    expected = [(node, 0, 200) for node in chain]
    expected += [(node, 900, 51) for node in (1000, *range(900, 950))] + [(-7, -7, 1)]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_subtotals_include_grand_total_for_empty_input(facts):
    assert_rows_equal(
        with_subtotals(facts.limit(0), [["key"]], F.count("*")), [(0, None, 0)]
    )


@pytest.mark.usefixtures("any_size")
def test_rejects_all_rows_with_null_or_duplicate_keys(facts):
    key_counts = Counter(key for key, *_ in rows(facts))
    reasons = {
        key: "repeated_key" if count > 1 else None for key, count in key_counts.items()
    }
    reasons[None] = "null_key"
    assert_rows_equal(
        reject_bad_keys(facts, ["key"]),
        [(*row, reasons[row[0]]) for row in rows(facts)],
    )


def test_check_key_warns_or_fails_depending_on_mode(spark, caplog):
    lines = create_df(
        spark,
        CARTS,
        [
            make_cart_line(1, 1, 1),
            make_cart_line(1, 2, 1),
            make_cart_line(2, 1, None),
            make_cart_line(3, 1, 1),
        ],
    )
    with caplog.at_level(logging.WARNING):
        check_key(lines, CARTS, "warn")
    assert (
        "2 values of (cart_id, product_id) are null or repeated, in 3 rows"
        in caplog.text
    )
    with pytest.raises(KeyViolationError):
        check_key(lines, CARTS, "fail")
    check_key(lines.where("cart_id = 3"), CARTS, "fail")
