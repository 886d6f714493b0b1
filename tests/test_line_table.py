"""Tests for upserts into large tables, matching rows on any single key column."""

import pytest

from cartmill.errors import BadDataError
from cartmill.incremental.upserts import LineTable
from cartmill.operators.constraints import check_key
from cartmill.schemas import ID, Table, record
from tests.compare import assert_rows_equal
from tests.shop import create_df

LINES = Table("lines", record(cart=ID, user=ID, value=ID), key=("cart", "user"))


def create_changes_df(spark, added, removed=()):
    rows = [*((*row, False) for row in added), *((*key, None, True) for key in removed)]
    return create_df(spark, "cart long, user long, value long, _deleted boolean", rows)


def test_upsert_replaces_rows_by_either_key_column_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("cartmill.incremental.upserts.REWRITE_AFTER", 2)
    table = LineTable(warehouse, LINES)
    table.upsert(
        create_changes_df(spark, [(1, 1, 1), (2, 2, 1), (None, 2, 1), (None, None, 1)]),
        1,
    )
    table.upsert(
        create_changes_df(spark, [(1, 2, 2), (3, 3, 2)], removed=[(1, None)]), 2
    )
    table.upsert(create_changes_df(spark, [(2, 2, 3)], removed=[(None, 2)]), 3)
    removed_df, added_df = table.change_since(1)
    assert_rows_equal(removed_df, [(1, 1, 1), (2, 2, 1), (None, 2, 1)])
    assert_rows_equal(added_df, [(3, 3, 2), (2, 2, 3)])

    table.upsert(create_changes_df(spark, [(4, 4, 4)], removed=[(3, None)]), 4)
    assert table.change_since(1) is None
    assert_rows_equal(table.read(), [(None, None, 1), (2, 2, 3), (4, 4, 4)])


def test_rows_that_fail_validation_are_not_published(spark, warehouse):
    table = LineTable(warehouse, LINES)
    with pytest.raises(BadDataError):
        duplicated_df = create_changes_df(spark, [(1, 1, 1)] * 2)
        table.upsert(duplicated_df, 1, lambda df: check_key(df, LINES, "fail"))
    assert table.version == 0
