"""Test merges, upserts and partition repairs across repeated runs on the same tables."""

import pytest
from pyspark.sql.functions import isnull

from cartmill.incremental import jobs, late_days, totals, upserts
from cartmill.incremental.totals import AggregatedTable
from cartmill.incremental.upserts import DELETED, KeyedTable
from cartmill.schemas import CARTS, COUNT, ID, RAW_CARTS, TEXT, Table, record
from cartmill.sources.records import explode_cart_lines
from tests.compare import assert_rows_equal, rows
from tests.shop import (
    at,
    create_df,
    item,
    make_cart_line,
    money,
    product,
    raw_cart,
    raw_user,
)

STOCK = Table("stock", record(box=ID, colour=TEXT), key=("box",))
COLOURS = Table("colours", record(colour=TEXT, count=COUNT), key=("colour",))


@pytest.fixture
def stock(spark):
    """Return a factory for STOCK upsert batches; a null colour marks the row as deleted."""
    return lambda *records: create_df(spark, STOCK, records).withColumn(
        DELETED, isnull("colour")
    )


@pytest.fixture
def totalled(warehouse):
    details_table = KeyedTable(warehouse, STOCK)
    counts_table = KeyedTable(warehouse, COLOURS)
    return AggregatedTable(
        details_table, counts_table, lambda df: df.groupBy("colour").count()
    )


@pytest.mark.parametrize(
    "job", [jobs.upsert_users_table, jobs.upsert_products_table, jobs.merge_cart_lines]
)
def test_merge_is_idempotent(spark, odd_shop, output, job):
    first_run_df, second_run_df = (job(spark, odd_shop, str(output)) for _ in range(2))
    assert_rows_equal(second_run_df.drop("change"), rows(first_run_df.drop("change")))
    assert second_run_df.where("change IN ('inserted', 'updated')").isEmpty()


def test_upserts_update_and_delete_keys_across_compactions(
    warehouse, totalled, stock, monkeypatch
):
    monkeypatch.setattr(upserts, "REWRITE_AFTER", 1)
    totalled.upsert(stock((1, "red"), (1, "red"), (2, "blue"), (3, "green")), 1)
    totalled.upsert(stock((1, "blue"), (3, None)), 2)
    totalled.upsert(stock((2, "pink")), 2)
    totalled.upsert(stock((2, "green"), (4, "green"), (9, None)), 3)
    assert_rows_equal(
        totalled.details.read(), [(1, "blue"), (2, "green"), (4, "green")]
    )
    assert_rows_equal(totalled.totals.read(), [("blue", 1), ("green", 2)])
    assert warehouse.versions(STOCK) == [2, 3]


def test_totals_recover_after_failure_between_detail_and_totals_writes(
    totalled, stock, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    totalled.upsert(stock((1, "red"), (2, "red")), 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(totals, "add_to_totals", raise_storage_error)
        totalled.upsert(stock((1, "blue")), 2)
    totalled.upsert(stock((3, "blue")), 3)
    assert_rows_equal(totalled.totals.read(), [("red", 1), ("blue", 2)])


def test_category_summary_reflects_updated_and_emptied_carts(spark, shop, output):
    def run_batch(*carts):
        source = shop(
            products_table=[product(1, "tents"), product(2, "rugs")],
            carts_table=[
                make_cart_line(1, 1, 1, total=10),
                make_cart_line(2, 1, 2),
                make_cart_line(None, 1, 1, total=20),
            ],
            raw_carts=carts,
        )
        return jobs.incremental_category_summary(spark, source, str(output))

    updated_cart = raw_cart(1, 1, 1, [item(1, quantity=5), item(9)], total=50)
    expected = [("tents", 2, money(35), 6), ("rugs", 1, money(100), 1)]
    assert_rows_equal(run_batch(updated_cart), expected)
    assert_rows_equal(run_batch(updated_cart), expected)
    assert_rows_equal(run_batch(raw_cart(2, 2, 1, None)), expected[:1])


def test_address_history_orders_by_fetch_time_and_versions_reverted_addresses(
    spark, shop
):
    address_updates = [
        (1, "Elm", 5),
        (2, "Elm", 0),
        (3, "Ash", 3),
        (4, None, 3),
        (5, "Elm", 1),
    ]
    raw_users = [
        raw_user(seq, 7, city=city, fetched_at=at(day))
        for seq, city, day in address_updates
    ]
    history_df = jobs.user_address_history(spark, shop(raw_users=raw_users))
    assert_rows_equal(
        history_df.select("version", "city", "valid_from", "valid_to", "is_current"),
        [
            (1, "Elm", at(0), at(3), False),
            (2, None, at(3), at(5), False),
            (3, "Elm", at(5), None, True),
        ],
    )


def test_repair_overwrites_only_partitions_with_late_arriving_lines(
    spark, output, warehouse
):
    arrivals = [
        (0, [item(1)]),
        (1, [item(2)]),
        (2, [item(3)]),
        (0, [item(4), None]),
        (1, []),
    ]
    carts = [
        raw_cart(n, n, 1, items, fetched_at=at(day))
        for n, (day, items) in enumerate(arrivals)
    ]
    raw_carts_df = create_df(spark, RAW_CARTS, carts)
    table_folder = warehouse.folder
    records_df = late_days.with_lateness(raw_carts_df, table_folder)
    late_days.load_new_days(records_df, table_folder)
    files_after_load = set(output.glob("pull_date=*/*.parquet"))
    late_days.repair_days(records_df, table_folder)
    files_after_repair = set(output.glob("pull_date=*/*.parquet"))
    assert {file.parent.name for file in files_after_load ^ files_after_repair} == {
        "pull_date=2025-03-03"
    }

    late_days.load_new_days(records_df, table_folder)
    late_days.repair_days(records_df, table_folder)
    assert set(output.glob("pull_date=*/*.parquet")) == files_after_repair
    full_load_df = explode_cart_lines(raw_carts_df).select(CARTS.columns)
    assert_rows_equal(
        late_days.read_days(table_folder).select(CARTS.columns), rows(full_load_df)
    )
