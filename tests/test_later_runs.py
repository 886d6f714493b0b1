"""Tests for repeated job runs on incremental sources."""

import pytest

from cartmill.cli import superseded
from cartmill.errors import BadDataError, StorageError
from cartmill.incremental import merges
from cartmill.incremental.jobs import incremental_warehouse_refresh, reload_late_days
from cartmill.incremental.live_warehouse import LiveWarehouse, count_row_changes
from cartmill.plans import refresh
from cartmill.plans.jobs import daily_full_refresh, free_superseded_writes
from cartmill.plans.stages import Journal, run_stages
from cartmill.quality.jobs import daily_volume_check, missing_source_keys
from cartmill.schemas import (
    BASE_TABLES,
    CART_DETAILS,
    CARTS,
    ENRICHED_TRANSACTIONS,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    USER_TRANSACTIONS,
    USERS,
    WAREHOUSE_TABLES,
)
from cartmill.sketches.jobs import approx_rolling_buyers
from cartmill.sources.tables import read_tables
from cartmill.storage.warehouse import Warehouse
from tests.compare import assert_rows_equal, records, rows
from tests.shop import (
    at,
    create_df,
    item,
    make_cart_line,
    money,
    product,
    raw_cart,
    raw_product,
    raw_user,
    response,
    make_user,
)


def test_late_record_merge_into_daily_sketch_is_idempotent(spark, shop, output):
    initial_carts = [raw_cart(n, n, n, []) for n in range(1000)]
    late_carts = [raw_cart(5000, 1, 5000, [])]
    approx_rolling_buyers(spark, shop(raw_carts=initial_carts), str(output))
    for carts in (late_carts, late_carts, initial_carts + late_carts):
        (daily_row,) = records(
            approx_rolling_buyers(spark, shop(raw_carts=carts), str(output))
        )
        assert daily_row["records"] == 1001
        assert abs(daily_row["buyers_day"] - 1001) <= 10


def test_late_line_reload_is_idempotent(spark, shop, output):
    initial_carts = [
        raw_cart(1, 1, 1, [item(1)] * 5),
        raw_cart(2, 2, 1, [item(1)], fetched_at=at(1)),
    ]
    late_carts = [raw_cart(3, 3, 1, [item(1, price=7)])]
    reload_late_days(spark, shop(raw_carts=initial_carts), str(output))
    for carts in (late_carts, late_carts, initial_carts + late_carts):
        assert_rows_equal(
            reload_late_days(spark, shop(raw_carts=carts), str(output)),
            [
                (at(0).date(), 6, 1, True, money(307)),
                (at(1).date(), 1, 0, False, money(60)),
            ],
        )


def test_live_tables_match_full_rebuild_after_failed_batch(
    spark, odd_shop, warehouse, monkeypatch
):
    users, products, lines = base_dfs = read_tables(spark, odd_shop, *BASE_TABLES)
    raw_users, raw_products, raw_carts = raw_dfs = read_tables(
        spark, odd_shop, RAW_USERS, RAW_PRODUCTS, RAW_CARTS
    )
    warehouse.replace(USERS, merges.merge_users(users, raw_users, raw_carts))
    warehouse.replace(PRODUCTS, merges.merge_products(products, raw_products))
    warehouse.replace(CARTS, merges.merge_carts(lines, raw_carts))
    rebuild_stages = refresh.stages_from_base(warehouse, warehouse.folder.path)
    run_stages(rebuild_stages, Journal(warehouse.folder, None))

    def raise_storage_error(*_):
        raise StorageError("made up for the test")

    live = LiveWarehouse(Warehouse(warehouse.folder / "live"))
    live.start(*base_dfs)
    snapshot = live.snapshot()
    with monkeypatch.context() as patched, pytest.raises(StorageError):
        patched.setattr("cartmill.marts.summaries.summarize_users", raise_storage_error)
        live.apply(*(df.where("pmod(hash(seq), 2) = 1") for df in raw_dfs))
    live.apply(*(df.where("pmod(hash(seq), 2) = 0") for df in raw_dfs))

    for table in WAREHOUSE_TABLES:
        assert_rows_equal(live.read(table), rows(warehouse.read(table)))
    for table in (USER_TRANSACTIONS, ENRICHED_TRANSACTIONS, CART_DETAILS):
        assert_rows_equal(live.rejected(table), rows(warehouse.rejected(table)))
    expected = (
        count_row_changes(table, old_df, warehouse.read(table))
        for table, old_df in snapshot.rows.items()
    )
    assert_rows_equal(
        live.changes_since(snapshot),
        [row for counts in expected for row in rows(counts)],
    )


def test_incremental_refresh_ignores_stale_records_and_is_idempotent(
    spark, shop, output
):
    source = shop(
        users_table=[make_user(1)],
        products_table=[product(1)],
        carts_table=[
            make_cart_line(1, 1, 1),
            make_cart_line(1, 1, 1),
            make_cart_line(2, 1, 1),
            make_cart_line(3, 2, 1),
        ],
        raw_users=[raw_user(1, 1, fetched_at=at(1)), raw_user(2, 1, city="Old")],
        raw_products=[raw_product(1, 1, 50, fetched_at=at(1)), raw_product(2, 1, 70)],
        raw_carts=[
            raw_cart(1, 1, 2, [], fetched_at=at(1)),
            raw_cart(2, 1, 1, [item(1)]),
        ],
    )
    expected = [
        ("users_table", 1, 2, 1, 0),
        ("products_table", 1, 0, 0, 1),
        ("carts_table", 4, 2, 0, 2),
        ("user_transactions", 1, 2, 1, 0),
        ("enriched_transactions", 2, 2, 2, 2),
        ("user_summaries", 1, 2, 1, 0),
        ("category_sales_summary", 1, 0, 0, 1),
        ("cart_details", 1, 2, 1, 0),
    ]
    assert_rows_equal(
        incremental_warehouse_refresh(spark, source, str(output)), expected
    )
    rerun_df = incremental_warehouse_refresh(spark, source, str(output), batches=1)
    assert_rows_equal(
        rerun_df, [(name, after, after, 0, 0) for name, _, after, *_ in expected]
    )


def test_renamed_source_key_is_reported_and_fails_refresh_when_required(
    spark, shop, output
):
    product_record = {
        "id": None,
        "title": "Tent",
        "category": "tents",
        "brand": "Peak",
        "price": 60,
    }
    cart_record = {"id": 1, "user_id": 1, "total": 60, "products": None}
    responses = [
        response(1, "products", [product_record, 7]),
        response(2, "carts", [cart_record]),
    ]
    source = shop(api_responses=responses)
    unflagged_rows = [(1, key, "products", 2, 1, False) for key in product_record]
    assert_rows_equal(
        missing_source_keys(spark, source),
        [*unflagged_rows, (2, "userId", "carts", 1, 1, True)],
    )
    with pytest.raises(BadDataError, match="userId"):
        daily_full_refresh(spark, source, str(output), require_keys=True)
    assert not list(output.glob("*/_published"))


def test_cleanup_lists_both_versions_and_retains_only_latest(spark, shop):
    source = shop(
        carts_table=[make_cart_line(1, 1, 1)] * 2,
        raw_carts=[raw_cart(1, 1, 1, [item(1)])],
    )
    writes = rows(free_superseded_writes(spark, source))
    assert len(writes) == 16
    assert {("carts_table", 1, 2, True, 0), ("user_transactions", 1, 0, True, 0)} < set(
        writes
    )
    assert {tuple(write[2:]) for write in writes if write[1] == 2} == {(1, False, 1)}


def test_cleanup_preserves_unpublished_writes_and_writes_from_other_runs(
    spark, output, warehouse
):
    unique_df = create_df(spark, USERS, [make_user(1)])
    duplicated_df = create_df(spark, USERS, [make_user(1)] * 2)
    Warehouse.at(spark, str(output)).replace(USERS, unique_df)
    warehouse.replace(USERS, unique_df)
    warehouse.replace(USERS, duplicated_df)
    with pytest.raises(BadDataError):
        warehouse.replace(USERS, duplicated_df, key_check="fail")

    for _ in range(2):
        warehouse.free_superseded(USERS)
        assert sorted(
            int(path.name[:10]) for path in output.glob("users_table/0*")
        ) == [1, 3, 4]
    assert_rows_equal(
        superseded(spark, str(output)).select("run", "row_count"), [(1, 1), (2, 0)]
    )
    assert warehouse.read(USERS).count() == 2
