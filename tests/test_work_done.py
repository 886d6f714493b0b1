"""Tests that bound the number of rows jobs read and shuffle, using Spark task metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager

import pytest

from cartmill.baskets.contents import Baskets
from cartmill.baskets.pairs import frequent_pairs, count_neighbours
from cartmill.incremental.live_warehouse import LiveWarehouse
from cartmill.incremental.upserts import KeyedTable
from cartmill.marts import jobs as marts
from cartmill.reports import jobs as reports
from cartmill.schemas import (
    BASE_TABLES,
    CARTS,
    COUNT,
    ID,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    Table,
    record,
)
from cartmill.sources.tables import read_tables
from cartmill.streaming import late_details
from tests.compare import assert_rows_equal
from tests.shop import (
    at,
    create_df,
    make_cart_line,
    product,
    raw_cart,
    raw_product,
    raw_user,
    make_user,
)


@contextmanager
def work_done(spark):
    """Yield a Counter that is populated on exit with the block's `read` and `shuffled` row counts."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {sid for job in jobs for sid in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = context._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
    assert metrics["read"]


def test_products_below_min_support_are_pruned_before_pairing(spark):
    lines = create_df(
        spark, CARTS, [make_cart_line(n // 500, 1, n) for n in range(10_000)]
    )
    with work_done(spark) as metrics:
        assert frequent_pairs(Baskets.of(lines)).isEmpty()
    assert metrics["shuffled"] < 30_000


@pytest.mark.parametrize("size", [1000, 4000])
def test_count_neighbours_avoids_pair_explosion_for_identical_large_baskets(
    spark, size
):
    lines = create_df(
        spark,
        CARTS,
        [make_cart_line(cart_id, 1, n) for cart_id in range(3) for n in range(size)],
    )
    with work_done(spark) as metrics:
        assert_rows_equal(
            count_neighbours(Baskets.of(lines)), [(n, size - 1) for n in range(size)]
        )
    assert metrics["shuffled"] < 20 * size


@pytest.mark.parametrize(
    "job",
    [
        reports.top_categories,
        reports.category_brand_rollup,
        reports.top_category_per_city,
        marts.user_transactions,
        marts.enriched_transactions,
    ],
)
def test_skew_handling_adds_at_most_one_scan_of_cart_lines(
    spark, shop, as_if_large, job
):
    lines = [make_cart_line(n, n % 2, n % 3) for n in range(5000)]
    source = shop(
        carts_table=lines, users_table=[make_user(1)], products_table=[product(1)]
    )
    with work_done(spark) as metrics:
        result = job(spark, source)
        if job.__module__ == reports.__name__:
            result.collect()
    assert metrics["read"] < 2.1 * len(lines)


def test_sparse_key_lookup_reads_few_pages_of_large_table(spark, warehouse):
    totals = KeyedTable(
        warehouse, Table("totals", record(id=ID, total=COUNT), key=("id",))
    )
    totals.upsert(spark.range(0, 3_000_000, 1, 2).selectExpr("id", "1 AS total"), 1)
    lookup_keys = range(0, 3_000_000, 250_000)
    with work_done(spark) as metrics:
        result = totals.read(create_df(spark, "id long", [(n,) for n in lookup_keys]))
        assert_rows_equal(result, [(n, 1) for n in lookup_keys])
    assert metrics["read"] < 10_000


def test_product_update_rewrites_only_affected_lines_and_duplicate_is_noop(
    spark, shop, warehouse, output
):
    source = shop(
        users_table=[make_user(1)],
        carts_table=[
            make_cart_line(cart_id, 1, n) for cart_id in range(20) for n in range(10)
        ],
        raw_products=[raw_product(1, 1, 70), raw_product(2, 1, 70, fetched_at=at(1))],
    )
    users, products, carts = read_tables(
        spark, source, RAW_USERS, RAW_PRODUCTS, RAW_CARTS
    )
    live_warehouse = LiveWarehouse(warehouse)
    live_warehouse.start(*read_tables(spark, source, *BASE_TABLES))
    for seq in (1, 2):
        live_warehouse.apply(users, products.where(f"seq = {seq}"), carts)

    version_dirs = sorted(output.glob("enriched_transactions/0*/rejected=false"))
    row_counts = [
        spark.read.parquet(str(path)).where("NOT _deleted").count()
        for path in version_dirs
    ]
    assert row_counts == [200, 20, 0]


def test_batch_reads_only_its_own_and_adjacent_week_partitions(
    spark, warehouse, output
):
    def write_batch(version, carts=(), users=()):
        raw_dfs = create_df(spark, RAW_CARTS, carts), create_df(spark, RAW_USERS, users)
        late_details.store_batch(
            warehouse, late_details.union_buyer_records(*raw_dfs), version
        )

    write_batch(
        1,
        carts=[
            raw_cart(week, week, 1, [], fetched_at=at(7 * week)) for week in range(100)
        ],
    )
    week_dirs = sorted(output.glob("seen_buyer_records/[0-9]*"))
    for week_dir in week_dirs[5:-5]:
        # Deliberately corrupt the file so the test fails if this partition is read.
        next(week_dir.glob("*/*.parquet")).write_bytes(b"unreadable")

    late_and_new_users = [
        raw_user(1, 1, fetched_at=at(8)),
        raw_user(2, 1, fetched_at=at(7 * 99 + 1)),
    ]
    for _ in range(2):
        write_batch(2, users=late_and_new_users)
    pairs = warehouse.read(late_details.LATE_DETAILS).select("cart_seq", "user_seq")
    assert_rows_equal(pairs, [(1, 1), (99, 2)])
