"""Tests for pipeline runs: stage ordering, failures, retries and restarts."""

import csv
import json

import pytest

from cartmill.errors import BadDataError
from cartmill.plans import jobs, stages
from cartmill.plans.stages import Journal, Stage, run_stages
from cartmill.schemas import CATEGORY_SALES_SUMMARY, USER_SUMMARIES, WAREHOUSE_TABLES
from tests.compare import assert_rows_equal, rows
from tests.shop import money


@pytest.fixture
def waits(monkeypatch):
    """Record retry delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(stages, "sleep", delays.append)
    return delays


def make_flaky_stage(calls, name, failures=0, error=OSError, needs=()):
    """Create a stage that records each call and raises `error` on the first `failures` calls."""

    def run():
        calls.append(name)
        if calls.count(name) <= failures:
            raise error(name)

    return Stage(name, run, needs)


def test_failed_stage_is_retried_after_five_seconds(warehouse, waits):
    calls = []
    plan = [
        make_flaky_stage(calls, "a", failures=1),
        make_flaky_stage(calls, "b", needs=["a"]),
    ]
    run_stages(plan, Journal(warehouse.folder))
    assert (calls, waits) == (["a", "a", "b"], [5])


def test_bad_data_error_is_not_retried(warehouse, waits):
    with pytest.raises(BadDataError):
        run_stages(
            [make_flaky_stage([], "a", failures=1, error=BadDataError)],
            Journal(warehouse.folder),
        )
    assert waits == []


@pytest.mark.usefixtures("waits")
def test_failed_retry_blocks_downstream_stages_until_restart(warehouse):
    calls = []
    plan = [
        make_flaky_stage(calls, "a", failures=2),
        make_flaky_stage(calls, "b", needs=["a"]),
        make_flaky_stage(calls, "c"),
    ]
    with pytest.raises(OSError, match="a"):
        run_stages(plan, Journal(warehouse.folder, "monday"))
    assert sorted(calls) == ["a", "a", "c"]

    run_stages(plan, Journal(warehouse.folder, "monday"))
    assert calls[3:] == ["a", "b"]
    assert Journal(warehouse.folder, "monday").finished() == {"a": 2, "b": 2, "c": 1}


def test_restarting_completed_run_is_noop(spark, odd_shop, output):
    result = rows(jobs.daily_refresh_restart(spark, odd_shop, str(output)))
    files = set(output.rglob("*"))
    assert_rows_equal(jobs.daily_refresh_restart(spark, odd_shop, str(output)), result)
    assert set(output.rglob("*")) == files


def test_daily_refresh_from_raw_files_is_repeatable(spark, output, warehouse):
    thumbnail = "https://img.example/catalog/photos/rugs/2/small.png"
    items = [
        {"id": 1, "title": "Tent", "thumbnail": thumbnail, "quantity": 2, "price": 80},
        {
            "id": 2,
            "title": " Mat",
            "thumbnail": thumbnail,
            "quantity": 1,
            "price": 60.5,
        },
        {"id": 3, "title": "Peg", "thumbnail": thumbnail, "quantity": 9, "price": 1},
    ]
    raw_data = {
        "users": [{"id": 1, "firstName": "Ada", "age": 30, "address": {"city": ""}}],
        "products": [{"id": 1, "title": "Tent", "category": "tents", "price": 80}],
        "carts": [
            {"id": 1, "userId": 1, "total": 229.5, "products": items},
            {"id": 2, "userId": 7, "total": 160, "products": items[:1]},
        ],
    }
    (output / "raw").mkdir(parents=True)
    for name, collection in raw_data.items():
        (output / "raw" / f"{name}.json").write_text(
            json.dumps({name: collection}, indent=4)
        )

    totals = rows(jobs.daily_full_refresh(spark, str(output), str(output), strict=True))
    assert_rows_equal(jobs.daily_full_refresh(spark, str(output), str(output)), totals)
    assert {warehouse.version(table) for table in WAREHOUSE_TABLES} == {2}
    assert_rows_equal(
        warehouse.read(USER_SUMMARIES),
        [
            (1, "Ada", money("229.50"), 12, 30, None),
            (7, None, money(160), 2, None, None),
        ],
    )
    assert_rows_equal(
        warehouse.read(CATEGORY_SALES_SUMMARY),
        [("tents", money("194.75"), 4), ("rugs", money("229.50"), 1)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_derived_table_exports_are_sorted_across_files(spark, sample_shop, output):
    def read_exported_column(table, column):
        files = sorted(output.glob(f"exports/{table}/*.csv"))
        assert len(files) > 1
        file_contents = (
            file.read_text(encoding="utf-8").splitlines(keepends=True) for file in files
        )
        return [
            float(row[column])
            for lines in file_contents
            for row in csv.DictReader(lines)
        ]

    jobs.export_derived_tables(spark, sample_shop, str(output))
    for table, column in [
        ("user_transactions", "user_id"),
        ("cart_details", "cart_id"),
    ]:
        assert read_exported_column(table, column) == sorted(
            read_exported_column(table, column)
        )
    sales = read_exported_column("category_sales_summary", "total_sales")
    assert sales == sorted(sales, reverse=True)
