"""Tests that streaming results match batch SQL regardless of batching, order and restarts."""

import random

import pytest
from cartmill.streaming import jobs, lines
from tests.compare import assert_rows_equal
from tests.shop import append_input_file, at, item, money, raw_cart, raw_user, response

STREAMED_TABLES = ("api_responses", "raw_carts", "raw_users")


def test_newer_record_reassigns_cart_and_stale_record_is_ignored(spark, shop, output):
    source = shop(raw_carts=[raw_cart(1, 1, 7, [item(1, quantity=2)], 10, at(1))])
    assert_rows_equal(
        jobs.stream_user_spend(spark, source, str(output)), [(7, 1, money(10), 2)]
    )
    newer_record = raw_cart(2, 1, 8, None, 30, at(2))
    stale_record = raw_cart(3, 1, 9, [], 99, at(0))
    append_input_file(source, "raw_carts", [newer_record, stale_record])
    assert_rows_equal(
        jobs.stream_user_spend(spark, source, str(output)), [(8, 1, money(30), 0)]
    )


def test_late_user_details_join_within_seven_days_after_cart(spark, shop):
    fetch_times = [at(1), at(1, microseconds=1), at(8), at(8, microseconds=1)]
    source = shop(
        raw_carts=[raw_cart(1, None, 7, [], fetched_at=at(1))],
        raw_users=[
            raw_user(seq, 7, fetched_at=fetched_at)
            for seq, fetched_at in enumerate(fetch_times)
        ],
    )
    pairs = jobs.stream_late_user_details(spark, source)
    assert_rows_equal(
        pairs.select("user_seq", "wait_seconds"), [(1, 0), (2, 7 * 24 * 3600)]
    )


def test_malformed_responses_are_quarantined(spark, shop, output, warehouse):
    # The truncated JSON body is synthetic test data.
    responses = [
        response(1, "carts", '{"carts": ['),
        response(2, "carts", [{"products": [None]}]),
    ]
    stored = jobs.stream_cart_json_ingest(
        spark, shop(api_responses=responses), str(output)
    )
    assert_rows_equal(stored.select("response_id", "line_pos"), [(2, 0)])
    rejected = warehouse.rejected(lines.INGESTED_LINES)
    assert_rows_equal(
        rejected.select("response_id", "reject_reason"), [(1, "bad_json")]
    )
