"""Tests for data quality checks, using edge cases with hand-computed expected results."""

import pytest

from cartmill.errors import KeyViolationError
from cartmill.quality import jobs
from tests.compare import assert_rows_equal
from tests.shop import (
    at,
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


def test_single_null_key_is_reported_and_fails_strict_mode(spark, shop):
    source = shop(
        users_table=[make_user(None), make_user(1)],
        carts_table=[make_cart_line(1, 1, 2), make_cart_line(1, 5, 2)],
    )
    assert_rows_equal(
        jobs.key_violations(spark, source),
        [
            ("users_table", None, None, 1, "null_key"),
            ("carts_table", 1, 2, 2, "repeated"),
        ],
    )
    with pytest.raises(KeyViolationError):
        jobs.key_violations(spark, source, strict=True)


def test_type_checks_use_character_length_and_int32_quantity_sums(spark, shop):
    int32_max = 2**31 - 1
    users = [make_user(1, "🙂" * 255, postal_code=" " * 21), make_user(None, "x" * 300)]
    lines = [
        make_cart_line(1, 1, 1, int32_max),
        make_cart_line(2, 1, 1, 1),
        make_cart_line(3, 2, 1, -int32_max),
        make_cart_line(4, 2, 1, -1),
    ]
    source = shop(users_table=users, carts_table=lines)
    assert_rows_equal(
        jobs.declared_type_violations(spark, source),
        [
            ("users_table", 1, "postal_code", 21, 20),
            ("carts_table", 1, "quantity", 2**31, int32_max),
        ],
    )


def test_orphans_are_expected_only_for_products_never_above_price_threshold(
    spark, shop
):
    lines = [
        make_cart_line(1, 7, 1, price=50),
        make_cart_line(1, None, 1, price=None),
        make_cart_line(None, 7, 2, price=51),
    ]
    assert_rows_equal(
        jobs.foreign_key_orphans(
            spark, shop(carts_table=lines, products_table=[product(None)])
        ),
        [
            ("user_id", 7, 2, 1, False),
            ("product_id", 1, 2, 1, True),
            ("product_id", 2, 1, 0, False),
        ],
    )


def test_totals_are_reconciled_to_the_cent(spark, shop):
    carts = [
        raw_cart(1, 1, 1, [item(1, "0.10", 3), item(2, "0.05", -1)], total="0.25"),
        raw_cart(2, 2, 1, None, total="0.01"),
        raw_cart(3, 3, 1, [item(1), None], total=None),
        raw_cart(4, None, 1, [], total=None),
    ]
    result = jobs.cart_total_mismatches(spark, shop(raw_carts=carts))
    assert_rows_equal(
        result.select("seq", "problem", "line_sum", "difference"),
        [
            (2, "mismatch", 0, money("0.01")),
            (3, "incomplete", None, None),
            (4, "no_total", 0, None),
        ],
    )


def test_dedup_conflicts_ignore_exact_duplicates_and_low_priced_products(spark, shop):
    source = shop(
        raw_users=[
            raw_user(1, None),
            raw_user(2, None),
            raw_user(3, None, "ada", city=None),
        ],
        raw_products=[
            raw_product(1, 5, 50),
            raw_product(2, 5, 60),
            raw_product(3, 5, 61),
        ],
    )
    assert_rows_equal(
        jobs.dedup_conflicts(spark, source),
        [("users", 3, None, 1, "first_name,city"), ("products", 3, 5, 2, "price")],
    )


def test_cart_is_amended_only_if_latest_record_differs_from_first(spark, shop):
    carts = [
        *(raw_cart(1, 1, 7, [item(1)]), raw_cart(2, 1, 8, [item(1)], total=90)),
        *(
            raw_cart(3, 2, 7, [item(1)], fetched_at=at(5)),
            raw_cart(4, 2, 7, [], fetched_at=at(4)),
        ),
    ]
    result = jobs.cart_amendments(spark, shop(raw_carts=carts))
    assert_rows_equal(result, [(1, 2, 1, 2, "user_id,total", -10)])


def test_arrival_delay_is_measured_from_latest_date_seen(spark, shop):
    users = [
        raw_user(seq, 1, fetched_at=at(day)) for seq, day in enumerate([0, 3, 1, 3])
    ]
    result = jobs.arrival_delays(spark, shop(raw_users=users))
    assert_rows_equal(result, [("users", 0, 3, 0.75), ("users", 2, 1, 1.0)])


def test_zero_volume_day_is_flagged_only_if_weekday_baseline_is_high(spark, shop):
    days = [0] * 500 + [7] * 40 + [14] * 45 + [22]
    users = [raw_user(seq, seq, fetched_at=at(day)) for seq, day in enumerate(days)]
    anomalies = jobs.daily_volume_check(spark, shop(raw_users=users)).where(
        "is_unusual"
    )
    assert_rows_equal(anomalies, [("users", at(21).date(), 0, 42.5, True)])


def test_duplicate_response_matches_url_and_body_of_earlier_success(spark, shop):
    api_calls = [("users", 500), ("users", 200), ("carts", 200), ("users", 200)]
    responses = [
        response(n, name, "{}", status) for n, (name, status) in enumerate(api_calls)
    ]
    assert_rows_equal(
        jobs.repeated_responses(spark, shop(api_responses=responses)), [(3, "users", 1)]
    )


def test_duplicate_accounts_match_transitively_but_not_on_blank_strings(spark, shop):
    users = [
        *(make_user(3, "Ada", street="1 Way"), make_user(2, " ADA", street="2 Way")),
        *(make_user(9, "Eve", street="2 way"), make_user(4, "Ada", postal_code="9")),
        *(
            make_user(5, "Áda", street=""),
            make_user(6, None, street=" "),
            make_user(None),
        ),
    ]
    result = jobs.duplicate_account_clusters(spark, shop(users_table=users))
    assert_rows_equal(result, [(2, 2, 3), (3, 2, 3), (9, 2, 3)])


def test_retry_window_is_five_to_sixty_seconds_and_can_span_midnight(spark, shop):
    retry_delays = [4.999999, 5, 33, 60, 60.000001]
    failures = [
        response(n, "users", None, 500, at(1, seconds=-s))
        for n, s in enumerate(retry_delays)
    ]
    source = shop(api_responses=[*failures, response(9, "users", None, 200, at(1))])
    assert_rows_equal(
        jobs.source_pull_report(spark, source),
        [
            ("users", at(0).date(), 5, 5, 3, False),
            ("users", at(1).date(), 1, 0, 0, True),
        ],
    )


def test_schema_drift_counts_only_objects_and_their_top_level_keys(spark, shop):
    responses = [
        response(
            1, "users", [{"id": 1, "address": {"city": "Elm"}}, {}, None, 7], 200, at(0)
        ),
        response(2, "users", [{"id": 1.5}, {"id": None}], 200, at(1)),
    ]
    assert_rows_equal(
        jobs.json_schema_drift(spark, shop(api_responses=responses)).drop("collection"),
        [
            ("id", "number", 2, 1, at(0), at(1)),
            ("id", "null", 1, 1, at(1), at(1)),
            ("address", "object", 1, 3, at(0), at(0)),
        ],
    )
