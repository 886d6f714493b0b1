"""Tests for report jobs, using edge cases with hand-computed expected results."""

from cartmill.reports import jobs
from tests.compare import assert_rows_equal
from tests.shop import (
    at,
    item,
    make_cart_line,
    money,
    product,
    raw_cart,
    raw_user,
    make_user,
)


def test_cart_is_counted_once_using_max_total_and_user_id(spark, shop):
    lines = [
        make_cart_line(1, 1, 1, total=10),
        make_cart_line(1, 2, 2, 4, total="10.01"),
        make_cart_line(2, 2, 1, -1, total=20),
    ]
    lines += [
        *lines,
        make_cart_line(3, None, 1, None, total=None),
        make_cart_line(None, 3, 1),
    ]
    result = jobs.season_total_sales(spark, shop(carts_table=lines))
    assert_rows_equal(result, [(3, 1, money("30.01"), 4, money("15.01"))])


def test_equal_spend_shares_a_rank(spark, shop):
    lines = [
        make_cart_line(n, n, 1, total=total)
        for n, total in enumerate([50, 70, 70, None])
    ]
    result = jobs.user_true_spend(spark, shop(carts_table=lines))
    assert_rows_equal(result.select("user_id", "spend_rank"), enumerate([3, 1, 1, 4]))


def test_revenue_share_covers_all_categories_and_falls_back_to_list_price(spark, shop):
    source = shop(
        products_table=[product(1, "b", price=30), product(2, "a"), product(3, "c")],
        carts_table=[
            make_cart_line(1, 1, 1, price=None),
            make_cart_line(1, 1, 2, price=30),
            make_cart_line(1, 1, 3, price=15),
        ],
    )
    result = jobs.top_categories(spark, source, count=2)
    assert_rows_equal(
        result.select("place", "category", "revenue_share"),
        [(1, "a", 0.4), (2, "b", 0.4)],
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark, shop):
    lines = [
        make_cart_line(1, 1, n, price=revenue)
        for n, revenue in enumerate([80, 15, 5, 0])
    ]
    result = jobs.product_abc_classes(spark, shop(carts_table=lines))
    assert_rows_equal(result.select("product_id", "abc_class"), enumerate("ABC"))


def test_seven_day_rolling_window_includes_days_without_sales(spark, shop):
    cart_records = [(1, 0, 10), (2, 7, 5), (1, 9, 99), (None, 9, 99)]
    carts = [
        raw_cart(n, cart_id, 1, [], total, at(day))
        for n, (cart_id, day, total) in enumerate(cart_records)
    ]
    zero_sales_rows = [(at(day).date(), 0, 0, 0, 10, 10) for day in range(1, 7)]
    assert_rows_equal(
        jobs.daily_sales_trend(spark, shop(raw_carts=carts)),
        [
            (at(0).date(), 1, 1, 10, 10, 10),
            *zero_sales_rows,
            (at(7).date(), 1, 1, 5, 5, 15),
        ],
    )


def test_equal_values_get_equal_rfm_scores(spark, shop):
    carts = [
        raw_cart(n, n, n, [], total, at(n))
        for n, total in enumerate([10, 10, 10, 20, 30])
    ]
    result = jobs.buyer_rfm_scores(spark, shop(raw_carts=carts))
    assert_rows_equal(
        result.select(
            "recency_days", "recency_score", "frequency_score", "spend_score"
        ),
        [(4, 1, 1, 1), (3, 2, 1, 1), (2, 3, 1, 1), (1, 4, 1, 4), (0, 5, 1, 5)],
    )


def test_sales_are_attributed_to_buyer_city_as_of_cart_time(spark, shop):
    city_history = [(1, "Elm"), (3, "Ash"), (4, None)]
    source = shop(
        raw_users=[
            raw_user(day, 7, city=city, fetched_at=at(day))
            for day, city in city_history
        ],
        raw_carts=[raw_cart(day, day, 7, [], 2**day, at(day)) for day in range(5)],
    )
    result = jobs.sales_by_city_at_cart_time(spark, source)
    assert_rows_equal(result, [("Elm", 1, 2, 6), ("Ash", 1, 1, 8), (None, 1, 2, 17)])


def test_amending_previous_season_cart_does_not_count_as_retention(spark, shop):
    source = shop(
        users_table=[make_user(1), make_user(2)],
        carts_table=[make_cart_line(10, 1, 1), make_cart_line(20, 2, 1)],
        raw_users=[raw_user(1, 2, city=None), raw_user(2, 3, city="Ash")],
        raw_carts=[
            raw_cart(1, 10, 1, [item(1)]),
            raw_cart(2, 21, 2, None),
            raw_cart(3, 30, 3, []),
        ],
    )
    assert_rows_equal(
        jobs.buyers_won_and_lost(spark, source), [("Elm", 1, 0, 1), ("Ash", 0, 1, 0)]
    )
