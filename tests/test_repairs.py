"""Tests for data repair jobs, using edge cases with hand-computed expected results."""

from cartmill.repairs import jobs
from tests.compare import assert_rows_equal
from tests.shop import at, item, product, raw_cart, raw_product, raw_user, make_user


def test_brand_recovery_uses_longest_whole_word_match(spark, shop):
    brands = ["Peak", "peak", "Peak Pro", "A.B", ""]
    titles = [" PEAK pro tent", "peak", "Peak Prop", "Peaky tent", "AxB tent"]
    source = shop(
        raw_products=[
            raw_product(seq, None, 1, brand=brand) for seq, brand in enumerate(brands)
        ],
        raw_carts=[
            raw_cart(1, 1, 1, [item(n, title=title) for n, title in enumerate(titles)])
        ],
    )
    result = jobs.recover_untracked_brands(spark, source).select("product_id", "brand")
    assert_rows_equal(
        result, enumerate(["Peak Pro", "Peak", "Peak", "Peaky tent", "AxB tent"])
    )


def test_missing_price_is_filled_with_latest_price_as_of_cart_time(spark, shop):
    prices = [(2, 20), (2, 21), (3, None), (9, 90), (1, 10)]
    products = [
        raw_product(n, 1, price, fetched_at=at(day))
        for n, (day, price) in enumerate(prices)
    ]
    carts = [
        raw_cart(day, 1, 1, [item(1, None)], fetched_at=at(day)) for day in range(4)
    ]
    source = shop(raw_products=products, raw_carts=carts)
    result = jobs.price_at_cart_time(spark, source).select("seq", "price")
    assert_rows_equal(result, [(0, None), (1, 10), (2, 21), (3, 21)])


def test_backfill_takes_each_users_details_from_single_source(spark, shop):
    source = shop(
        raw_users=[raw_user(1, 1, city=None)],
        raw_carts=[raw_cart(n, n, n, None) for n in (1, 2, 3)],
        users_table=[make_user(1), make_user(2), (3, *[None] * 7), make_user(4)],
    )
    result = jobs.backfill_stub_users(spark, source).select("user_id", "city", "source")
    assert_rows_equal(
        result, [(1, None, "registry"), (2, "Elm", "history"), (3, None, "stub")]
    )


def test_most_frequent_spelling_per_column_is_preferred(spark, shop):
    cities = ["elm", "elm", "ELM ", "Elms", None]
    users = [make_user(n, city=city) for n, city in enumerate(cities)]
    source = shop(users_table=users, products_table=[product(1, "Elm")])
    assert_rows_equal(
        jobs.spelling_variants(spark, source), [("city", "ELM ", "elm", 1)]
    )
