"""Tests for the five derived tables against hand-calculated results."""

import pytest

from cartmill.errors import BadDataError, KeyViolationError
from cartmill.marts import jobs
from cartmill.schemas import CART_DETAILS, ENRICHED_TRANSACTIONS, USER_TRANSACTIONS
from tests.compare import assert_rows_equal
from tests.shop import make_cart_line, money, product, make_user

STUB_USER = (2, *[None] * 7)


@pytest.mark.usefixtures("any_size")
def test_each_line_is_accepted_or_quarantined_with_reject_reason(
    spark, shop, output, warehouse
):
    source = shop(
        users_table=[
            make_user(1, "ü" * 255),
            STUB_USER,
            make_user(3, postal_code="0" * 20 + " "),
            make_user(4),
        ],
        carts_table=[
            *(
                make_cart_line(1, 1, 1, quantity=None),
                make_cart_line(2, 2, 1),
                make_cart_line(3, 3, 1),
                make_cart_line(4, 9, 1),
            ),
            *(
                make_cart_line(5, 1, 1),
                make_cart_line(5, 1, 1, quantity=2),
                make_cart_line(6, 1, None),
                make_cart_line(7, None, 1),
            ),
        ],
    )
    accepted_df = jobs.user_transactions(spark, source, str(output))
    assert_rows_equal(
        accepted_df.select("cart_id", "city", "quantity"),
        [(1, "Elm", None), (2, None, 1)],
    )
    assert_rows_equal(
        warehouse.rejected(USER_TRANSACTIONS).select("cart_id", "reject_reason"),
        [
            *((3, "postal_code_too_long"), (4, "unknown_user"), (5, "repeated_key")),
            *((5, "repeated_key"), (6, "null_key"), (7, "null_key")),
        ],
    )


def test_enrichment_keeps_unknown_products_and_falls_back_on_list_prices(
    spark, shop, output, warehouse
):
    source = shop(
        products_table=[
            product(1, price=80),
            product(2, name="n" * 256),
            product(None),
        ],
        carts_table=[
            make_cart_line(1, None, 1, price=None),
            make_cart_line(2, 1, 1),
            make_cart_line(3, 1, 9),
            make_cart_line(4, 1, 2),
        ],
    )
    assert_rows_equal(
        jobs.enriched_transactions(spark, source, str(output)).select(
            "cart_id", "price", "brand"
        ),
        [(1, money(80), "Peak"), (2, money(60), "Peak"), (3, money(60), None)],
    )
    rejected_df = warehouse.rejected(ENRICHED_TRANSACTIONS)
    assert_rows_equal(
        rejected_df.select("cart_id", "reject_reason"), [(4, "name_too_long")]
    )


def test_summaries_average_over_lines_and_only_user_mean_is_rounded_twice(spark, shop):
    # Six lines at 10.01 and seven at 10.00 have a mean of 10.0046.
    lines = [make_cart_line(1, 1, n, total="10.01") for n in range(6)]
    lines += [make_cart_line(2, 1, n, quantity=2**31 - 1, total=10) for n in range(7)]
    source = shop(
        users_table=[make_user(1), STUB_USER],
        products_table=[*map(product, range(7)), product(8, "rugs")],
        carts_table=[*lines, make_cart_line(3, 2, 8, quantity=None, total=None)],
    )
    total_quantity = 6 + 7 * (2**31 - 1)
    assert_rows_equal(
        jobs.user_summaries(spark, source),
        [
            (1, "Ada", money("10.01"), total_quantity, 30, "Elm"),
            (2, None, None, None, None, None),
        ],
    )
    assert_rows_equal(
        jobs.category_sales_summary(spark, source),
        [("tents", money("10.00"), total_quantity), ("rugs", None, None)],
    )


def test_cart_details_rejects_line_billed_to_two_users(spark, shop, output, warehouse):
    lines = [
        make_cart_line(1, 1, 1),
        make_cart_line(1, 2, 1),
        make_cart_line(1, 2, 2, price=None),
    ]
    source = shop(users_table=[make_user(1), make_user(2)], carts_table=lines)
    assert_rows_equal(jobs.cart_details(spark, source, str(output)), lines[2:])
    assert_rows_equal(
        warehouse.rejected(CART_DETAILS), [(*row, "repeated_key") for row in lines[:2]]
    )


@pytest.mark.parametrize(
    "job",
    [jobs.user_transactions, jobs.enriched_transactions, jobs.category_sales_summary],
)
def test_strict_mode_fails_on_any_rejected_row(spark, shop, job):
    source = shop(
        products_table=[product(1, "c" * 256)], carts_table=[make_cart_line(1, 1, 1)]
    )
    with pytest.raises(BadDataError, match="is not published"):
        job(spark, source, strict=True)


def test_duplicate_user_key_fails_job_instead_of_duplicating_lines(spark, shop):
    source = shop(
        users_table=[make_user(1), make_user(1, "Eve")],
        carts_table=[make_cart_line(1, 1, 1)],
    )
    with pytest.raises(KeyViolationError):
        jobs.user_transactions(spark, source)
