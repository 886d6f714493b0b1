"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from cartmill.ingest.datasets import cart_lines_dataset, products_dataset, users_dataset
from cartmill.marts.summaries import summarize_categories
from cartmill.marts.transactions import enriched_lines, with_buyer_details
from cartmill.operators.dedup import deduplicate_by_sort
from cartmill.operators.joins import join_lookup
from cartmill.reports.facts import distinct_lines, line_sales, cart_totals
from cartmill.schemas import (
    API_RESPONSES,
    CARTS,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    USERS,
)
from cartmill.session import session_settings
from cartmill.sources.responses import CARTS_COLLECTION, parse_records
from cartmill.sources.tables import read_table


@pytest.fixture
def read(spark, sample_shop):
    return lambda table: read_table(spark, sample_shop, table)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_unused_title_and_image_url_columns_are_pruned(read, plan):
    assert "title" not in plan(cart_lines_dataset(read(RAW_CARTS)))
    assert "products" not in plan(users_dataset(read(RAW_USERS), read(RAW_CARTS)))


def test_price_filter_is_pushed_down_to_scan(read, plan):
    products = products_dataset(read(RAW_PRODUCTS), read(RAW_CARTS))
    assert re.search(r"PushedFilters: .*GreaterThan\(price,50", plan(products))


def test_response_body_is_parsed_once_and_dropped_before_explode(read, plan):
    plan_text = plan(parse_records(read(API_RESPONSES), CARTS_COLLECTION))
    assert plan_text.count("parseJson(") == 1
    (body_column,) = re.findall(r"Output \[\d+\]: .*(body#\d+)\]\nBatched", plan_text)
    (generate_node,) = re.findall(r"\) Generate.*\nInput .*", plan_text)
    assert not re.search(rf"{body_column}\b", generate_node)


def test_lines_are_aggregated_before_product_join(read, plan):
    tree, _ = plan(summarize_categories(read(CARTS), read(PRODUCTS))).split("\n\n", 1)
    assert "HashAggregate" in tree.partition("Join")[2]


def test_carts_are_deduplicated_and_aggregated_with_one_shuffle(read, plan):
    assert plan(cart_totals(distinct_lines(read(CARTS)))).count(") Exchange") == 1


def test_lookup_is_broadcast_only_within_threshold(spark, read, plan):
    lines, products = read(CARTS), read(PRODUCTS)

    def broadcasts_products(threshold):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            plan_text = plan(join_lookup(lines, products, "product_id"))
        return bool(re.search(r"BroadcastExchange\nInput .*category", plan_text))

    assert broadcasts_products("1MB") and not broadcasts_products("1KB")


def test_duplicates_are_dropped_before_shuffle(read, plan):
    tree, _ = plan(deduplicate_by_sort(read(CARTS))).split("\n\n", 1)
    assert "WindowGroupLimit" in tree.partition("Exchange")[2]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("join", "table"),
    [(with_buyer_details, USERS), (enriched_lines, PRODUCTS), (line_sales, PRODUCTS)],
)
def test_lines_are_validated_and_joined_with_one_shuffle_per_side(
    read, plan, join, table
):
    assert plan(join(read(CARTS), read(table))).count(") Exchange") == 2
