"""Test market basket analyses against brute-force results, with and without oversized baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from cartmill.baskets import contents, jobs
from tests.compare import assert_rows_equal, rows
from tests.shop import make_cart_line, write_tables


@pytest.fixture(scope="module")
def baskets():
    """Build baskets with a best seller, a 5-itemset, a chain, an isolated pair, singletons and large sets."""
    rng = random.Random(0)
    best_seller_baskets = [
        {1, *rng.sample(range(-2, 25), rng.randrange(1, 5))} for _ in range(60)
    ]
    large_baskets = [
        set(rng.sample(range(-2, 25), size)) for size in (9, 10, 10, 11, 12, 13, 14)
    ]
    chain_baskets = [{product, product + 1} for product in range(100, 112)] * 3
    return [
        *best_seller_baskets,
        *large_baskets,
        *chain_baskets,
        *[{2, 9, 10, 2**40, -1}] * 5,
        {200, 201},
        {300},
        {1},
    ]


@pytest.fixture(scope="module")
def source(baskets, tmp_path_factory):
    lines = [
        make_cart_line(cart_id, None, product)
        for cart_id, basket in enumerate(baskets)
        for product in basket
    ]
    null_key_lines = [
        make_cart_line(None, 1, 1),
        make_cart_line(None, 1, 400),
        make_cart_line(0, 1, None),
        make_cart_line(999, 1, None),
    ]
    duplicate_lines = (
        lines[::7] + [make_cart_line(len(baskets) - 2, 1, 300, quantity=-1)] * 30
    )
    return write_tables(
        tmp_path_factory.mktemp("baskets"),
        2,
        carts_table=lines + null_key_lines + duplicate_lines,
    )


@pytest.fixture(params=["all_ordinary", "some_oversized"], autouse=True)
def split(request, monkeypatch):
    if request.param == "some_oversized":
        monkeypatch.setattr(contents, "MAX_ORDINARY_LINES", 5)


def test_finds_frequent_itemsets_of_every_size(spark, source, baskets):
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (
            ",".join(map(str, itemset)),
            len(itemset),
            cart_count,
            cart_count / len(baskets),
        )
        for itemset, cart_count in support_counts.items()
        if cart_count >= 5
    ]
    assert max(size for _, size, *_ in expected) == 5
    assert_rows_equal(jobs.frequent_product_sets(spark, source), expected)


def test_pagerank_matches_linear_system_solution(spark, source, baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    products = sorted({product for product, _ in pair_counts})
    weights = np.array([[pair_counts[a, b] for b in products] for a in products])
    coefficients = np.eye(len(products)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(products), 0.15 / len(products)))

    result = sorted(rows(jobs.product_co_purchase_rank(spark, source)))
    assert result == [
        (product, np.count_nonzero(row), pytest.approx(score, rel=1e-3))
        for product, row, score in zip(products, weights, scores, strict=True)
    ]
    assert sum(score for *_, score in result) == pytest.approx(1)
