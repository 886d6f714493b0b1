"""Tests for sketch accuracy against exact results, and for stratified sampling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cartmill.schemas import CARTS, PRODUCTS, USERS
from cartmill.sketches import estimates, jobs, sampling
from cartmill.sources.tables import read_tables
from tests.compare import assert_rows_equal, rows, run_sql
from tests.shop import at, raw_cart

CARTS_WITH_CITY_SQL = """
    SELECT cart_id, city, lines, value
    FROM (
        SELECT cart_id, max(user_id) AS user_id, count(*) AS lines, max(total_cart_value) AS value
        FROM carts_table WHERE cart_id IS NOT NULL GROUP BY cart_id
    ) LEFT JOIN users_table USING (user_id)
"""


@pytest.fixture(params=["odd_shop", "large_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(result, exact):
    """Compare (key, count, *estimates) rows: keys and counts exactly, estimates within 5% or 2."""
    actual, expected = (
        {key: counts for key, *counts in rows(dataset)} for dataset in (result, exact)
    )
    assert actual.keys() == expected.keys()
    for key, (count, *estimated) in actual.items():
        assert count == expected[key][0]
        assert estimated == pytest.approx(expected[key][1:], rel=0.05, abs=2)


def test_distinct_buyers_and_carts_per_category(spark, source):
    exact_sql = """
        SELECT category, count(*), count(DISTINCT user_id), count(DISTINCT cart_id)
        FROM carts_table LEFT JOIN products_table USING (product_id) GROUP BY category
    """
    assert_estimates_within_tolerance(
        jobs.approx_buyers_per_category(spark, source), run_sql(exact_sql, source)
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, large_shop):
    lines, products = read_tables(spark, large_shop, CARTS, PRODUCTS)
    baseline = estimates.distinct_by_category(lines.coalesce(1), products)
    with_duplicates = estimates.distinct_by_category(
        lines.union(lines).repartition(5), products
    )
    assert_rows_equal(with_duplicates.drop("lines"), rows(baseline.drop("lines")))


def test_rolling_buyers(spark, source):
    exact_sql = """
        WITH visits AS (
            SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, user_id, count(*) AS records
            FROM raw_carts WHERE user_id IS NOT NULL GROUP BY ALL
        )
        SELECT today, (sum(records) FILTER (day = today))::BIGINT,
            count(*) FILTER (day = today),
            count(DISTINCT user_id) FILTER (day > today - 7),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM visits) JOIN visits ON day <= today
        GROUP BY today
    """
    assert_estimates_within_tolerance(
        jobs.approx_rolling_buyers(spark, source), run_sql(exact_sql, source)
    )


def test_rolling_buyers_retains_days_no_longer_in_source(spark, shop, output):
    def run_for_day(day, buyers):
        carts = [
            raw_cart(n, n, buyer, None, fetched_at=at(day))
            for n, buyer in enumerate(buyers)
        ]
        return jobs.approx_rolling_buyers(spark, shop(raw_carts=carts), str(output))

    run_for_day(0, [1, 2, 2, None])
    assert_rows_equal(
        run_for_day(7, [2, 3]), [(at(0).date(), 3, 2, 2, 2), (at(7).date(), 2, 2, 2, 3)]
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, source):
    sql = f"SELECT city, list(value ORDER BY value) FROM ({CARTS_WITH_CITY_SQL}) WHERE value NOT NULL"
    values_by_city = dict(rows(run_sql(f"{sql} GROUP BY city", source)))
    result = rows(jobs.approx_cart_value_quantiles(spark, source))
    assert {city: cart_count for city, cart_count, *_ in result} == {
        c: len(v) for c, v in values_by_city.items()
    }
    for city, cart_count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(values_by_city[city], value)
            upper_rank = bisect_right(values_by_city[city], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.01) * cart_count
                and upper_rank >= (probability - 0.01) * cart_count
            )


def test_heavy_hitters_are_within_error_bounds(spark, source):
    result = rows(jobs.approx_heavy_keys(spark, source))
    for column in ("user_id", "product_id"):
        sql = f"SELECT {column}, count(*) FROM carts_table WHERE {column} NOT NULL GROUP BY ALL"
        counts = Counter(dict(rows(run_sql(sql, source))))
        total = counts.total()
        heavy_hitters = {
            key: tuple(metrics) for name, key, *metrics in result if name == column
        }
        assert {
            key for key, line_count in counts.items() if line_count >= 0.005 * total
        } <= heavy_hitters.keys()
        for key, reported in heavy_hitters.items():
            assert counts[key] >= 0.004 * total
            assert reported == (pytest.approx(counts[key], abs=0.001 * total), total)


def test_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 10000 >= 9961 THEN -2 ELSE id END AS key"
    keys = spark.range(1_000_000, numPartitions=3).selectExpr(key_expr)
    expected = [("key", -1, pytest.approx(5000, abs=1000), 1_000_000)]
    assert rows(estimates.find_heavy_hitters(keys, ["key"])) == expected


def test_stratified_sample_draws_weighted_ten_percent_per_city(
    spark, source, output, warehouse
):
    carts = {
        cart_id: (city, line_count)
        for cart_id, city, line_count, _ in rows(run_sql(CARTS_WITH_CITY_SQL, source))
    }
    stratum_sizes = Counter(city for city, _ in carts.values())
    sample = rows(jobs.sample_carts_by_city(spark, source, str(output)))

    sample_sizes = Counter(city for _, city, *_ in sample)
    assert sample_sizes == {
        city: math.ceil(size / 10) for city, size in stratum_sizes.items()
    }
    for cart_id, city, line_count, size, weight in sample:
        assert (city, line_count) == carts[cart_id]
        assert (size, weight) == (
            stratum_sizes[city],
            stratum_sizes[city] / sample_sizes[city],
        )
    stored = warehouse.read(sampling.SAMPLED_LINES).groupBy("cart_id").count()
    assert_rows_equal(
        stored, [(cart_id, line_count) for cart_id, _, line_count, *_ in sample]
    )


@pytest.mark.usefixtures("as_if_large")
def test_stratified_sample_is_unbiased_and_deterministic_per_seed(spark, large_shop):
    lines, users = read_tables(spark, large_shop, CARTS, USERS)
    carts = estimates.carts_with_city(lines, users)
    sample = rows(sampling.stratified_sample_by_city(carts, seed=1))
    assert_rows_equal(
        sampling.stratified_sample_by_city(carts.repartition(7), seed=1), sample
    )
    assert (
        len(set(sample) & set(rows(sampling.stratified_sample_by_city(carts, seed=2))))
        < len(sample) / 5
    )
    estimated_line_count = sum(
        line_count * weight for _, _, line_count, _, weight in sample
    )
    assert estimated_line_count == pytest.approx(
        lines.dropna(subset="cart_id").count(), rel=0.05
    )
