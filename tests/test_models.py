"""Tests for models on small synthetic datasets with known results and on held-out sample data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from cartmill.models import jobs
from cartmill.models.demand import forecast_demand
from cartmill.schemas import PRODUCTS, RAW_CARTS
from cartmill.sources.tables import read_tables
from tests.compare import assert_rows_equal, records, rows, run_sql
from tests.odd_shop import generate_edge_case_tables
from tests.shop import (
    at,
    create_df,
    item,
    make_cart_line,
    product,
    raw_cart,
    raw_product,
    make_user,
)

RAW_LINES_SQL = """(
    SELECT seq, user_id, make_timestamp(epoch_us(fetched_at))::DATE AS day,
        generate_subscripts(products, 1) AS line_pos, unnest(products, recursive := true)
    FROM raw_carts
)"""


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_products_by_user(source, condition):
    sql = f"SELECT DISTINCT user_id, id FROM {RAW_LINES_SQL} WHERE user_id NOT NULL AND id NOT NULL"
    pairs = rows(run_sql(f"{sql} AND {condition}", source))
    return {user_id: set(products) for user_id, products in group_by_key(pairs).items()}


@pytest.mark.parametrize(
    "job",
    [
        jobs.recommend_products,
        jobs.repeat_purchase_score,
        jobs.category_demand_forecast,
    ],
)
def test_records_on_or_after_cutoff_are_ignored(spark, shop, odd_shop, job):
    tables = generate_edge_case_tables()
    cutoff = at(63)
    training_carts = [cart for cart in tables["raw_carts"] if cart[-1] < cutoff]
    cart_at_cutoff = raw_cart(1001, 1001, 1, [item(2), item(55)], fetched_at=cutoff)
    modified_source = shop(
        raw_carts=[*training_carts, cart_at_cutoff],
        products_table=tables["products_table"],
    )
    expected = rows(job(spark, odd_shop, cutoff=cutoff.date()))
    assert_rows_equal(job(spark, modified_source, cutoff=cutoff.date()), expected)


def test_category_prediction_uses_case_insensitive_title_tokens(spark, shop):
    examples = [
        ("Peak Tent", "tents"),
        ("Dome Tent", "tents"),
        ("Peak Fußmatte", "rugs"),
    ]
    examples += [(None, "lamps"), ("Lamp", None)]
    titles = {
        10: " Big tent\n",
        11: "fußmatte",
        12: "FUSSMATTE",
        13: "",
        14: None,
        0: "Listed",
    }
    source = shop(
        raw_products=[
            raw_product(n, n, 9, category, title)
            for n, (title, category) in enumerate(examples)
        ],
        raw_carts=[
            raw_cart(1, 1, 1, [None, *(item(n, title=t) for n, t in titles.items())])
        ],
    )
    predictions = {
        n: rest for n, _, *rest in rows(jobs.predict_missing_category(spark, source))
    }
    categories = {n: category for n, (category, _) in predictions.items()}
    assert categories == {10: "tents", 11: "rugs", 12: "rugs", 13: "tents"}
    assert predictions[11] == predictions[12]
    assert all(0 < confidence <= 1 for _, confidence in predictions.values())


def test_predicted_category_is_null_without_training_data(spark, shop):
    source = shop(raw_carts=[raw_cart(1, 1, 1, [item(1, title="Tent")])])
    assert_rows_equal(
        jobs.predict_missing_category(spark, source), [(1, "Tent", None, None)]
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample_shop", 0.6), ("large_shop", 0.85)]
)
def test_predicted_categories_match_held_out_image_url_labels(
    spark, request, tables, accuracy
):
    source = request.getfixturevalue(tables)
    sql = f"""
        SELECT id, arg_min_null(string_split(thumbnail, '/')[6], (seq, line_pos)) AS shown
        FROM {RAW_LINES_SQL} WHERE title NOT NULL GROUP BY id
        HAVING shown IN (SELECT category FROM raw_products)
    """
    labels = dict(rows(run_sql(sql, source)))
    result = jobs.predict_missing_category(spark, source)
    assert (
        np.mean(
            [category == labels[n] for n, _, category, _ in rows(result) if n in labels]
        )
        >= accuracy
    )


def test_co_purchased_product_ranks_above_more_popular_product(spark, shop):
    baskets = [[1, 2]] * 20 + [[3]] * 25 + [[1, None]]
    carts = [
        raw_cart(n, n, n, [*map(item, basket), None])
        for n, basket in enumerate(baskets)
    ]
    result = jobs.recommend_products(spark, shop(raw_carts=carts)).where("user_id = 45")
    assert_rows_equal(result.select("place", "product_id"), [(1, 2), (2, 3)])


@pytest.mark.parametrize("tables", ["odd_shop", "large_shop"])
def test_recommendations_are_complete_unseen_and_comparable_to_popularity_baseline(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    train, holdout = (
        get_products_by_user(source, f"day {op} DATE '2025-05-12'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(
        product_id for purchased in train.values() for product_id in purchased
    )
    result = sorted(rows(jobs.recommend_products(spark, source)))
    recommendations = group_by_key((user_id, entry) for user_id, *entry in result)

    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = Counter()
    for user_id, purchased in train.items():
        baseline = set(islice((p for p in best_sellers if p not in purchased), 10))
        ranks, recommended, scores = (
            zip(*recommendations[user_id], strict=True) if baseline else ((), (), ())
        )
        assert ranks == tuple(range(1, len(baseline) + 1)) and len(
            set(recommended)
        ) == len(recommended)
        assert all(
            product_id in buyer_counts and product_id not in purchased
            for product_id in recommended
        )
        assert list(scores) == sorted(scores, reverse=True)
        relevant = holdout.get(user_id, set())
        hits.update(
            model=not relevant.isdisjoint(recommended),
            popular=not relevant.isdisjoint(baseline),
        )
    assert hits["model"] >= 0.8 * hits["popular"]


def test_buyers_with_same_category_mix_share_a_segment(spark, shop):
    purchases = {1: [1], 2: [1, 1], 3: [1, 2], 4: [2, 1, 2, 1, 3], 5: [3, 9], None: [1]}
    lines = [
        make_cart_line(n, user_id, p)
        for user_id, ids in purchases.items()
        for n, p in enumerate(ids)
    ]
    products = [product(1, "tents"), product(2, "rugs"), product(3, None)]
    result = jobs.buyer_segments(
        spark, shop(carts_table=lines * 2, products_table=products)
    )
    segments = dict(rows(result.select("user_id", "segment")))
    assert segments[1] == segments[2] != segments[3] == segments[4]
    assert_rows_equal(
        result.drop("segment"), [(1, 1, 0.0), (2, 2, 0.0), (3, 2, 0.0), (4, 4, 0.0)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_eight_segments_meet_explained_variance_threshold(spark, data_dir, scale):
    source = str(data_dir / scale)
    sql = """
        SELECT user_id, category, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
        FROM (SELECT DISTINCT * FROM carts_table) JOIN products_table USING (product_id)
        WHERE user_id NOT NULL AND category NOT NULL GROUP BY user_id, category
    """
    shares = run_sql(sql, source).to_pandas()
    profiles = shares.pivot(index="user_id", columns="category", values="share").fillna(
        0
    )
    result = (
        jobs.buyer_segments(spark, source).toArrow().to_pandas().set_index("user_id")
    )
    result = result.loc[profiles.index]

    distances = (
        (profiles - profiles.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.distance.to_numpy() == pytest.approx(distances.to_numpy())
    assert set(result.segment) == set(range(8))
    assert (
        distances.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).sum(axis=1).sum()
    )


def test_frequent_buyer_has_higher_repeat_score_with_short_history(spark, shop):
    carts = [(1, 1), (1, 1), (2, 1), (3, 1), (4, 2), (None, 3), (5, None)]
    raw_carts = [
        raw_cart(n, *ids, None, fetched_at=at(55 + n)) for n, ids in enumerate(carts)
    ]
    result = sorted(rows(jobs.repeat_purchase_score(spark, shop(raw_carts=raw_carts))))
    assert [row[:2] for row in result] == [(1, 3), (2, 1), (3, 0)]
    frequent_score, infrequent_score, _ = (probability for *_, probability in result)
    assert 0 < infrequent_score < frequent_score < 1


@pytest.mark.parametrize("tables", ["sample_shop", "large_shop"])
def test_repeat_scores_meet_auc_and_calibration_thresholds_on_four_week_holdout(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    sql = """
        SELECT user_id FROM raw_carts
        WHERE make_timestamp(epoch_us(fetched_at))::DATE - DATE '2025-05-05' BETWEEN 0 AND 27
    """
    returning_users = {user_id for (user_id,) in rows(run_sql(sql, source))}
    result = jobs.repeat_purchase_score(spark, source).toArrow().to_pandas()
    labels = result.user_id.isin(returning_users)
    auc = (result.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.62
    assert result.probability.mean() == pytest.approx(labels.mean(), abs=0.15)


def test_forecast_reproduces_stable_weekly_seasonality(spark, shop):
    def get_demand(day):
        return 6 if day % 7 >= 5 else 2

    carts = [
        raw_cart(
            day,
            None,
            None,
            [item(1)] * get_demand(day) + [item(2), None],
            fetched_at=at(day),
        )
        for day in range(77)
    ]
    source = shop(
        raw_carts=carts, products_table=[product(1, "tents"), product(2, None)]
    )
    historical_demand = sum(map(get_demand, range(77)))
    expected = [
        ("tents", at(day).date(), historical_demand, float(get_demand(day)))
        for day in range(77, 91)
    ]
    assert_rows_equal(jobs.category_demand_forecast(spark, source), expected)


@pytest.mark.parametrize("stray_carts", [0, 1])
@pytest.mark.parametrize("tables", ["sample_shop", "large_shop"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables, stray_carts):
    source = request.getfixturevalue(tables)
    raw_carts, products = read_tables(spark, source, RAW_CARTS, PRODUCTS)
    early_cart = raw_cart(
        -1, 1, 1, [item(products.dropna().first().product_id)], fetched_at=at(-60)
    )
    raw_carts = raw_carts.union(create_df(spark, RAW_CARTS, [early_cart] * stray_carts))
    sql = f"SELECT category, day FROM {RAW_LINES_SQL} JOIN products_table ON id = product_id"
    demand = Counter(rows(run_sql(sql, source)))
    errors = Counter()
    for category, day, _, forecast in rows(
        forecast_demand(raw_carts, products, date(2025, 5, 19))
    ):
        naive_forecast = demand[category, date(2025, 5, 12) + timedelta(day.weekday())]
        actual = demand[category, day]
        errors.update(model=abs(forecast - actual), naive=abs(naive_forecast - actual))
    assert errors["model"] <= 0.95 * errors["naive"]


def test_age_estimates_use_category_preferences_without_holdout_leakage(spark, shop):
    def estimate_ages(held_out_age):
        ages = {n: 20 if n % 2 else 60 for n in range(1, 200) if n % 5}
        ages |= {205: held_out_age, 301: None, 302: 999}
        lines = [make_cart_line(cart, n, n % 2) for n in ages for cart in range(4)] + [
            make_cart_line(1, 303, None)
        ]
        ages |= {303: 0, 10: 30}
        source = shop(
            users_table=[make_user(n, age=age) for n, age in ages.items()],
            products_table=[product(0, "rugs"), product(1, "tents")],
            carts_table=lines,
        )
        return {n: rest for n, *rest in rows(jobs.estimate_missing_ages(spark, source))}

    assert estimate_ages(16) == estimate_ages(100)
    assert estimate_ages(16) == {
        205: ["holdout", pytest.approx(20, abs=5)],
        301: ["missing", pytest.approx(20, abs=5)],
        302: ["missing", pytest.approx(60, abs=5)],
        303: ["missing", 40],
    }


def test_estimated_age_is_null_without_training_data(spark, shop):
    tables = {"products_table": [product(1)], "carts_table": [make_cart_line(1, 5, 1)]}
    result = jobs.estimate_missing_ages(
        spark, shop(users_table=[make_user(5)], **tables)
    )
    assert_rows_equal(result, [(5, "holdout", None)])


def test_estimated_ages_beat_mean_baseline_on_held_out_buyers(spark, large_shop):
    sql = """
        SELECT user_id, age FROM users_table
        WHERE age BETWEEN 16 AND 100 AND user_id IN (SELECT user_id FROM carts_table)
    """
    ages = dict(rows(run_sql(sql, large_shop)))
    mean_age = np.mean([age for user_id, age in ages.items() if user_id % 5])
    holdout = rows(
        jobs.estimate_missing_ages(spark, large_shop).where("role = 'holdout'")
    )
    errors = np.array(
        [(estimate - ages[n], mean_age - ages[n]) for n, _, estimate in holdout]
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    assert model_rmse <= 0.9 * baseline_rmse


def test_injected_cart_anomalies_are_flagged_for_review(spark, shop):
    rng = random.Random(0)

    def make_cart(seq, items, total_offset=0):
        total = sum(quantity * price for *_, quantity, price in items)
        return raw_cart(seq, seq, 1, items, total + total_offset)

    normal_carts = [
        make_cart(
            seq, [item(1, 60, rng.randint(1, 3)) for _ in range(rng.randint(2, 5))]
        )
        for seq in range(400)
    ]
    anomalies = {
        "line_count": make_cart(401, [item(1, quantity=3)] + [item(2, price=5)] * 39),
        "lowest_quantity": make_cart(
            402, [item(1, quantity=3), item(1, quantity=3), item(1, 60, -1)]
        ),
        "highest_quantity": make_cart(403, [item(1), item(1, quantity=8)]),
        "price_gap": make_cart(404, [item(1, quantity=3), item(1, price=300)]),
        "total_gap": make_cart(
            405, [item(1, quantity=3), item(1, quantity=2)], total_offset=100
        ),
    }
    malformed_carts = [
        raw_cart(406, None, None, None, None),
        raw_cart(407, 407, 1, [None, item(None)]),
    ]
    source = shop(
        raw_carts=[*normal_carts, *anomalies.values(), *malformed_carts],
        raw_products=[raw_product(1, 1, 60)],
    )

    result = {row["seq"]: row for row in records(jobs.unusual_carts(spark, source))}
    assert len(result) == 407
    assert {seq for seq, row in result.items() if row["needs_review"]} == set(
        range(401, 408)
    )
    assert [result[seq]["main_reason"] for seq, *_ in anomalies.values()] == list(
        anomalies
    )


def test_category_sold_only_on_first_day_has_positive_forecast(spark, shop):
    carts = [
        raw_cart(day, day, 1, [item(min(day, 1))], fetched_at=at(day))
        for day in range(77)
    ]
    source = shop(
        raw_carts=carts, products_table=[product(0, "sleds"), product(1, "tents")]
    )
    forecasts = jobs.category_demand_forecast(spark, source).where("category = 'sleds'")
    assert [forecast > 0 for *_, forecast in rows(forecasts)] == [True] * 14


def make_rare_category_purchases(common_categories):
    """Build tables with one heavy buyer of many categories and 160 buyers split across eight rare ones."""
    common_lines = [
        make_cart_line(cart, 999, 8 + n)
        for n in range(common_categories)
        for cart in range(81)
    ]
    rare_lines = [
        make_cart_line(cart, buyer, buyer % 8)
        for buyer in range(160)
        for cart in range(4)
    ]
    products = [product(n, f"category {n}") for n in range(8 + common_categories)]
    return {"carts_table": common_lines + rare_lines, "products_table": products}


def test_segmentation_distinguishes_long_tail_categories(spark, shop):
    result = records(
        jobs.buyer_segments(spark, shop(**make_rare_category_purchases(63)))
    )
    assert len({row["segment"] for row in result}) == 8
    # With a single segment, each of the 160 buyers would have a squared distance of about 7/8 to the centroid.
    assert sum(row["distance"] for row in result) <= 0.2 * 160 * 7 / 8


@pytest.mark.parametrize("common_categories", [63, 4200])
def test_age_model_learns_from_long_tail_categories(spark, shop, common_categories):
    users = [make_user(buyer, age=20 + 40 * (buyer % 2)) for buyer in range(160)]
    source = shop(users_table=users, **make_rare_category_purchases(common_categories))
    estimates = {
        buyer: age for buyer, _, age in rows(jobs.estimate_missing_ages(spark, source))
    }
    assert estimates == pytest.approx(
        {n: 20 + 40 * (n % 2) for n in range(0, 160, 5)}, abs=5
    )
