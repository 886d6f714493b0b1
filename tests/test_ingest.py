"""Landing, parsing, cleaning and loading. The broken JSON and CSV are made up for the tests."""

import json
import logging

import pytest

from cartmill.errors import BadDataError
from cartmill.ingest import jobs, landing
from cartmill.schemas import USERS
from cartmill.session import session_settings
from cartmill.sources.responses import USERS_COLLECTION
from cartmill.storage.warehouse import Warehouse
from tests.compare import assert_rows_equal, rows
from tests.shop import at, item, money, raw_cart, raw_product, raw_user, response

INVALID_JSON_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>",
        '{"users": [',
        '{"users": []} x',
        "{} {}",
        "1,2",
        "[1]]",
        "{}]//",
    ),
    *(
        "{'users': []}",
        '{"users": [1,]}',
        '{"users": [NaN]}',
        '{"a": 01}',
        '{"a": "two\nlines"}',
    ),
]


def test_lands_only_bodies_with_a_single_valid_json_value(
    spark, shop, output, warehouse
):
    valid_bodies = [
        '{\r\n "users": [null, {"body": "a\\nb", "n": 1.10}]\n}',
        "7",
        "null",
        '{"a":1,"a":2}',
    ]
    bodies = enumerate([*valid_bodies, *INVALID_JSON_BODIES])
    responses = [response(response_id, "users", body) for response_id, body in bodies]
    responses += [
        response(98, "users", [], status=500),
        response(99, "users", None, status=None),
    ]
    result_df = jobs.land_raw_collections(
        spark, shop(api_responses=responses), str(output)
    )

    landed_df = result_df.where("outcome = 'landed'").select("raw_key", "record_count")
    assert_rows_equal(
        landed_df, [("raw/users.json", count) for count in (2, None, None, None)]
    )
    files = output.glob("landing/raw/users.json/part-*")
    stored_records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {record["response_id"]: record["body"] for record in stored_records} == dict(
        enumerate(map(json.loads, valid_bodies))
    )
    outcomes = ["bad_json"] * len(INVALID_JSON_BODIES) + ["bad_status"] * 2
    quarantined = zip(responses[len(valid_bodies) :], outcomes, strict=True)
    assert_rows_equal(
        landing.read_quarantined(warehouse.folder),
        [(*row, reason) for row, reason in quarantined],
    )


def test_landing_round_trips_arbitrary_collection_names(spark, shop, output, warehouse):
    names = [
        "carts?skip=30&limit=[1]",
        "",
        "_hidden",
        "a:b",
        "100%2F",
        "木",
        "n" * 400,
        "log",
    ]
    fetched_at = at(microseconds=1)
    responses = [
        response(n, name, "[]", fetched_at=fetched_at) for n, name in enumerate(names)
    ]
    jobs.land_raw_collections(spark, shop(api_responses=responses), str(output))
    for name, expected in zip(names, responses, strict=True):
        assert_rows_equal(landing.read_landed(warehouse.folder, name), [expected])


def test_rerun_overwrites_landed_data_unless_strict_mode_fails(
    spark, shop, output, warehouse
):
    jobs.land_raw_collections(
        spark, shop(api_responses=[response(1, "users", [])]), str(output)
    )
    carts_response = response(2, "carts", [])
    jobs.land_raw_collections(
        spark, shop(api_responses=[carts_response]), str(output), strict=True
    )
    invalid_source = shop(
        api_responses=[response(3, "users", []), response(4, "carts", [], status=404)]
    )
    with pytest.raises(BadDataError):
        jobs.land_raw_collections(spark, invalid_source, str(output), strict=True)
    assert_rows_equal(landing.read_landed(warehouse.folder, "users"), [])
    assert_rows_equal(landing.read_landed(warehouse.folder, "carts"), [carts_response])


def test_type_mismatch_yields_null_without_dropping_record(spark, shop):
    records = [
        {
            "id": "1",
            "firstName": 7,
            "age": 2**31,
            "address": {"city": "NA", "postalCode": 123},
        },
        {"id": 2**40, "FirstName": "a", "age": 30.0, "address": "Elm"},
        {"age": -1, "address": {"postalCode": "0123 "}, "firstName": "", "id": 3},
        None,
        '{"id": 5}',
    ]
    result_df = jobs.read_users_json(
        spark, shop(api_responses=[response(9, "users", records)])
    )
    assert_rows_equal(
        result_df.select(
            "record_pos", "user_id", "first_name", "age", "city", "postal_code"
        ),
        [
            (0, None, None, None, "NA", None),
            (1, 2**40, None, None, None, None),
            (2, 3, "", -1, None, "0123 "),
            (3, None, None, None, None, None),
            (4, None, None, None, None, None),
        ],
    )


def test_prices_are_rounded_from_exact_json_literals(spark, shop):
    prices = {
        "64.125": "64.13",
        "-1.005": "-1.01",
        "1.004999999999999999999": "1.00",
        "124.94999999999999": "124.95",
        "1005e-3": "1.01",
        "99999999.995": None,
        '"7.50"': None,
        "true": None,
    }
    body = '{"products": [%s]}' % ", ".join(
        f'{{"price": {literal}}}' for literal in prices
    )
    result_df = jobs.read_products_json(
        spark, shop(api_responses=[response(1, "products", body)])
    )
    assert_rows_equal(
        result_df.select("record_pos", "price"), enumerate(map(money, prices.values()))
    )


def test_duplicate_json_key_uses_last_value(spark, shop):
    source = shop(
        api_responses=[response(1, "products", '{"products": [{"id": 1, "id": 2}]}')]
    )
    assert_rows_equal(
        jobs.read_products_json(spark, source).select("product_id"), [(2,)]
    )


def test_carts_without_lines_keep_one_row(spark, shop):
    carts = [
        {"id": 1, "products": [7, {"id": 5}]},
        {"id": 2, "products": []},
        {"products": {}},
    ]
    result_df = jobs.read_carts_json(
        spark, shop(api_responses=[response(1, "carts", carts)])
    )
    assert_rows_equal(
        result_df.select("cart_pos", "line_pos", "cart_id", "product_id"),
        [(0, 0, 1, None), (0, 1, 1, 5), (1, None, 2, None), (2, None, None, None)],
    )


def test_invalid_responses_are_quarantined_with_reject_reason(
    spark, shop, output, warehouse
):
    source = shop(
        api_responses=[
            response(1, "users", "{}", status=500),
            response(2, "users", "<html>"),
            response(3, "users", '{"users": {}}'),
            response(4, "users", []),
            response(5, "carts", "<html>"),
        ]
    )
    assert_rows_equal(jobs.read_users_json(spark, source, str(output)), [])
    assert_rows_equal(
        warehouse.rejected(USERS_COLLECTION.parsed).select(
            "response_id", "reject_reason", "body"
        ),
        [
            (1, "bad_status", "{}"),
            (2, "bad_json", "<html>"),
            (3, "wrong_envelope", '{"users": {}}'),
        ],
    )


@pytest.mark.parametrize("bodies", [[], [[]], [[{"id": 1}], "<html>"]])
def test_strict_parsing_fails_on_empty_source_or_invalid_response(spark, shop, bodies):
    responses = [
        response(response_id, "users", body) for response_id, body in enumerate(bodies)
    ]
    with pytest.raises(BadDataError):
        jobs.read_users_json(spark, shop(api_responses=responses), strict=True)


def test_keeps_first_record_per_user_and_adds_stubs_for_unregistered_buyers(
    spark, shop
):
    source = shop(
        raw_users=[
            raw_user(5, 1, "Late"),
            raw_user(2, 1, None, city=""),
            raw_user(7, None, "No"),
        ],
        raw_carts=[
            raw_cart(1, 1, 1, []),
            raw_cart(2, 2, 9, None),
            raw_cart(3, 3, None, []),
        ],
    )
    users_df = jobs.build_users_dataset(spark, source).select(
        "user_id", "first_name", "city"
    )
    assert_rows_equal(users_df, [(1, None, ""), (9, None, None), (None, "No", "Elm")])
    assert_rows_equal(jobs.stub_users(spark, source).select("user_id"), [(9,)])


def test_products_are_filtered_by_price_before_deduplication(spark, shop):
    source = shop(
        raw_products=[
            raw_product(8, 1, 50),
            raw_product(9, 2, 70),
            raw_product(7, 3, None),
        ],
        raw_carts=[
            raw_cart(2, 1, 1, [item(1, 99, title="Later")]),
            raw_cart(
                1,
                2,
                1,
                [item(1, 50), item(1, 51, title="\tMat\xa0"), item(1, 52), item(2)],
            ),
        ],
    )
    expected = [
        (1, "Mat", "things", "Mat", money(51)),
        (2, "Tent", "tents", "Peak", money(70)),
    ]
    assert_rows_equal(jobs.build_products_dataset(spark, source), expected)
    high_price_df = jobs.build_products_dataset(spark, source, min_price=70)
    assert_rows_equal(high_price_df.select("name"), [("Later",)])


def test_short_thumbnail_url_fails_strict_mode_even_below_min_price(spark, shop):
    source = shop(raw_carts=[raw_cart(1, 1, 1, [(1, "Mat", "small.png", 1, money(5))])])
    with pytest.raises(BadDataError, match="small.png"):
        jobs.build_products_dataset(spark, source, strict=True)


def test_clean_csv_has_header_and_empty_fields_for_nulls(spark, shop, output):
    source = shop(
        raw_carts=[raw_cart(1, 7, None, [item(3, 5, -1), None]), raw_cart(2, 8, 1, [])]
    )
    for _ in range(2):
        jobs.build_cart_lines_dataset(spark, source, str(output))
    (file,) = output.glob("clean_data/carts/*.csv")
    assert file.read_text().splitlines() == [
        "cart_id,user_id,product_id,quantity,price,total_cart_value",
        "7,,3,-1,5.00,100.00",
        "7,,,,,100.00",
    ]


def test_load_quarantines_invalid_records_and_warns_on_duplicate_keys(
    spark, shop, output, warehouse, caplog
):
    valid_record = '1,"Oak, ""Ada""",null,"",28.0, 1 Way ,NA,0123'
    records = [
        ",".join(USERS.columns),
        valid_record,
        valid_record,
        "1,a,b",
        '1,"a',
        "n/a,,,,,,,",
    ]
    lines = [
        (n, "clean_data/users/1.csv", n, text)
        for n, text in enumerate(records, start=1)
    ]
    with caplog.at_level(logging.WARNING):
        result_df = jobs.load_users_table(
            spark, shop(clean_csv_lines=lines), str(output)
        )

    assert (
        rows(result_df)
        == [(1, 'Oak, "Ada"', "null", None, 28, " 1 Way ", "NA", "0123")] * 2
    )
    assert "1 values of (user_id) are null or repeated" in caplog.text
    assert_rows_equal(
        warehouse.rejected(USERS).select("line_no", "reject_reason"),
        [(4, "wrong_field_count"), (5, "malformed"), (6, "bad_user_id")],
    )


def test_loads_clean_csv_files_directly(spark, output, warehouse):
    records = [
        ",".join(USERS.columns),
        '1,"Ada\nEve",,,28.0,,NA,0123',
        "2,Eve,,,n/a,,,",
    ]
    (output / "clean_data" / "users").mkdir(parents=True)
    (output / "clean_data" / "users" / "all.csv").write_text("\r\n".join(records))
    result_df = jobs.load_users_table(spark, str(output), str(output))
    assert_rows_equal(result_df, [(1, "Ada\nEve", None, None, 28, None, "NA", "0123")])
    rejected_df = warehouse.rejected(USERS).select("line_text", "reject_reason")
    assert_rows_equal(rejected_df, [(records[2], "bad_age")])


def test_csv_files_and_csv_lines_table_load_identically(spark, shop, tmp_path):
    records = [
        ",".join(USERS.columns),
        '1,"Ada\n""Eve"",\r\n\n",,"\n",28,,NA,0123',
        "2,short",
        '3,"b"x,,,,,,',
        '4,b"x,,,,,,',
        '5,"never closed,,,,,,',
        "6,Eve,,,,,,",
        '7,"Eve",,,n/a,,,',
        "",
        '8,"open to the end',
    ]
    (tmp_path / "clean_data" / "users").mkdir(parents=True)
    (tmp_path / "clean_data" / "users" / "all.csv").write_text("\r\n".join(records))
    lines = [
        (n, "clean_data/users/all.csv", n, text)
        for n, text in enumerate(records, start=1)
    ]
    reasons = dict.fromkeys([3, 4, 5, 9], "malformed") | dict.fromkeys(
        [2, 8], "wrong_field_count"
    )

    for name, source in {
        "files": str(tmp_path),
        "rows": shop(clean_csv_lines=lines),
    }.items():
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
            loaded_df = jobs.load_users_table(spark, source, str(tmp_path / name))
        assert_rows_equal(
            loaded_df.select("user_id", "first_name"),
            [(1, 'Ada\n"Eve",\r\n\n'), (6, "Eve")],
        )
        rejected_df = Warehouse.at(spark, str(tmp_path / name)).rejected(USERS)
        assert_rows_equal(
            rejected_df.select("line_text", "reject_reason"),
            [(records[n], reason) for n, reason in (reasons | {7: "bad_age"}).items()],
        )


def test_load_fails_on_header_mismatch(spark, output):
    (output / "clean_data" / "users").mkdir(parents=True)
    (output / "clean_data" / "users" / "all.csv").write_text(
        ",".join(reversed(USERS.columns))
    )
    with pytest.raises(Exception, match="is no file of users_table"):
        jobs.load_users_table(spark, str(output), str(output))


def test_bodies_are_stored_under_raw_key_when_it_is_a_valid_path(
    spark, shop, output, warehouse
):
    path_safe_names = ["catégories", "_health", "", "n" * 200, "a?b=[1]%2F"]
    path_unsafe_names = ["a:b", "n" * 400]
    responses = [
        response(n, name, str(n))
        for n, name in enumerate(path_safe_names + path_unsafe_names)
    ]
    jobs.land_raw_collections(spark, shop(api_responses=responses), str(output))
    for entry in landing.read_log(warehouse.folder).collect():
        assert (entry.stored_at == entry.raw_key) == (
            entry.collection in path_safe_names
        )
        (file,) = (output / "landing" / entry.stored_at).glob("part-*")
        assert json.loads(file.read_text())["body"] == entry.response_id


def test_json_validation_accepts_large_values_but_rejects_excessive_nesting(
    spark, shop
):
    outcomes = {
        '"' + "x" * 21_000_000 + '"': "landed",
        "[" + '1, "1", ' * 100_000 + "7" * 1200 + "]": "landed",
        "[" * 900 + "]" * 900: "landed",
        '"' + "x" * 21_000_000 + '\\x"': "bad_json",
        "0" + "7" * 1200: "bad_json",
        "7" * 1200 + ".": "bad_json",
        "[" * 1000 + "]" * 1000: "bad_json",
    }
    bodies = [
        f'{{"a": "1\\"", "ignored": {value}, "users": [{{"id": 1}}]}}'
        for value in outcomes
    ]
    source = shop(
        api_responses=[response(n, "users", body) for n, body in enumerate(bodies)]
    )
    result_df = jobs.land_raw_collections(spark, source)
    assert_rows_equal(
        result_df.select("response_id", "outcome"), enumerate(outcomes.values())
    )
    assert jobs.read_users_json(spark, source).count() == 3


def test_rounds_high_precision_amounts_exactly_and_preserves_numeric_strings(
    spark, shop
):
    amounts = {
        "1.0049999999999999999e0": "1.00",
        "-1.004" + "9" * 1200: "-1.00",
        "0.0000100499999999999999999E+5": "1.00",
        "99999999.994" + "9" * 40: "99999999.99",
        "1.005" + "0" * 40: "1.01",
    }
    products_json = ", ".join(
        f'{{"title": "{amount}", "price": {amount}}}' for amount in amounts
    )
    source = shop(
        api_responses=[response(1, "products", f'{{"products": [{products_json}]}}')]
    )
    result_df = jobs.read_products_json(spark, source).select("title", "price")
    assert_rows_equal(
        result_df, [(literal, money(rounded)) for literal, rounded in amounts.items()]
    )
