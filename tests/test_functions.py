"""Test column expressions against plain Python reference results."""

import csv
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from cartmill.functions import csv_fields, dates, money, text
from cartmill.functions.structs import differing_fields
from cartmill.schemas import INT, MONEY
from cartmill.session import session_settings
from tests.compare import rows
from tests.shop import create_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to the given values and collects the results."""

    def apply(column_fn, values, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in values])
        return [result for (result,) in rows(df.select(column_fn(col("value"))))]

    return apply


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    values = ["\t a b\r\n", "\xa0x\u3000", "\u200bx", "   ", None]
    assert evaluate(text.strip, values) == ["a b", "x", "\u200bx", "", None]


def test_thumbnail_category_counts_empty_url_segments(evaluate):
    urls = [
        "https://h/a/b/ Tents\n/1.png",
        "https://h/a/b/rugs",
        "/////",
        "https://h/a/b",
        None,
    ]
    assert evaluate(text.thumbnail_category, urls) == ["Tents", "rugs", "", None, None]


def test_extracts_names_from_urls_and_paths(evaluate):
    assert evaluate(text.last_url_piece, ["a/b/Users", "carts", "a/"]) == [
        "Users",
        "carts",
        "",
    ]
    assert evaluate(text.file_stem, ["raw.d/users.2.json", "carts"]) == [
        "users",
        "carts",
    ]


@pytest.mark.parametrize("places", [2, 3])
def test_exact_mean_rounds_half_up_without_double_rounding(spark, places):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("124999.99", 25_000_000),
        ("1e19", 10**11),
        ("10", 3),
    ]
    sums_df = create_df(
        spark, "total decimal(38,2), n bigint", [(Decimal(t), n) for t, n in cases]
    )
    rounding_unit = Decimal(1).scaleb(-places)
    expected = [
        ((Decimal(total) / n).quantize(rounding_unit, ROUND_HALF_UP),)
        for total, n in cases
    ]
    assert (
        rows(sums_df.select(money.exact_mean(col("total"), col("n"), places)))
        == expected
    )


def test_exact_mean_is_null_for_zero_count(evaluate):
    assert evaluate(lambda n: money.exact_mean(lit(0), n), [0], "bigint") == [None]


def test_utc_day_and_hour_ignore_session_time_zone(spark, evaluate):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days = evaluate(dates.utc_day, timestamps, "timestamp")
        hours = evaluate(dates.utc_hour, timestamps, "timestamp")
    assert days == [timestamp.date() for timestamp in timestamps]
    assert hours == [timestamp.replace(minute=0) for timestamp in timestamps]


def test_weeks_start_on_monday(evaluate):
    sunday = date(2025, 3, 9)
    monday = date(2025, 3, 10)
    assert evaluate(dates.week_start, [sunday, monday], "date") == [
        date(2025, 3, 3),
        monday,
    ]


def test_split_record_matches_python_csv_reader(evaluate):
    lines = [
        "a,,c",
        '"a,b","say ""hi""",""',
        '"two\r\nlines", b\\',
        ",",
        '"' + '""' * 50_000 + '"',
    ]
    expected = [[field or None for field in fields] for fields in csv.reader(lines)]

    def parse_fields(record):
        return transform(csv_fields.split_record(record), csv_fields.unquote)

    assert evaluate(parse_fields, lines) == expected


def test_split_record_returns_null_for_malformed_csv(evaluate):
    # These records are intentionally malformed.
    lines = ['"open,b', 'a"b,c', '"a"b,c', "a\nb,c", ' "a",b']
    assert evaluate(csv_fields.split_record, lines) == [None] * len(lines)


@pytest.mark.parametrize(
    ("declared", "parsed"),
    [
        (
            INT,
            {
                "28.0": 28,
                "-007": -7,
                "28.5": None,
                "+1": None,
                " 1": None,
                "2147483648": None,
            },
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1e2": None,
                ".5": None,
            },
        ),
        (MONEY, {"99999999.995": None, "0." + "4" * 60: Decimal("0.44")}),
    ],
)
def test_parse_value_validates_numeric_format_and_range(evaluate, declared, parsed):
    values = evaluate(lambda field: csv_fields.parse_value(field, declared), parsed)
    assert values == list(parsed.values())


def test_differing_fields_uses_null_safe_comparison(spark):
    struct_type = "struct<a: int, b: int, c: int>"
    df = create_df(
        spark,
        f"one {struct_type}, other {struct_type}",
        [((None, None, 1), (None, 2, 2))],
    )
    assert rows(df.select(differing_fields("one", "other", "abc"))) == [("b,c",)]
