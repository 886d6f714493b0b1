"""Builders of small input tables. All people, products and addresses are made up for the tests."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartmill import schemas

INPUT_TABLES = {
    table.name: table
    for table in (
        schemas.API_RESPONSES,
        schemas.RAW_USERS,
        schemas.RAW_PRODUCTS,
        schemas.RAW_CARTS,
        schemas.CLEAN_CSV_LINES,
        *schemas.BASE_TABLES,
    )
}
SEASON_START = datetime(2025, 3, 3, tzinfo=UTC)
# Disable automatic broadcast joins and partition coalescing so that jobs run as they do at scale.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def at(days=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from SEASON_START."""
    return SEASON_START + timedelta(days=days, **timedelta_kwargs)


def money(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def response(response_id, collection, body, status=200, fetched_at=SEASON_START):
    """Build an api_responses row, wrapping a list `body` in the collection's JSON envelope."""
    body_text = json.dumps({collection: body}) if isinstance(body, list) else body
    return (
        response_id,
        f"https://shop.example/api/{collection}",
        fetched_at,
        status,
        body_text,
    )


def raw_user(
    seq, user_id, first_name="Ada", city="Elm", age=30, fetched_at=SEASON_START
):
    return (
        seq,
        user_id,
        first_name,
        "Oak",
        "female",
        age,
        ("1 Way", city, "0123"),
        fetched_at,
    )


def raw_product(
    seq,
    product_id,
    price,
    category="tents",
    title="Tent",
    brand="Peak",
    fetched_at=SEASON_START,
):
    return (seq, product_id, title, category, brand, money(price), fetched_at)


def item(product_id, price=60, quantity=1, title="Thing", category="things"):
    """Build an element of a raw cart's `products` array."""
    thumbnail = f"https://img.example/catalog/photos/{category}/1/small.png"
    return (product_id, title, thumbnail, quantity, money(price))


def raw_cart(seq, cart_id, user_id, items, total=100, fetched_at=SEASON_START):
    return (seq, cart_id, user_id, money(total), items, fetched_at)


def make_user(
    user_id, first_name="Ada", city="Elm", age=30, street="1 Way", postal_code="0123"
):
    return (user_id, first_name, "Oak", "female", age, street, city, postal_code)


def product(product_id, category="tents", price=60, name="Tent", brand="Peak"):
    return (product_id, name, category, brand, money(price))


def make_cart_line(cart_id, user_id, product_id, quantity=1, price=60, total=100):
    return (cart_id, user_id, product_id, quantity, money(price), money(total))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is a Table or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder, files=1, **rows_by_table):
    """Write every input table to `folder`, splitting its rows round-robin across `files` files."""
    assert rows_by_table.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        for file_index in range(files):
            append_input_file(
                folder, name, rows_by_table.get(name, [])[file_index::files]
            )
    return str(folder)


def append_input_file(folder, name, rows):
    """Atomically add a Parquet file to an input table so a running stream can safely read it."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[name].schema, rows), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(table_dir / f"part-{file_index}.parquet")


def _to_arrow_table(schema, rows):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
