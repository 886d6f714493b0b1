"""Parse the shop's API responses, each a JSON envelope containing one array of records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cartmill.functions.json_values import (
    get_field,
    cast_leaves,
    unpack,
    with_parsed_json,
)
from cartmill.functions.text import last_url_piece
from cartmill.operators.constraints import REJECT_REASON
from cartmill.schemas import CART_LINE, ID, INSTANT, INT, MONEY, TEXT, Table, record

HTTP_OK = 200
_RECORD_METADATA_SCHEMA = record(response_id=ID, record_pos=INT, fetched_at=INSTANT)
# Columns retained in quarantine for rejected responses.
_DIAGNOSTIC_COLUMNS = ("url", "body")


@dataclass(frozen=True)
class ApiCollection:
    """An API collection and the schemas used to parse its records."""

    name: str
    json_schema: StructType
    raw_schema: StructType

    @property
    def parsed(self) -> Table:
        """The table of parsed records, with raw column names, keyed by response ID and position."""
        schema = StructType([*_RECORD_METADATA_SCHEMA, *self.raw_schema])
        return Table(f"parsed_{self.name}", schema, key=("response_id", "record_pos"))


# Each collection lists its JSON schema, then its raw schema. Fields are mapped by position.
USERS_COLLECTION = ApiCollection(
    "users",
    record(
        id=ID,
        firstName=TEXT,
        lastName=TEXT,
        gender=TEXT,
        age=INT,
        address=record(address=TEXT, city=TEXT, postalCode=TEXT),
    ),
    record(
        id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        age=INT,
        address=record(address=TEXT, city=TEXT, postal_code=TEXT),
    ),
)
PRODUCTS_COLLECTION = ApiCollection(
    "products",
    record(id=ID, title=TEXT, category=TEXT, brand=TEXT, price=MONEY),
    record(id=ID, title=TEXT, category=TEXT, brand=TEXT, price=MONEY),
)
CARTS_COLLECTION = ApiCollection(
    "carts",
    record(id=ID, userId=ID, total=MONEY, products=ArrayType(CART_LINE)),
    record(id=ID, user_id=ID, total=MONEY, products=ArrayType(CART_LINE)),
)
COLLECTIONS = (USERS_COLLECTION, PRODUCTS_COLLECTION, CARTS_COLLECTION)


def is_successful_response() -> Column:
    return col("status_code").eqNullSafe(HTTP_OK)


def is_from(collection: ApiCollection) -> Column:
    return col("url").endswith(f"/{collection.name}")


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse each response body once and add `collection`, `fault` and `content` columns.

    `collection` is the last URL segment, `fault` is bad_status, bad_json or null, and
    `content` is the variant stored under the collection's name in a valid body.
    """
    parsed = with_parsed_json(
        responses, when(is_successful_response(), col("body")), "_document"
    )
    collection = last_url_piece("url")
    return parsed.select(
        *responses.columns,
        collection.alias("collection"),
        when(~is_successful_response(), "bad_status")
        .when(isnull("_document"), "bad_json")
        .alias("fault"),
        get_field("_document", collection).alias("content"),
    )


def parse_records(responses: DataFrame, collection: ApiCollection) -> DataFrame:
    """Parse a collection's responses into one row per record, with its parsed table's columns.

    An invalid response instead yields one row with its `reject_reason`, `url` and `body`, so a
    single pass over the bodies populates both the table and the quarantine.
    """
    envelopes = parse_response_bodies(responses.where(is_from(collection))).withColumn(
        "records", unpack(col("content"), ArrayType(collection.json_schema))
    )
    reason = coalesce("fault", when(isnull("records"), "wrong_envelope"))
    # Null out valid response bodies before exploding to avoid copying them onto every record.
    validated = envelopes.withColumns(
        {
            REJECT_REASON: reason,
            **{n: when(reason.isNotNull(), col(n)) for n in _DIAGNOSTIC_COLUMNS},
        }
    )
    exploded = validated.select(
        "response_id",
        "fetched_at",
        REJECT_REASON,
        *_DIAGNOSTIC_COLUMNS,
        posexplode_outer("records").alias("record_pos", "record"),
    ).where(isnotnull("record_pos") | isnotnull(REJECT_REASON))
    typed_columns = (
        cast_leaves(col("record")[source.name], source.dataType)
        .cast(target.dataType)
        .alias(target.name)
        for source, target in zip(
            collection.json_schema, collection.raw_schema, strict=True
        )
    )
    return exploded.select(
        *_RECORD_METADATA_SCHEMA.fieldNames(),
        *typed_columns,
        REJECT_REASON,
        *_DIAGNOSTIC_COLUMNS,
    )


def to_raw_collection(parsed: DataFrame) -> DataFrame:
    """Convert parsed records to a raw collection, building `seq` from response ID and position."""
    seq_columns = ("response_id", "record_pos")
    return parsed.withColumn("seq", struct(*seq_columns)).drop(*seq_columns)
