"""Table schemas, keys and text length limits. Types are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(38, 2)

# Only products priced strictly above this amount are loaded into the products table.
MIN_PRODUCT_PRICE = 50

# Declared lengths of the warehouse's text columns, in characters.
_TEXT_LIMITS = {"gender": 50, "postal_code": 20}
_DEFAULT_TEXT_LIMIT = 255


def text_limit(column: str) -> int:
    """Return the maximum length of a warehouse text column, in characters."""
    return _TEXT_LIMITS.get(column, _DEFAULT_TEXT_LIMIT)


def record(**columns: DataType) -> StructType:
    """Build a struct type with the given nullable columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and logical key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    # Rows per Parquet page, the smallest unit a scan can skip.
    page_rows: int = 20_000

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The columns that are not part of the key."""
        return [name for name in self.columns if name not in self.key]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == TEXT]

    def extended(self, **columns: DataType) -> Table:
        """Return a copy of this table definition with the given columns appended."""
        return replace(self, schema=StructType([*self.schema, *record(**columns)]))


# Raw API responses.

API_RESPONSES = Table(
    "api_responses",
    record(response_id=ID, url=TEXT, fetched_at=INSTANT, status_code=INT, body=TEXT),
    key=("response_id",),
)

# Landing tables. `seq` is the arrival order and `fetched_at` is the fetch timestamp.

RAW_USERS = Table(
    "raw_users",
    record(
        seq=ID,
        id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        age=INT,
        address=record(address=TEXT, city=TEXT, postal_code=TEXT),
        fetched_at=INSTANT,
    ),
    key=("id",),
)
RAW_PRODUCTS = Table(
    "raw_products",
    record(
        seq=ID,
        id=ID,
        title=TEXT,
        category=TEXT,
        brand=TEXT,
        price=MONEY,
        fetched_at=INSTANT,
    ),
    key=("id",),
)
CART_LINE = record(id=ID, title=TEXT, thumbnail=TEXT, quantity=INT, price=MONEY)
RAW_CARTS = Table(
    "raw_carts",
    record(
        seq=ID,
        id=ID,
        user_id=ID,
        total=MONEY,
        products=ArrayType(CART_LINE),
        fetched_at=INSTANT,
    ),
    key=("id",),
)

# Clean CSV files staged for loading, one record per row.

CLEAN_CSV_LINES = Table(
    "clean_csv_lines",
    record(line_id=ID, file_path=TEXT, line_no=INT, line_text=TEXT),
    key=("line_id",),
)

# Base tables. Their keys are checked on load but not enforced.

USERS = Table(
    "users_table",
    record(
        user_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        age=INT,
        street=TEXT,
        city=TEXT,
        postal_code=TEXT,
    ),
    key=("user_id",),
)
PRODUCTS = Table(
    "products_table",
    record(product_id=ID, name=TEXT, category=TEXT, brand=TEXT, price=MONEY),
    key=("product_id",),
)
# One row per cart line; `total_cart_value` is the whole cart's total, repeated on each line.
CARTS = Table(
    "carts_table",
    record(
        cart_id=ID,
        user_id=ID,
        product_id=ID,
        quantity=INT,
        price=MONEY,
        total_cart_value=MONEY,
    ),
    key=("cart_id", "product_id"),
)
BASE_TABLES = (USERS, PRODUCTS, CARTS)

# Derived tables. Their keys and text limits are enforced.

USER_TRANSACTIONS = Table(
    "user_transactions",
    record(
        user_id=ID,
        cart_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        age=INT,
        street=TEXT,
        city=TEXT,
        postal_code=TEXT,
        product_id=ID,
        quantity=INT,
        price=MONEY,
        total_cart_value=MONEY,
    ),
    key=("user_id", "cart_id", "product_id"),
)
ENRICHED_TRANSACTIONS = replace(
    CARTS.extended(product_name=TEXT, category=TEXT, brand=TEXT),
    name="enriched_transactions",
)
USER_SUMMARIES = Table(
    "user_summaries",
    record(
        user_id=ID,
        first_name=TEXT,
        total_spend=MONEY,
        total_items=COUNT,
        age=INT,
        city=TEXT,
    ),
    key=("user_id",),
)
CATEGORY_SALES_SUMMARY = Table(
    "category_sales_summary",
    record(category=TEXT, total_sales=MONEY, total_items_sold=COUNT),
    key=("category",),
)
CART_DETAILS = replace(CARTS, name="cart_details")
DERIVED_TABLES = (
    USER_TRANSACTIONS,
    ENRICHED_TRANSACTIONS,
    USER_SUMMARIES,
    CATEGORY_SALES_SUMMARY,
    CART_DETAILS,
)
WAREHOUSE_TABLES = (*BASE_TABLES, *DERIVED_TABLES)
