"""Append-only tables of cart lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from cartmill.marts.transactions import with_product_details
from cartmill.operators.constraints import REJECT_REASON
from cartmill.schemas import CARTS, ENRICHED_TRANSACTIONS, ID, INT, Table, record
from cartmill.sources.records import explode_cart_lines
from cartmill.sources.responses import CARTS_COLLECTION, parse_records

INGESTED_LINES = Table(
    "ingested_cart_lines",
    StructType([*record(response_id=ID, cart_pos=INT, line_pos=INT), *CARTS.schema]),
    key=("response_id", "cart_pos", "line_pos"),
)
ENRICHED_LINES = Table(
    "enriched_cart_lines",
    StructType([*record(seq=ID, line_pos=INT), *ENRICHED_TRANSACTIONS.schema]),
    key=("seq", "line_pos"),
)


def ingested_lines(responses: DataFrame) -> DataFrame:
    """Parse cart API responses into cart lines. An invalid response yields one rejected row."""
    carts = parse_records(responses, CARTS_COLLECTION).withColumnRenamed(
        "record_pos", "cart_pos"
    )
    return (
        explode_cart_lines(carts, keep_empty=True)
        .where(isnotnull("line_pos") | isnotnull(REJECT_REASON))
        .select(*INGESTED_LINES.columns, REJECT_REASON, "url", "body")
    )


def enrich_cart_lines(raw_carts: DataFrame, products: DataFrame) -> DataFrame:
    """Explode carts into lines with their position and product details. No line is rejected."""
    return with_product_details(explode_cart_lines(raw_carts), products).select(
        ENRICHED_LINES.columns
    )
