"""Incremental maintenance of the category summary as carts are added, updated or emptied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from cartmill.incremental.totals import AggregatedTable
from cartmill.incremental.upserts import DELETED, KeyedTable
from cartmill.marts.summaries import (
    LINE_AGGREGATES,
    compute_category_metrics,
    line_aggregate_exprs,
)
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.schemas import ID, INT, MONEY, TEXT, Table, record
from cartmill.sources.records import (
    explode_cart_lines,
    line_items,
    get_latest_cart_records,
)
from cartmill.storage.warehouse import Warehouse

# Cart lines included in the totals, upserted by cart. Each line stores the category it was counted
# under, so it is subtracted from that category even if the product is later recategorized.
COUNTED_LINES = Table(
    "counted_lines",
    record(cart_id=ID, category=TEXT, quantity=INT, total_cart_value=MONEY),
    key=("cart_id",),
)
CATEGORY_TOTALS = Table(
    "category_totals", record(category=TEXT, **LINE_AGGREGATES), key=("category",)
)


class CategorySummary:
    """Category summary stored in `warehouse`, using `products` as the category lookup."""

    def __init__(self, warehouse: Warehouse, products: DataFrame):
        self._categories = products.select("product_id", "category")
        self._lines = AggregatedTable(
            details=KeyedTable(warehouse, COUNTED_LINES),
            totals=KeyedTable(warehouse, CATEGORY_TOTALS),
            tally=lambda lines: lines.groupBy("category").agg(*line_aggregate_exprs()),
        )

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the summary from `lines`, unless a previous run already initialized it."""
        self._lines.catch_up()
        if not self._lines.version:
            categorized = join_lookup(
                lines, self._categories.dropna(), "product_id", "inner"
            )
            self._lines.upsert(categorized, version=1)

    def apply(self, raw_carts: DataFrame) -> None:
        """Replace each incoming cart's contribution to the summary using its latest record."""
        carts = get_latest_cart_records(
            raw_carts, "total", line_items(["quantity"]).alias("products")
        )
        lines = join_lookup(
            explode_cart_lines(carts, ["quantity"], keep_empty=True),
            self._categories,
            HotKeys(explode_cart_lines(raw_carts, []), "product_id"),
        )
        # Uncategorized lines are tombstones: they add nothing but still delete the cart's old lines.
        self._lines.upsert(
            lines.withColumn(DELETED, isnull("category")), self._lines.version + 1
        )

    def read(self) -> DataFrame:
        """Return `lines`, `total_sales` and `total_items_sold` per category."""
        return compute_category_metrics(self._lines.totals.read())
