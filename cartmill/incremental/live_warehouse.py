"""Incremental, batch-by-batch maintenance of all eight warehouse tables.

Base rows store their fetch time, and removed products and emptied carts leave tombstones, so stale
records that arrive out of order are ignored. A line is recomputed only if its cart is in the batch
or its user or product attributes changed. Lines with the same key have the same cart and
attributes, so they are always validated together.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from cartmill.errors import StorageError
from cartmill.functions.money import sum_or_zero
from cartmill.incremental.category_totals import CATEGORY_TOTALS
from cartmill.incremental.totals import AggregatedTable
from cartmill.incremental.upserts import DELETED, KeyedTable, LineTable
from cartmill.marts import summaries, transactions
from cartmill.operators.constraints import (
    REJECT_REASON,
    check_key,
    text_length_violation,
)
from cartmill.operators.dedup import keep_last
from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.operators.skew import HotKeys, is_broadcastable
from cartmill.schemas import (
    BASE_TABLES,
    CART_DETAILS,
    CARTS,
    CATEGORY_SALES_SUMMARY,
    ENRICHED_TRANSACTIONS,
    FLAG,
    ID,
    INSTANT,
    MIN_PRODUCT_PRICE,
    PRODUCTS,
    TEXT,
    USER_SUMMARIES,
    USER_TRANSACTIONS,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from cartmill.session import empty_dataframe
from cartmill.sources import records
from cartmill.sources.records import RECENCY_ORDER
from cartmill.storage.scratch import materialized
from cartmill.storage.warehouse import Warehouse

# Upsert key columns for each line table.
_LINE_TABLES = {
    USER_TRANSACTIONS: ("cart_id", "user_id"),
    ENRICHED_TRANSACTIONS: ("cart_id", "product_id"),
    CART_DETAILS: ("cart_id",),
}
_IS_GONE, _HELD_FOR = "is_gone", "held_for"
# True if the row's user, product or cart already existed when the row was written.
_REPLACES = "replaces"

_Result = TypeVar("_Result")


class Snapshot(NamedTuple):
    """Point-in-time view of the eight tables, with stored table versions keyed by name."""

    rows: dict[Table, DataFrame]
    versions: dict[str, int]


class LiveWarehouse:
    """Warehouse whose tables share version numbers, so the next batch completes an interrupted one."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        base_metadata = {
            "fetched_at": INSTANT,
            "seq": ID,
            _IS_GONE: FLAG,
            _REPLACES: FLAG,
        }
        line_metadata = {_HELD_FOR: TEXT, _REPLACES: FLAG}
        keyed_tables = [
            KeyedTable(warehouse, USERS.extended(**base_metadata)),
            KeyedTable(warehouse, PRODUCTS.extended(**base_metadata)),
            LineTable(
                warehouse,
                replace(CARTS.extended(**base_metadata), key=("cart_id",)),
                _REPLACES,
            ),
            *(
                LineTable(warehouse, replace(table.extended(**line_metadata), key=key))
                for table, key in _LINE_TABLES.items()
            ),
            KeyedTable(warehouse, USER_SUMMARIES),
            KeyedTable(warehouse, CATEGORY_TOTALS),
        ]
        self._stored = {
            keyed_table.table.name: keyed_table for keyed_table in keyed_tables
        }

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of a warehouse table."""
        if table == CATEGORY_SALES_SUMMARY:
            return self._warehouse.read(table)
        return _filter_active_rows(table, self._stored[table.name].read())

    def rejected(self, table: Table) -> DataFrame:
        """Return the quarantined rows of a line table or the category summary."""
        if table == CATEGORY_SALES_SUMMARY:
            return self._warehouse.rejected(table)
        quarantined = self._stored[table.name].read().dropna(subset=_HELD_FOR)
        return quarantined.select(*table.columns, col(_HELD_FOR).alias(REJECT_REASON))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables that remains readable after later batches."""
        rows = {table: self.read(table) for table in WAREHOUSE_TABLES}
        return Snapshot(
            rows, {name: stored.version for name, stored in self._stored.items()}
        )

    def changes_since(self, snapshot: Snapshot) -> DataFrame:
        """Return `count_row_changes` for every table, relative to `snapshot`."""

        def count_changes(table: Table) -> DataFrame:
            stored = self._stored.get(table.name)
            old = snapshot.rows[table]
            new = self.read(table)
            is_line_table = isinstance(stored, LineTable)
            delta = (
                stored.change_since(snapshot.versions[table.name])
                if is_line_table
                else None
            )
            if delta is None:
                return count_row_changes(table, old, new)
            # Lines from new carts cannot match an earlier line, so they need no comparison.
            removed, added = delta
            to_compare = _filter_active_rows(table, removed), _filter_active_rows(
                table, added.where(_REPLACES)
            )
            return count_row_changes(table, old, new, to_compare)

        counts = self._side_by_side(
            *(partial(count_changes, table) for table in WAREHOUSE_TABLES)
        )
        return reduce(DataFrame.union, counts)

    def start(self, users: DataFrame, products: DataFrame, lines: DataFrame) -> None:
        """Run the initial load of the base and derived tables, unless they already exist."""
        carts = self._stored[CARTS.name]
        if carts.version and not carts.read().where(isnull(_REPLACES)).isEmpty():
            path = self._warehouse.folder.path
            raise StorageError(
                f"the tables in {path} have an older layout; use a new folder"
            )

        def initialize_table(table: Table, rows: DataFrame) -> None:
            initial_rows = self._padded(table, rows.withColumn(_REPLACES, lit(False)))
            self._stored[table.name].upsert(initial_rows, 1)

        self._side_by_side(
            partial(initialize_table, USERS, users.dropna(subset=USERS.key)),
            partial(initialize_table, PRODUCTS, products.dropna(subset=PRODUCTS.key)),
            partial(initialize_table, CARTS, lines),
        )
        self._catch_up()

    def apply(
        self, raw_users: DataFrame, raw_products: DataFrame, raw_carts: DataFrame
    ) -> None:
        """Merge a batch of raw records and propagate the changes to the derived tables."""
        self._catch_up()
        version = self._warehouse.version(CATEGORY_SALES_SUMMARY) + 1

        users = keep_last(records.flatten_users(raw_users), "user_id", RECENCY_ORDER)
        users = users.join(records.buyer_ids(raw_carts), "user_id", "full")

        priced = records.flatten_products(raw_products).dropna(subset="price")
        products = keep_last(priced, "product_id", RECENCY_ORDER)
        products = products.withColumn(_IS_GONE, col("price") <= MIN_PRODUCT_PRICE)

        items = records.line_items().alias("products")
        carts = records.get_latest_cart_records(raw_carts, "user_id", "total", items)
        self._side_by_side(
            partial(self._merge, USERS, users, version),
            partial(self._merge, PRODUCTS, products, version),
            partial(
                self._merge, CARTS, carts.withColumnRenamed("id", "cart_id"), version
            ),
        )
        self._catch_up()

    def _merge(self, table: Table, latest: DataFrame, version: int) -> None:
        """Upsert records with a new key or newer than the stored row. Expects one record per key."""
        target = self._stored[table.name]
        (key,), recency = target.table.key, struct(*RECENCY_ORDER)
        incoming = latest.dropna(subset=key)
        with materialized(incoming.select(key)) as keys:
            existing = (
                target.read(keys if is_broadcastable(keys) else None)
                .select(key, *RECENCY_ORDER)
                .distinct()
            )
            joined = join_lookup(
                incoming,
                existing.select(key, recency.alias("known")),
                HotKeys.none(key),
            )
            is_newer = isnull("known") | (recency > col("known"))
            updates = joined.where(is_newer).withColumn(_REPLACES, isnotnull("known"))
            if table == CARTS:
                lines = records.explode_cart_lines(updates, keep_empty=True)
                updates = lines.withColumn(_IS_GONE, isnull("line_pos"))
            target.upsert(self._padded(table, updates), version)

    def _catch_up(self) -> None:
        """Advance every table to the highest base table version."""
        version = max(self._stored[table.name].version for table in BASE_TABLES)
        if version == self._warehouse.version(CATEGORY_SALES_SUMMARY):
            return
        for table in BASE_TABLES:
            self._stored[table.name].upsert(self._no_rows(table), version)

        self._side_by_side(
            partial(self._follow_users, version),
            partial(self._follow_products, version),
        )
        summary = summaries.build_category_summary(
            self._stored[CATEGORY_TOTALS.name].read()
        )
        self._warehouse.replace(
            CATEGORY_SALES_SUMMARY, summary, key_check="fail", version=version
        )

    def _follow_users(self, version: int) -> None:
        self._derive_lines(
            USER_TRANSACTIONS, USERS, transactions.with_buyer_details, version
        )
        self._side_by_side(
            partial(self._derive_cart_details, version),
            partial(self._summarize_buyers, version),
        )

    def _follow_products(self, version: int) -> None:
        def aggregate_by_category(lines: DataFrame) -> DataFrame:
            categorized = lines.dropna(subset="category")
            return categorized.groupBy("category").agg(
                *summaries.line_aggregate_exprs()
            )

        self._derive_lines(
            ENRICHED_TRANSACTIONS, PRODUCTS, transactions.enriched_lines, version
        )
        totals = self._stored[CATEGORY_TOTALS.name]
        AggregatedTable(
            self._stored[ENRICHED_TRANSACTIONS.name], totals, aggregate_by_category
        ).catch_up()

    def _derive_lines(
        self,
        table: Table,
        dimension: Table,
        enrich: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Enrich the last batch's lines and recompute lines whose `dimension` row it changed."""
        carts = self._stored[CARTS.name]
        lookup = materialize_lookup(self.read(dimension))

        def build_lines(lines: DataFrame, replaces: bool) -> DataFrame:
            return enrich(_filter_active_rows(CARTS, lines), lookup).withColumn(
                _REPLACES, lit(replaces)
            )

        incoming = carts.last_added()
        inserts = build_lines(incoming.where(~col(_REPLACES)), replaces=False)
        if version == 1:
            self._replace(table, [], inserts, version)
            return
        with materialized(
            _changed_keys(*self._last_change(dimension), dimension.key)
        ) as changed_keys:
            affected = join_lookup(
                carts.last_kept(), changed_keys, dimension.key, "left_semi"
            )
            updates = build_lines(
                affected.union(incoming.where(_REPLACES)), replaces=True
            )
            self._replace(
                table,
                [self._amended_carts(), changed_keys],
                inserts.union(updates),
                version,
            )

    def _derive_cart_details(self, version: int) -> None:
        """Build details for incoming carts and carts with lines that entered or left quarantine."""

        def get_valid_user_ids(users: DataFrame) -> DataFrame:
            return users.where(
                isnull(text_length_violation(USERS.text_columns))
            ).select(*USERS.key)

        def build_details(lines: DataFrame, replaces: bool) -> DataFrame:
            return transactions.build_cart_details(lines).withColumn(
                _REPLACES, lit(replaces)
            )

        user_transactions = self._stored[USER_TRANSACTIONS.name]
        added = user_transactions.last_added()
        inserts = build_details(
            _filter_active_rows(CART_DETAILS, added.where(~col(_REPLACES))),
            replaces=False,
        )
        if version == 1:
            self._replace(CART_DETAILS, [], inserts, version)
            return
        buyer_ids = materialize_lookup(
            _changed_keys(*map(get_valid_user_ids, self._last_change(USERS)), USERS.key)
        )
        affected_lines = join_lookup(
            added.where(_REPLACES), buyer_ids, "user_id", "left_semi"
        )
        affected_carts = (
            affected_lines.select("cart_id")
            .dropna()
            .union(self._amended_carts())
            .distinct()
        )
        with (
            materialized(affected_carts) as cart_ids,
            materialized(
                _filter_active_rows(CART_DETAILS, user_transactions.read(cart_ids))
            ) as lines,
        ):
            self._replace(
                CART_DETAILS,
                [cart_ids],
                inserts.union(build_details(lines, replaces=True)),
                version,
            )

    def _summarize_buyers(self, version: int) -> None:
        lines = self.read(USER_TRANSACTIONS)
        if version == 1:
            self._replace(USER_SUMMARIES, [], summaries.summarize_users(lines), version)
            return
        removed, added = self._stored[USER_TRANSACTIONS.name].last_change()
        with materialized(
            removed.union(added).select("user_id").dropna().distinct()
        ) as buyer_ids:
            buyer_lines = join_lookup(lines, buyer_ids, "user_id", "left_semi")
            self._replace(
                USER_SUMMARIES,
                [buyer_ids],
                summaries.summarize_users(buyer_lines),
                version,
            )

    def _replace(
        self, table: Table, delete_keys: list[DataFrame], rows: DataFrame, version: int
    ) -> None:
        """Delete rows matching `delete_keys` and upsert `rows`, failing on a key violation."""

        def validate(written: DataFrame) -> None:
            check_key(
                _filter_active_rows(table, written.where(~col(DELETED))), table, "fail"
            )

        changes = rows.withColumnRenamed(REJECT_REASON, _HELD_FOR).withColumn(
            DELETED, lit(False)
        )
        for keys in delete_keys:
            tombstones = keys.withColumn(DELETED, lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._stored[table.name].upsert(self._padded(table, changes), version, validate)

    def _amended_carts(self) -> DataFrame:
        """Return the ids of existing carts that the last batch replaced."""
        return (
            self._stored[CARTS.name]
            .last_added()
            .where(_REPLACES)
            .select("cart_id")
            .distinct()
        )

    def _last_change(self, table: Table) -> list[DataFrame]:
        return [
            _filter_active_rows(table, rows)
            for rows in self._stored[table.name].last_change()
        ]

    def _side_by_side(self, *steps: Callable[[], _Result]) -> list[_Result]:
        """Run independent steps concurrently, waiting for all to finish before raising any error."""
        wrap_target = inheritable_thread_target(self._warehouse.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]

    def _padded(self, table: Table, rows: DataFrame) -> DataFrame:
        return self._no_rows(table).unionByName(rows, allowMissingColumns=True)

    def _no_rows(self, table: Table) -> DataFrame:
        return empty_dataframe(
            self._warehouse.spark, self._stored[table.name].table.schema
        )


def count_row_changes(
    table: Table,
    before: DataFrame,
    after: DataFrame,
    delta: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Count a table's rows before and after, and those added and removed (multiset difference).

    If `delta` is given, only its rows are compared. It must hold the removed rows and every added
    row that could match one of them.
    """
    old, new = delta or (before, after)
    signed_rows = old.withColumn("loss", lit(1)).union(new.withColumn("loss", lit(-1)))
    aggregates = [
        before.agg(F.count("*").alias("before")),
        after.agg(F.count("*").alias("after")),
        signed_rows.groupBy(table.columns)
        .agg(F.sum("loss").alias("loss"))
        .select("loss"),
    ]
    n_before = sum_or_zero("before")
    n_after = sum_or_zero("after")
    net_removed = col("loss")
    n_removed = sum_or_zero(when(net_removed > 0, net_removed))
    counts = {
        "before": n_before,
        "after": n_after,
        "added": n_after - n_before + n_removed,
        "removed": n_removed,
    }
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    ).agg(
        lit(table.name).alias("table_name"),
        *(count.alias(f"rows_{name}") for name, count in counts.items()),
    )


def _filter_active_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Filter out tombstones and quarantined rows, and select the table's columns."""
    if table in BASE_TABLES:
        rows = rows.where(~col(_IS_GONE).eqNullSafe(True))
    if table in _LINE_TABLES:
        rows = rows.where(isnull(_HELD_FOR))
    return rows.select(table.columns)


def _changed_keys(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the distinct keys whose rows differ between `old` and `new`."""
    signed_rows = old.withColumn("gain", lit(-1)).union(new.withColumn("gain", lit(1)))
    net_counts = signed_rows.groupBy(old.columns).agg(F.sum("gain").alias("gain"))
    return net_counts.where(col("gain") != 0).select(*key).distinct()
