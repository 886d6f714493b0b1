"""Merge-on-read tables whose upserts write only the changed rows.

Parquet files are immutable, so an upsert appends rows tagged with a version, and readers keep the
rows with the highest version for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from cartmill.operators.joins import join_lookup, materialize_lookup
from cartmill.operators.ordered import sort_globally
from cartmill.operators.skew import HotKeys
from cartmill.schemas import COUNT, FLAG, Table
from cartmill.storage.warehouse import Warehouse

DELETED = "_deleted"
_VERSION = "_version"
# Compact the table after this many upserts, dropping superseded rows.
REWRITE_AFTER = 50
# Up to this many keys are pushed down as equality predicates; larger sets use a range predicate.
_MAX_LISTED_KEYS = 256
_PAGE_ROWS = 500


class KeyedTable:
    """A warehouse table that supports upserts. Rows that share a key are replaced together."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.table = table
        self._warehouse = warehouse
        self._stored = replace(table, page_rows=_PAGE_ROWS).extended(
            **{_VERSION: COUNT, DELETED: FLAG}
        )

    @property
    def version(self) -> int:
        """The version of the last upsert, or 0 if there has been none."""
        return self._warehouse.version(self._stored)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`."""
        return self._newest_rows(self._warehouse.versions(self._stored), keys)

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same non-null key.

        Rows with `_deleted` set to true are tombstones. An already committed `version` is
        ignored. Nothing is committed if `validate` raises on the written rows.
        """
        versions = self._warehouse.versions(self._stored)
        if len(versions) > REWRITE_AFTER and version > versions[-1]:
            compacted = self._stamped(self._newest_rows(versions), versions[-1])
            sorted_rows = sort_globally(compacted, col(self.table.key[0]))
            self._warehouse.replace(self._stored, sorted_rows, version=versions[-1])
        new_rows = self._arranged(self._stamped(rows, version))
        self._warehouse.append(self._stored, new_rows, version, validate)

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) rows of the last upsert."""
        *earlier_versions, latest_version = self._warehouse.versions(self._stored)
        keys = self._warehouse.read_versions(self._stored, [latest_version]).select(
            *self.table.key
        )
        return self._newest_rows(earlier_versions, keys.distinct()), self._newest_rows(
            [latest_version]
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.table.key[0])

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            col(DELETED) if DELETED in rows.columns else lit(False).alias(DELETED)
        )
        return rows.select(
            *self.table.columns, lit(version).alias(_VERSION), is_deleted
        )

    def _newest_rows(
        self, versions: Sequence[int], keys: DataFrame | None = None
    ) -> DataFrame:
        key_filter = (
            lit(True) if keys is None or not versions else self._filter_for(keys)
        )
        rows = self._warehouse.read_versions(self._stored, versions).where(key_filter)
        hot_keys = HotKeys(rows, self.table.key)
        if keys is not None:
            rows = join_lookup(rows, keys, hot_keys, "left_semi")
        if len(versions) > 1:
            # Skip the first version when aggregating: it holds most rows and supersedes nothing.
            changes = self._warehouse.read_versions(self._stored, versions[1:]).where(
                key_filter
            )
            latest_versions = changes.groupBy(*self.table.key).agg(
                F.max(_VERSION).alias("_newest")
            )
            is_current = isnull("_newest") | (col(_VERSION) == col("_newest"))
            rows = join_lookup(rows, latest_versions, hot_keys).where(is_current)
        return rows.where(~col(DELETED)).select(self.table.columns)

    def _filter_for(self, keys: DataFrame) -> Column:
        """Build a pushdown predicate covering `keys`. Files are sorted, so scans skip other pages."""
        leading_key = col(self.table.key[0])
        values = (
            keys.select(leading_key).distinct().limit(_MAX_LISTED_KEYS + 1).collect()
        )
        if len(values) <= _MAX_LISTED_KEYS:
            return _any_of([leading_key == lit(value) for (value,) in values])
        return leading_key.between(
            *map(lit, keys.agg(F.min(leading_key), F.max(leading_key)).first())
        )


class LineTable(KeyedTable):
    """A large, append-heavy table optimized for scans rather than key lookups.

    Only rows whose `replaces` column is true supersede earlier rows, matching on any single
    non-null key column. Readers therefore join only the replaced keys, not every appended key.
    """

    def __init__(self, warehouse: Warehouse, table: Table, replaces: str = DELETED):
        super().__init__(warehouse, table)
        self._stored = replace(self._stored, page_rows=table.page_rows)
        self._replaces = replaces
        self._replaced_keys: dict[tuple[str | int, ...], DataFrame] = {}

    def last_added(self) -> DataFrame:
        """Return the rows added by the last upsert."""
        return self._newest_rows([self.version])

    def last_kept(self) -> DataFrame:
        """Return the existing rows that the last upsert did not replace."""
        versions = self._warehouse.versions(self._stored)
        return self._outlasting(versions[:-1], versions[1:])

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        *earlier_versions, latest_version = self._warehouse.versions(self._stored)
        return self._change(earlier_versions, [latest_version])

    def change_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the (removed, added) rows since `version`, or None if it was compacted away."""
        versions = self._warehouse.versions(self._stored)
        if version not in versions:
            return None
        split_index = versions.index(version) + 1
        return self._change(versions[:split_index], versions[split_index:])

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _change(
        self, earlier_versions: Sequence[int], later_versions: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        stored = self._warehouse.read_versions(self._stored, earlier_versions)
        rows = self._newest_rows(earlier_versions).withColumn("_left", lit(False))
        for name in self.table.key if earlier_versions and later_versions else ():
            rows = join_lookup(
                rows, self._replaced(name, later_versions), HotKeys(stored, name)
            )
            rows = rows.withColumn("_left", col("_left") | isnotnull("_newest")).drop(
                "_newest"
            )
        return rows.where("_left").drop("_left"), self._newest_rows(later_versions)

    def _newest_rows(
        self, versions: Sequence[int], keys: DataFrame | None = None
    ) -> DataFrame:
        retained = self._outlasting(versions[:-1], versions[1:], keys)
        return retained.union(self._outlasting(versions[-1:], [], keys))

    def _outlasting(
        self,
        versions: Sequence[int],
        later_versions: Sequence[int],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return rows in `versions` not superseded by `later_versions`, optionally only for `keys`."""
        rows = stored = self._warehouse.read_versions(self._stored, versions).where(
            ~col(DELETED)
        )
        if keys is not None:
            rows = join_lookup(rows, keys, keys.columns, "left_semi")
        is_superseded = col(_VERSION) < col("_newest")
        for name in self.table.key if later_versions else ():
            replaced_keys = self._replaced(name, later_versions)
            hot_keys = HotKeys(stored, name)
            rows = join_lookup(
                rows, replaced_keys, hot_keys, "left_anti", condition=is_superseded
            )
        return rows.select(self.table.columns)

    def _replaced(self, name: str, versions: Sequence[int]) -> DataFrame:
        """Return a key column's values replaced in `versions`, with their max version as `_newest`."""
        if (name, *versions) not in self._replaced_keys:
            rows = self._warehouse.read_versions(self._stored, versions).where(
                self._replaces
            )
            keys = (
                rows.dropna(subset=name)
                .groupBy(name)
                .agg(F.max(_VERSION).alias("_newest"))
            )
            self._replaced_keys[name, *versions] = materialize_lookup(keys)
        return self._replaced_keys[name, *versions]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree. For a long `isin`, Spark pushes only min/max down to Parquet."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
