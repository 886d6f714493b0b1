"""Aggregate tables maintained incrementally from deltas, without full recomputation.

A totals table has its key columns followed by additive measures. The first measure is a row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartmill.incremental.upserts import DELETED, KeyedTable
from cartmill.storage.scratch import materialized


def add_to_totals(totals: KeyedTable, deltas: DataFrame, version: int) -> None:
    """Add `deltas` to the stored totals by key, deleting keys whose row count drops to 0."""
    key = totals.table.key
    measures = totals.table.value_columns

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in measures))

    def upsert_totals(sums: DataFrame) -> None:
        totals.upsert(sums.withColumn(DELETED, col(measures[0]) == 0), version)

    if not totals.version:
        upsert_totals(sum_by_key(deltas))
        return
    with materialized(sum_by_key(deltas)) as net_deltas:
        upsert_totals(
            sum_by_key(net_deltas.unionByName(totals.read(net_deltas.select(*key))))
        )


@dataclass(frozen=True)
class AggregatedTable:
    """A `details` table and its `totals`, where `tally` aggregates any subset of detail rows.

    Both tables share version numbers, so if a run fails between the two writes, the next run
    completes it without double counting.
    """

    details: KeyedTable
    totals: KeyedTable
    tally: Callable[[DataFrame], DataFrame]

    @property
    def version(self) -> int:
        """The latest version committed to both tables."""
        return self.totals.version

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert the detail rows and adjust the totals for the rows removed and added."""
        self.catch_up()
        self.details.upsert(rows, version)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply the detail table's latest delta to the totals, if not already applied."""
        version = self.details.version
        if self.totals.version < version:
            removed, added = map(self.tally, self.details.last_change())
            negated = {name: -col(name) for name in self.totals.table.value_columns}
            add_to_totals(
                self.totals, added.unionByName(removed.withColumns(negated)), version
            )
