"""Compute running sums, row numbers and lag/lead values in parallel.

A window function processes each group in a single task, which is a bottleneck when there is no
grouping or a group is hot. In those cases, rows are range-partitioned into evenly sized slices.
Each slice is scanned independently, then combined with the carry-over from preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from cartmill.operators.names import Names, as_list
from cartmill.operators.skew import HotKeys
from cartmill.session import shuffle_partitions
from cartmill.storage.scratch import checkpoint, materialize

_SLICE_COLUMN = "_slice"
# Spark pads part file numbers to five digits. Beyond that, filename order differs from row order.
_MAX_SORTED_PARTITIONS = 100_000
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class _PrefixScan:
    """A window function that can be computed slice by slice."""

    # Aggregates from the start of the window through `last_row`, an offset from the current row.
    accumulate: Callable[[Column], Column]
    # Reduces a slice to the partial aggregate carried into subsequent slices.
    summarize: Callable[[Column], Column]
    # Merges a row's slice-local result with the carry-over from preceding slices.
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow
    backwards: bool = False

    def window(self, group: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.backwards else asc
        window_spec = Window.partitionBy(*group).orderBy(*map(direction, order))
        return window_spec.rowsBetween(Window.unboundedPreceding, self.last_row)


_SUM = _PrefixScan(
    F.sum, F.sum, combine=lambda local, carry: coalesce(local + carry, local, carry)
)
_MAX = _PrefixScan(F.max, F.max, combine=greatest)


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending `order` within each `group`. Together these columns must be a unique key.

    Each scan adds columns computed from the output of `of` or the most recent `where`, so
    consecutive scans share one shuffle and cannot reference each other's output columns.
    """

    order: Sequence[str]
    group: Sequence[str]
    _source: DataFrame
    _scanned: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, order: Names, group: Names | HotKeys = ()
    ) -> OrderedRows:
        """Range-partition `df` and materialize it so all later passes see the same slices.

        For many groups that are usually small, pass their `HotKeys` as `group`. Regular window
        functions are then used unless a hot group is detected.
        """
        if isinstance(group, HotKeys):
            if not group.exist:
                return cls(as_list(order), group.key, df, df)
            group = group.key
        order, group = as_list(order), as_list(group)
        num_slices = shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(num_slices, *group, *order)
        materialized = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        # Hash partitioning by slice ID would assign several slices to some tasks and none to others.
        return cls(
            order,
            group,
            materialized,
            materialized.repartitionById(num_slices, _SLICE_COLUMN),
        )

    @property
    def rows(self) -> DataFrame:
        return self._scanned.drop(_SLICE_COLUMN)

    def total(self, value: Column | str) -> Column:
        """Return the sum of `value` over all rows as a scalar subquery."""
        return self._source.agg(F.sum(value)).scalar()

    def where(self, condition: Column) -> OrderedRows:
        filtered = self._scanned.where(condition)
        return replace(self, _source=filtered, _scanned=filtered)

    def running_sum(self, **values: Column) -> OrderedRows:
        """Add each value's cumulative sum within the group, including the current row."""
        return self._scan(_SUM, values)

    def remaining_sum(self, **values: Column) -> OrderedRows:
        """Add each value's reverse cumulative sum within the group, including the current row."""
        return self._scan(replace(_SUM, backwards=True), values)

    def running_max(self, **values: Column) -> OrderedRows:
        """Add each value's cumulative maximum within the group, including the current row."""
        return self._scan(_MAX, values)

    def previous(self, **values: Column) -> OrderedRows:
        """Add each column's previous non-null value within the group (lag, ignoring nulls)."""
        return self._scan(self._nearest(backwards=False), values)

    def following(self, **values: Column) -> OrderedRows:
        """Add each column's next non-null value within the group (lead, ignoring nulls)."""
        return self._scan(self._nearest(backwards=True), values)

    def _nearest(self, backwards: bool) -> _PrefixScan:
        selector = min_by if backwards else max_by
        sort_key = struct(*self.order)
        return _PrefixScan(
            accumulate=lambda value: last(value, ignorenulls=True),
            summarize=lambda value: selector(value, when(value.isNotNull(), sort_key)),
            combine=coalesce,
            last_row=-1,
            backwards=backwards,
        )

    def _scan(self, scan: _PrefixScan, values: dict[str, Column]) -> OrderedRows:
        slice_cols = [_SLICE_COLUMN] if _SLICE_COLUMN in self._source.columns else []
        window = scan.window([*slice_cols, *self.group], self.order)
        scanned = self._scanned.withColumns(
            {
                name: scan.accumulate(value).over(window)
                for name, value in values.items()
            }
        )
        if slice_cols:
            carries = broadcast(self._carries(scan, values))
            join_condition = struct(_SLICE_COLUMN, *self.group) == col("_into")
            scanned = scanned.join(carries, join_condition, "left").select(
                *self._scanned.columns,
                *(
                    scan.combine(col(name), col("_carry")[name]).alias(name)
                    for name in values
                ),
            )
        return replace(self, _scanned=scanned)

    def _carries(self, scan: _PrefixScan, values: dict[str, Column]) -> DataFrame:
        """Return the aggregate of preceding slices (`_carry`), keyed by slice and group (`_into`).

        At most one group spans each slice boundary, so at most one row per slice is broadcast.
        """
        preceding = replace(scan, last_row=-1).window(self.group, [_SLICE_COLUMN])
        carry_exprs = (
            scan.accumulate(col(name)).over(preceding).alias(name) for name in values
        )
        return (
            self._source.groupBy(_SLICE_COLUMN, *self.group)
            .agg(*(scan.summarize(value).alias(name) for name, value in values.items()))
            .select(
                struct(_SLICE_COLUMN, *self.group).alias("_into"),
                struct(*carry_exprs).alias("_carry"),
                count("*").over(preceding).alias("_earlier_slices"),
            )
            .where(col("_earlier_slices") > 0)
        )


def top_per_group(
    df: DataFrame, group: Names, n: int, *order: Column | str
) -> DataFrame:
    """Return the top `n` rows per group by `order`, with a 1-based row number in `place`.

    Spark limits each task to `n` rows per group before the shuffle, so hot groups are cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(group)).orderBy(*order)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)


def count_below(df: DataFrame, value: str, group: Names = ()) -> DataFrame:
    """Count the rows `equal` to and `below` each distinct `value` within a group."""
    histogram = df.groupBy(*as_list(group), value).agg(count("*").alias("equal"))
    cumulative = (
        OrderedRows.of(histogram, value, group).running_sum(below=col("equal")).rows
    )
    return cumulative.withColumn("below", col("below") - col("equal"))


def sort_globally(df: DataFrame, *order: Column) -> DataFrame:
    """Sort across partitions so that output filename order matches row order.

    The input partition ID breaks ties, so large runs of equal sort keys can span partitions.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    range_args = [*order, col("_origin")]
    if shuffle_partitions(df.sparkSession) > _MAX_SORTED_PARTITIONS:
        range_args.insert(0, _MAX_SORTED_PARTITIONS)
    return (
        tagged_df.repartitionByRange(*range_args)
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def sort_and_number(df: DataFrame, output_col: str, *order: Column) -> DataFrame:
    """Sort with `sort_globally` and add a 1-based row number without shuffling the rows again."""
    index_in_slice = monotonically_increasing_id() % _IDS_PER_PARTITION
    columns = {_SLICE_COLUMN: spark_partition_id(), output_col: index_in_slice}
    indexed = checkpoint(sort_globally(df, *order).withColumns(columns))
    preceding_slices = Window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per partition, so the window and the broadcast are both small.
    offsets = (
        indexed.groupBy(_SLICE_COLUMN)
        .agg(count("*").alias("_rows"))
        .select(_SLICE_COLUMN, F.sum("_rows").over(preceding_slices).alias("_offset"))
    )
    row_number = coalesce("_offset", lit(0)) + col(output_col) + 1
    with_offsets = indexed.join(broadcast(offsets), _SLICE_COLUMN, "left")
    return with_offsets.select(row_number.alias(output_col), *df.columns)
