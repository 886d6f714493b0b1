"""Pack document chunks into as few training sequences as possible."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartmill.llm.batches import use_small_batches
from cartmill.llm.corpus import restore_columns, stash_columns
from cartmill.llm.packing_plan import Pattern, plan_sequences
from cartmill.operators.skew import SALT_COUNT_COLUMN, HotKeys
from cartmill.storage.scratch import materialize


class _Slots(NamedTuple):
    """A rank range of equal-length chunks, assigned round-robin to one pattern's sequences."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    sequences: int
    first_offset: int


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, leaving no gaps within a sequence.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by
    `tokenize_and_chunk`. The plan for the whole table is computed from the length histogram alone,
    and the n-th chunk of each length takes the plan's n-th slot of that length. Duplicate rows each
    get their own slot, in different sequences if their pattern has enough. Other columns are
    preserved unless an output column has the same name.
    """
    length = col("length").cast("long")
    chunk_hash = xxhash64("doc_id", "piece")
    # Materialize so that row ids stay stable across task retries.
    numbered = stash_columns(
        chunks, length=length, draw=chunk_hash, row=monotonically_increasing_id()
    )
    with use_small_batches(chunks):
        materialized_df = materialize(numbered)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(materialized_df.groupBy(length_or_zero).count().collect())

    # The plan's size depends on the capacity alone, so its slots can be broadcast.
    schema = pa.schema((name, pa.int64()) for name in _Slots._fields)
    slot_ranges = [
        slot_range._asdict()
        for slot_range in _iter_slots(plan_sequences(histogram, capacity))
    ]
    slots = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(slot_ranges, schema)
    )
    rank = col("rank")
    join_condition = [
        col("length") == col("slot_length"),
        rank >= col("first_rank"),
        rank < col("end_rank"),
    ]
    slot_idx = rank - col("first_rank")
    num_sequences = col("sequences")
    return restore_columns(
        _rank_within_length(materialized_df, histogram).join(
            broadcast(slots), join_condition
        ),
        chunks,
        sequence_id=col("first_sequence") + slot_idx % num_sequences,
        offset=col("first_offset")
        + call_function("div", slot_idx, num_sequences) * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and chunk `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: Counter[Pattern]) -> Iterator[_Slots]:
    """Yield the slot range for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in pattern:
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * per_sequence
            yield _Slots(
                length,
                first_rank,
                next_rank[length],
                first_sequence,
                num_sequences,
                offset,
            )
            offset += length * per_sequence
        first_sequence += num_sequences


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` among chunks of the same length.

    Lengths can be heavily skewed, as full-length chunks may make up most of the table. The n chunks
    of a length are hashed into sqrt(n) buckets, so neither ranking a bucket nor summing the bucket
    counts gives a task more than about sqrt(n) rows. Chunks are bucketed by chunk id, or by row id
    if the chunk id is a hot key.
    """
    buckets_by_length = [
        math.isqrt(histogram.get(n, 1)) for n in range(max(histogram, default=0) + 1)
    ]
    num_buckets = expr(f"array({', '.join(map(str, buckets_by_length))})[int(length)]")
    bucket_hash = when(col(SALT_COUNT_COLUMN) > 1, xxhash64("row")).otherwise(
        col("draw")
    )
    with_salt_counts = HotKeys(chunks, "draw").with_pieces(chunks)
    bucketed = with_salt_counts.withColumn("lane", pmod(bucket_hash, num_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", (running_count - col("count")).alias("before"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("draw", "row")
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + row_number().over(bucket_window) - 1
    )
