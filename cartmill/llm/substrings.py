"""Substring deduplication: remove passages seen earlier in the corpus (after Lee et al., 2022)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cartmill.llm.batches import filter_segments, split_words, sum_segments
from cartmill.llm.corpus import select_texts
from cartmill.llm.count_min import PARTS_SCHEMA, ShardedSketch
from cartmill.storage.scratch import materialize

# Per-row overhead on top of the text size, so that blocks of empty texts are bounded too.
_ROW_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 14


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    *,
    counters_per_byte: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document.
    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words, single-spaced).

    A count-min sketch of all windows, with `counters_per_byte` of width per byte of text, rules out
    most windows as unique. It can only overestimate, so no duplicate is missed, and neither sketch
    size nor block size changes the result. Only the remaining candidate windows are shuffled and
    grouped, by 128-bit fingerprints of their words.

    No words are removed from null texts or texts shorter than a window. Null ids sort last and ties
    on id are broken arbitrarily, so a duplicate row is treated like any other repeated passage.
    """
    assigned, total_bytes = assign_blocks(select_texts(documents), block_bytes)
    sketch = ShardedSketch(
        math.ceil(total_bytes / block_bytes), math.ceil(total_bytes * counters_per_byte)
    )
    # All three passes reuse the same shuffle of the texts.
    blocks = assigned.mapInArrow(
        _compress_batches, "doc_id long, block int, text binary"
    ).groupBy("block")

    repeats = _later_occurrences(_candidate_windows(blocks, sketch, window))
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda rows, duplicates: _Block(rows, window).without(
            pc.list_flatten(duplicates["places"])
        ),
        "doc_id long, n_words long, n_removed long, text string",
    )


def assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row to a `block` of about `block_bytes`; return the rows and their total bytes.

    Rows are hash-partitioned by id and text. If the duplicates of one row would overflow a block,
    all rows are partitioned by a generated id instead, materialized so it is stable across retries.
    """
    hashed = texts.withColumn("draw", xxhash64("doc_id", "text"))
    size = octet_length("text") + _ROW_BYTES
    sizes = hashed.groupBy("draw").agg(
        F.sum(size).alias("together"), F.max(size).alias("once")
    )
    total_bytes, max_dup_bytes = sizes.agg(
        F.sum("together"), F.max(col("together") - col("once"))
    ).first()
    if total_bytes and max_dup_bytes > block_bytes:
        hashed = materialize(
            texts.withColumn("draw", xxhash64(monotonically_increasing_id()))
        )
    total_bytes = total_bytes or 1
    block = pmod("draw", lit(math.ceil(total_bytes / block_bytes))).cast("int")
    return hashed.select("doc_id", "text", block.alias("block")), total_bytes


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress `text` with Zstandard, as Spark's default shuffle codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = [compress(text.as_buffer()) for text in batch["text"]]
        yield batch.drop_columns("text").append_column(
            "text", pa.array(compressed, pa.binary())
        )


def _candidate_windows(
    blocks: GroupedData, sketch: ShardedSketch, window: int
) -> DataFrame:
    """Return the windows that the merged sketch flags as possible duplicates."""

    def sketch_block(rows: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        return sketch.parts(block.number, block.fingerprints()[1][:, 0])

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        positions, fingerprints = block.fingerprints()
        is_candidate = sketch.may_repeat(fingerprints[:, 0], estimates)
        return block.occurrences(positions[is_candidate], fingerprints[is_candidate])

    estimates = sketch.merge(blocks.applyInArrow(sketch_block, PARTS_SCHEMA))
    return blocks.cogroup(estimates.groupBy("sender")).applyInArrow(
        find_candidates,
        "high long, low long, doc_id long, block int, place int, is_echo boolean",
    )


def _later_occurrences(candidates: DataFrame) -> DataFrame:
    """Return each block's positions (`places`) of windows that also occur earlier in the corpus.

    Rows flagged `is_echo` are known duplicates within their block and skip the cross-block
    comparison. This limits skew: even the most frequent window adds one row per block to its group.
    """
    salt = when(col("is_echo"), col("block"))
    window_spec = Window.partitionBy("high", "low", salt).orderBy(
        asc_nulls_last("doc_id"), "block"
    )
    ranked = candidates.withColumn("occurrence", row_number().over(window_spec))
    duplicates = ranked.where(col("is_echo") | (col("occurrence") > 1))
    return duplicates.groupBy("block").agg(collect_list("place").alias("places"))


class _Block:
    """Documents processed together by one task. Positions index into their concatenated words."""

    def __init__(self, rows: pa.Table, window: int):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = map(
            zstandard.ZstdDecompressor().decompress, sorted_rows["text"].to_pylist()
        )
        self.number = rows["block"][0].as_py()
        self._window = window
        self._ids = sorted_rows["doc_id"]
        self._words, self._offsets = split_words(pa.array(texts, pa.string()))

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and two position-weighted 64-bit sums of its word hashes."""
        doc_ends = np.repeat(self._offsets[1:], np.diff(self._offsets))
        positions = np.flatnonzero(np.arange(len(doc_ends)) + self._window <= doc_ends)
        encoded = self._words.cast(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        hashes = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).take(encoded.indices, axis=0)
        )

        seeds = b"".join(xxh3_128_digest(b"", seed=i) for i in range(self._window))
        weights = np.frombuffer(seeds, "<u8")[::2] | 1
        sums = np.zeros((max(len(hashes) - self._window + 1, 0), 2), np.uint64)
        for start in range(0, len(sums), _WINDOWS_PER_BATCH):
            batch_sums = sums[start : start + _WINDOWS_PER_BATCH]
            for offset, weight in enumerate(weights, start=start):
                batch_sums += hashes[offset : offset + len(batch_sums)] * weight
        return positions, sums.take(positions, axis=0)

    def occurrences(self, positions: np.ndarray, fingerprints: np.ndarray) -> pa.Table:
        is_duplicate = np.ones(len(positions), bool)
        is_duplicate[
            np.unique(fingerprints.view("V16").ravel(), return_index=True)[1]
        ] = False
        return pa.table(
            {
                "high": fingerprints[:, 0].astype(np.int64),
                "low": fingerprints[:, 1].astype(np.int64),
                "doc_id": self._ids.take(
                    self._offsets.searchsorted(positions, "right") - 1
                ),
                "block": np.full(len(positions), self.number, np.int32),
                "place": positions.astype(np.int32),
                "is_echo": is_duplicate,
            }
        )

    def without(self, positions: pa.ChunkedArray) -> pa.Table:
        """Return the documents after removing the windows that start at `positions`."""
        starts = positions.to_numpy()
        deltas = np.zeros(len(self._words) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + self._window] -= 1
        is_removed = deltas.cumsum()[:-1] > 0
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": np.diff(self._offsets),
                "n_removed": sum_segments(is_removed, self._offsets),
                "text": pc.binary_join(
                    filter_segments(self._words, self._offsets, ~is_removed), " "
                ),
            }
        )
