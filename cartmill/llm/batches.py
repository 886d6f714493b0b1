"""Arrow and NumPy conversion helpers for processing text in size-bounded batches within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartmill.session import session_settings

# Fibonacci hashing multiplier: the odd integer closest to 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def use_small_batches(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few MB, since Spark keeps several copies of each."""
    return session_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`, plus one document."""
    for batch in batches:
        if batch.num_rows:
            offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
                :-1
            ]
            for start, end in find_runs(offsets // max_bytes):
                yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def find_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    non_empty = filter_segments(words, offsets, pc.binary_length(words).to_numpy() > 0)
    return non_empty.values, non_empty.offsets.to_numpy().astype(np.int64)


def filter_segments(
    values: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Filter values by a boolean `mask`, returning one list per segment."""
    return as_lists(values.filter(mask), sum_segments(mask, offsets))


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array with one value per segment of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values. The high output bits depend on all input bits."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> 32
    mixed *= _GOLDEN_RATIO
    return mixed
