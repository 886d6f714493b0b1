"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), never held on one machine.

The sketch only separates unique items from possible duplicates, so its counters saturate at 2. Each
input block builds a sparse local sketch: a sorted list of the counter indices it increments. The
counters are split into one shard per block. Each shard merges its part of every local sketch and
responds with one bit per listed counter.

With millions of blocks, these parts would be tiny, so they are routed in two or three hops, as in a
butterfly network. Each task merges its input and forwards it to a bounded number of other tasks,
and responses follow the reverse path. Every task therefore handles about one block's worth of
counters, regardless of input size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cartmill.llm.batches import lengths_to_offsets, find_runs, mix_hash64

PARTS_SCHEMA = "sender int, receiver int, size int, counters binary"
_RESPONSES_SCHEMA = "sender int, receiver int, size int, is_shared binary"


@dataclass(frozen=True)
class ShardedSketch:
    blocks: int
    width: int
    depth: int = 2
    # Maximum number of receivers a task sends parts to.
    max_fan_out: int = 2048

    def parts(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a block's local sketch from its item hashes, partitioned for the first hop."""
        return self._parts(block_id, self._counters(hashes), hop=1)

    def merge(self, parts: DataFrame, hop: int = 1) -> DataFrame:
        """Merge all parts and report to each `sender` which of its counters reached 2."""
        by_receiver = parts.groupBy("receiver")
        if hop == self._hops:
            return by_receiver.applyInArrow(
                lambda group: _build_responses(group, None), _RESPONSES_SCHEMA
            )

        def forward_parts(group: pa.Table) -> pa.Table:
            return self._parts(group["receiver"][0].as_py(), _unpacked(group), hop + 1)

        responses = self.merge(
            by_receiver.applyInArrow(forward_parts, PARTS_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
            _build_responses, _RESPONSES_SCHEMA
        )

    def may_repeat(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the block's hashes with an estimated count of at least 2."""
        return (
            _shared_counter_mask(self._counters(hashes), responses)
            .reshape(self.depth, -1)
            .all(axis=0)
        )

    @property
    def _hops(self) -> int:
        return next(hops for hops in count(1) if self.max_fan_out**hops >= self.blocks)

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's counter index in the flattened sketch, one sketch row at a time."""
        rows = [
            mix_hash64(hashes + row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows).view(np.int64)

    def _parts(self, sender: int, counters: np.ndarray, hop: int) -> pa.Table:
        """Route counters by replacing one digit of the sender ID per hop with their shard's."""
        radix = math.ceil(self.blocks ** (1 / self._hops))
        shard_size = -(-self.depth * self.width // radix**self._hops)
        stride = radix ** (self._hops - hop)
        sorted_counters = np.sort(counters)
        sorted_counters = sorted_counters[_first_two_occurrences_mask(sorted_counters)]
        receivers = (
            sender
            + (
                sorted_counters // (shard_size * stride) % radix
                - sender // stride % radix
            )
            * stride
        )
        runs = list(find_runs(receivers))
        return pa.table(
            {
                "sender": pa.array([sender] * len(runs), pa.int32()),
                "receiver": pa.array(
                    [receivers[start] for start, _ in runs], pa.int32()
                ),
                "size": pa.array([end - start for start, end in runs], pa.int32()),
                "counters": pa.array(
                    _compress_counters(sorted_counters[slice(*run)] for run in runs),
                    pa.binary(),
                ),
            }
        )


def _build_responses(parts: pa.Table, further_answers: pa.Table | None) -> pa.Table:
    is_shared = _shared_counter_mask(_unpacked(parts), further_answers)
    part_masks = np.split(is_shared, lengths_to_offsets(parts["size"].to_numpy())[1:-1])
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in part_masks])
    return parts.drop_columns("counters").append_column("is_shared", bitmaps)


def _shared_counter_mask(
    counters: np.ndarray, responses: pa.Table | None
) -> np.ndarray:
    """Flag counters that reached 2, using next-hop responses if given, otherwise local counts."""
    order = counters.argsort()
    sorted_counters = counters[order]
    is_shared = np.ones(len(counters), bool)
    if responses is None:
        is_first = np.diff(sorted_counters, prepend=-1, append=-1) != 0
        is_shared[order] = ~(is_first[:-1] & is_first[1:])
    elif len(counters):
        is_shared[order[_first_two_occurrences_mask(sorted_counters)]] = np.concatenate(
            [
                np.unpackbits(
                    np.frombuffer(response["is_shared"], np.uint8),
                    count=response["size"],
                )
                for response in responses.sort_by("receiver").to_pylist()
            ]
        )
    return is_shared


def _first_two_occurrences_mask(sorted_counters: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_counters), bool)
    mask[2:] = sorted_counters[2:] != sorted_counters[:-2]
    return mask


def _compress_counters(parts: Iterable[np.ndarray]) -> Iterator[bytes]:
    """Delta-encode sorted counter indices and compress each byte plane with its own statistics."""
    compressor = zstandard.ZstdCompressor(level=1)
    for counters in parts:
        planes = (
            np.diff(counters, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        stream = compressor.compressobj(planes.size)
        compressed = b""
        for plane in planes:
            compressed += stream.compress(plane.tobytes())
            compressed += stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        yield compressed + stream.flush()


def _unpacked(parts: pa.Table) -> np.ndarray:
    """Decompress the counter indices of all parts and concatenate them in order."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, parts["counters"].to_pylist()
    )
    part_planes = (
        np.frombuffer(part, np.uint8).reshape(8, -1) for part in decompressed
    )
    return np.concatenate(
        [planes.T.copy().view("<i8").cumsum() for planes in part_planes]
    )
