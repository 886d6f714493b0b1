"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    forall,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cartmill.llm.batches import lengths_to_offsets, find_runs, use_small_batches
from cartmill.llm.corpus import (
    ROW_KEY,
    restore_columns,
    row_key,
    stash_columns,
    valid_utf8_text,
)
from cartmill.llm.expressions import ascii_lower, bind, sliding_windows, extract_words
from cartmill.operators.components import connected_components
from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import top_per_group
from cartmill.storage.scratch import materialize

_BITS = 64
# Number of blocks that near-duplicate fingerprints share in the first split. With only one, keys
# would be so short that unrelated documents would fill every bucket in a large corpus.
_SHARED_BLOCKS = 3
_HASH_BATCH_SIZE = 1 << 20
_BUCKET_KEY = ("choice", "bits")


class _BlockSelection(NamedTuple):
    """The mask of bits shared by a bucket's members, and the blocks skipped when selecting it."""

    parent: int | None
    mask: int
    skipped: list[int]


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and near-duplicate `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    labelled with its smallest id. `bucket_size` bounds the work per fingerprint and never changes
    the result. Texts without words have fingerprint zero, so they are grouped together. Rows with
    null or duplicate ids are all returned; `component_id` is null only if all its ids are null.
    """
    fingerprinted = fingerprint_documents(documents, shingle_words)
    representatives = _component_representatives(
        fingerprinted, max_distance, bucket_size
    )
    return join_lookup(fingerprinted, representatives, "fingerprint").select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep one unchanged row from each of the `near_duplicate_groups`, choosing the smallest id."""
    fingerprinted = fingerprint_documents(documents, shingle_words)
    representatives = _component_representatives(
        fingerprinted, max_distance, bucket_size
    )
    keys_to_keep = representatives.where("holds_first").select(
        [f"first.{name}" for name in ROW_KEY]
    )
    rows = top_per_group(
        stash_columns(documents, **row_key("text")), ROW_KEY, 1, "row_id"
    )
    return restore_columns(
        rows.join(keys_to_keep, list(ROW_KEY), "left_semi"), documents
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's `fingerprint`: the bits set in over half the XXH64 hashes of its shingles.

    ASCII letters are lower-cased first, and every occurrence of a shingle counts. A text shorter
    than `shingle_words` is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        is_short = size(words).between(1, shingle_words - 1)
        hashes = sliding_windows(
            words, shingle_words, lambda *shingle: xxhash64(concat_ws(" ", *shingle))
        )
        return when(is_short, array(xxhash64(array_join(words, " ")))).otherwise(hashes)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    hashed = documents.select(
        col("doc_id").cast("long"),
        *(value.alias(name) for name, value in row_key("text").items()),
        bind(extract_words(bind(valid_utf8_text(), ascii_lower)), hash_shingles).alias(
            "hashes"
        ),
    )
    schema = "doc_id long, row_id long, row_digest long, fingerprint long"
    with use_small_batches(hashed):
        return materialize(hashed.mapInArrow(compute_fingerprints, schema))


def close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each pair `a` < `b` of distinct fingerprints within `max_distance` bits exactly once.

    When split into `max_distance` + n blocks, two such fingerprints match on at least n blocks, so
    they share a bucket keyed by a `choice` of n blocks and their `bits`. A bucket with more than
    `bucket_size` members is not self-joined; its remaining bits are split in the same way.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance")
    pending = fingerprints.select("fingerprint", lit(0).alias("choice"))
    selections = [_BlockSelection(None, 0, [])]
    to_refine = [0]
    joinable = []
    while to_refine:
        for parent_id in to_refine:
            selections += _refinements(parent_id, selections[parent_id], max_distance)
        members = _assign_buckets(pending, selections)
        sizes = members.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(sizes.where(col("count") > bucket_size).drop("count"))
        # Safe to collect: selections are bounded by the ways to split 64 bits, not by data size.
        to_refine = [
            row.choice for row in oversized.select("choice").distinct().collect()
        ]
        if to_refine:
            pending = materialize(
                join_lookup(members, oversized, _BUCKET_KEY, "left_semi")
            )
            members = join_lookup(members, oversized, _BUCKET_KEY, "left_anti")
        joinable.append(members)
    return _verified_pairs(
        reduce(lambda acc, df: acc.union(df), joinable), max_distance
    )


def _component_representatives(
    fingerprinted: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each distinct fingerprint to its component's representative row, `first`.

    `holds_first` is true for the representative's own fingerprint.
    """
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY)
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = connected_components(close_pairs(distinct, max_distance, bucket_size))
    linked = materialize(
        components.select(col("node").alias("fingerprint"), "component").join(
            distinct, "fingerprint"
        )
    )
    representatives = linked.groupBy("component").agg(F.min("own").alias("leader"))
    lookup = join_lookup(linked, representatives, "component").select(
        "fingerprint", "leader"
    )
    first = coalesce("leader", "own")
    return distinct.join(lookup, "fingerprint", "left").select(
        "fingerprint", first.alias("first"), (first == col("own")).alias("holds_first")
    )


def _assign_buckets(rows: DataFrame, selections: list[_BlockSelection]) -> DataFrame:
    """Replicate each fingerprint into the child buckets of its current bucket."""
    indexed = [(i, *selection) for i, selection in enumerate(selections)]
    refinements = rows.sparkSession.createDataFrame(
        pa.table(list(zip(*indexed)), names=["finer", "choice", "mask", "skipped"]),
        "finer int, choice int, mask long, skipped array<long>",
    )
    return (
        rows.select("fingerprint", "choice")
        .join(broadcast(refinements), "choice")
        .select(
            "fingerprint",
            col("finer").alias("choice"),
            col("fingerprint").bitwiseAND(col("mask")).alias("bits"),
            "skipped",
        )
    )


def _refinements(
    parent_id: int, parent: _BlockSelection, max_distance: int
) -> Iterator[_BlockSelection]:
    """Split the unselected bits into blocks and yield each combination a close pair could share."""
    free_bits = [bit for bit in range(_BITS) if not parent.mask >> bit & 1]
    n_shared = 1 if parent.mask else _SHARED_BLOCKS
    n_blocks = max_distance + n_shared
    blocks = [
        _bits_to_signed_long(free_bits[start::n_blocks]) for start in range(n_blocks)
    ]
    for selected in combinations(range(n_blocks), n_shared):
        mask = parent.mask | sum(blocks[i] for i in selected)
        skipped = [blocks[i] for i in range(selected[-1]) if i not in selected]
        yield _BlockSelection(parent_id, mask, parent.skipped + skipped)


def _bits_to_signed_long(bits: Iterable[int]) -> int:
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket to find the pairs within Hamming distance `max_distance`.

    To avoid duplicates, a pair is emitted only from its first shared bucket: the one where the
    fingerprints differ in every skipped block.
    """
    a = col("one.fingerprint")
    b = col("other.fingerprint")
    diff_bits = a.bitwiseXOR(b)
    is_first_bucket = forall(
        "one.skipped", lambda block: diff_bits.bitwiseAND(block) != 0
    )
    same_bucket = [col(f"one.{name}") == col(f"other.{name}") for name in _BUCKET_KEY]
    is_match = (a < b) & (bit_count(diff_bits) <= max_distance) & is_first_bucket
    joined = members.alias("one").join(members.alias("other"), [*same_bucket, is_match])
    return joined.select(a.alias("a"), b.alias("b"))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits set in over half of them, counting byte by byte."""
    counts = pc.list_value_length(hashes).to_numpy()
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    majority = np.zeros((len(hashes), 8), np.uint8)
    for start, end in find_runs(
        lengths_to_offsets(counts + 256)[:-1] // _HASH_BATCH_SIZE
    ):
        hash_bytes = (
            hashes[start:end].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = np.repeat(np.arange(end - start) * 256, counts[start:end])
        for i in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, i], minlength=(end - start) * 256
            )
            bit_counts = histogram.reshape(-1, 256) @ byte_to_bits
            majority[start:end, i] = np.packbits(
                2 * bit_counts > counts[start:end, None]
            )
    return pa.array(majority.view(np.int64).ravel())
