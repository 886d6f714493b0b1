"""Approximate nearest neighbour search by cosine on a distributed inverted file (IVF) index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from cartmill.llm.batches import as_lists, lengths_to_offsets, find_runs
from cartmill.llm.expressions import index_range
from cartmill.llm.vector_scan import (
    ScanConfig,
    TopKSearch,
    Vectors,
    as_matrix,
    normalize_and_rotate,
    unit_vectors,
)
from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import top_per_group
from cartmill.operators.skew import HotKeys
from cartmill.session import shuffle_partitions
from cartmill.storage.scratch import materialize, materialized

_K_MEANS_STEPS = 8
_MIN_SEGMENT_ROWS = 256
_MAX_QUERIES_PER_TASK = 1 << 14
_BATCH_ROWS = 512
_NO_PRUNING = ScanConfig(block_dimensions=1 << 30, margin=0)


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the `id` and `vector` of rows that are valid for indexing or querying.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite value.
    Deduplicates by id, keeping the smallest vector.
    """
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    typed_df = df.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    if _vector_type(typed_df) != "array<float>":
        typed_df = typed_df.withColumn("vector", vector.cast("array<double>"))
    valid_df = typed_df.where(
        isnotnull("id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return top_per_group(valid_df, "id", 1, vector).drop("place")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose inverted lists are concatenated and split into evenly sized segments.

    Each list holds the vectors nearest to one centroid, and each task searches one segment. Small
    lists share a segment, while large, skewed lists span as many as they need.
    """

    # Columns: id, vector, list, segment. Tasks rotate the vectors, so only one copy is shuffled.
    rows: DataFrame
    # The random rotation matrix and the centroids in rotated space.
    geometry: Broadcast[tuple[np.ndarray, np.ndarray]]
    # The number of vectors in each list.
    sizes: np.ndarray
    segment_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 1 << 16,
        segment_rows: int = 1 << 13,
        seed: int = 0,
    ) -> VectorIndex:
        """Build an index from the output of `filter_valid_vectors`, zero-padding shorter vectors.

        Trains sqrt(n) centroids on a seeded sample of 32 rows each, capped at `sample_rows` in
        total. Each centroid requires 16 sampled rows, which bounds the broadcast size. Segments
        hold about `segment_rows` rows, or fewer if that would leave partitions idle.
        """
        with materialized(vectors) as materialized_df:
            num_vectors, dimensions = materialized_df.agg(
                count("*"), F.max(F.size("vector"))
            ).first()
            padded = _padded(materialized_df, dimensions or 1)
            rng = np.random.default_rng(seed)
            rotation = np.linalg.qr(rng.standard_normal((dimensions or 1,) * 2)).Q
            centroids = rotation[:1]
            if num_vectors:
                sample_size = min(sample_rows, 32 * math.isqrt(num_vectors))
                sample = _sample(padded, num_vectors, sample_size, seed).toArrow()[
                    "vector"
                ]
                num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // 16))
                centroids = _k_means(
                    normalize_and_rotate(as_matrix(sample), rotation), num_lists
                )
            geometry = vectors.sparkSession.sparkContext.broadcast(
                (rotation, centroids)
            )
            assigned = materialize(_assign_to_lists(padded, geometry))

        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            sizes[list_id] = size
        layout = vectors.sparkSession.createDataFrame(
            pa.table(
                {
                    "list": range(len(sizes)),
                    "first": lengths_to_offsets(sizes)[:-1],
                    "size": sizes,
                }
            )
        )
        position = col("first") + pmod(xxhash64("id"), "size")
        rows = assigned.join(broadcast(layout), "list")
        rows_per_partition = math.ceil(
            num_vectors / shuffle_partitions(vectors.sparkSession)
        )
        segment_rows = min(segment_rows, max(rows_per_partition, _MIN_SEGMENT_ROWS))
        segment = floor(position / segment_rows).alias("segment")
        return cls(
            rows.select(*assigned.columns, segment), geometry, sizes, segment_rows
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        config: ScanConfig = ScanConfig(),
    ) -> DataFrame:
        """Find each query's approximate `k` nearest neighbours, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `id` and the exact cosine similarity as `score`. Ties
        go to the smaller id. Each query probes its `num_probes` nearest lists, or more if they hold
        too few vectors. The nearest list is scanned first to get a pruning threshold for the rest.
        An index with fewer than `k` vectors returns them all, and an empty index returns no rows.
        """
        routed = materialize(self._routed(queries, k, num_probes))
        first_probe = routed.withColumns(
            {"lists": F.slice("lists", 1, 1), "floor": lit(-math.inf)}
        )
        first_results = materialize(self._scanned(first_probe, k, config))
        thresholds = (
            _top_k(first_results, k).where(col("rank") == k).select("query_id", "score")
        )
        other_probes = routed.withColumn("lists", F.slice("lists", 2, len(self.sizes)))
        other_probes = other_probes.join(
            thresholds.toDF("id", "floor"), "id", "left"
        ).fillna(-math.inf, "floor")
        return _top_k(
            first_results.union(self._scanned(materialize(other_probes), k, config)), k
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of `search` that reads every dimension of every vector."""
        routed = self._routed(queries, k, len(self.sizes)).withColumn(
            "floor", lit(-math.inf)
        )
        return _top_k(self._scanned(materialize(routed), k, _NO_PRUNING), k)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, trial_queries: int = 256
    ) -> int:
        """Estimate the minimum probe count for `recall`, using exact search on sampled queries."""
        sample = materialize(_sample(queries, queries.count(), trial_queries, seed=0))
        # Both broadcasts hold at most `k` rows per sampled query.
        ground_truth = broadcast(self.search_exactly(sample, k))
        routes = self._routed(sample, k, len(self.sizes)).select("id", "lists")
        neighbours = self.rows.join(ground_truth, "id").join(
            broadcast(routes.toDF("query_id", "lists")), "query_id"
        )
        required_probes = percentile(array_position("lists", col("list")), recall)
        return math.ceil(neighbours.agg(required_probes).first()[0] or 1)

    def _routed(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Add the `lists` to probe for each query, nearest first."""
        geometry, sizes = self.geometry, self.sizes

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, similarities in _with_centroid_similarities(batches, geometry):
                order = (-similarities).argsort(axis=1, kind="stable")
                preceding_rows = sizes[order].cumsum(axis=1) - sizes[order]
                is_selected = (np.arange(len(sizes)) < num_probes) | (
                    preceding_rows <= k
                )
                is_probed = is_selected & (sizes[order] > 0)
                lists = as_lists(order[is_probed], is_probed.sum(axis=1))
                yield batch.append_column("lists", lists)

        schema = f"id long, vector {_vector_type(queries)}, lists array<long>"
        return _padded(queries, len(geometry.value[0])).mapInArrow(route, schema)

    def _visits(self, routed: DataFrame) -> DataFrame:
        """Return one row per query and probed segment, with the `lists` to scan in that segment."""
        offsets = lengths_to_offsets(self.sizes)
        first_segment = offsets[:-1] // self.segment_rows
        last_segment = (offsets[1:] - 1) // self.segment_rows

        def explode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                list_ids = batch["lists"].flatten().to_numpy()
                segment_counts = (last_segment - first_segment + 1)[list_ids]
                probe_idx = np.arange(len(list_ids)).repeat(segment_counts)
                segments = (
                    first_segment[list_ids][probe_idx]
                    + np.arange(len(probe_idx))
                    - lengths_to_offsets(segment_counts)[probe_idx]
                )
                query_idx = np.arange(len(batch)).repeat(
                    batch["lists"].value_lengths()
                )[probe_idx]
                keys = segments * len(batch) + query_idx
                unique_keys, counts = np.unique(keys, return_counts=True)
                segment_lists = as_lists(list_ids[probe_idx][keys.argsort()], counts)
                query_rows = batch.drop_columns("lists").take(unique_keys % len(batch))
                segment = pa.array(unique_keys // len(batch))
                yield query_rows.append_column("lists", segment_lists).append_column(
                    "segment", segment
                )

        query_schema = f"id long, vector {_vector_type(routed)}, floor double"
        return routed.select("id", "vector", "floor", "lists").mapInArrow(
            explode_segments, f"{query_schema}, lists array<long>, segment long"
        )

    def _scanned(self, routed: DataFrame, k: int, config: ScanConfig) -> DataFrame:
        """Return each query's top `k` matches per segment, salting segments with many queries."""
        segment_queries = self._visits(routed)
        geometry = self.geometry
        num_salts = ceil(count("*") / _MAX_QUERIES_PER_TASK).alias("parties")
        salt_counts = materialize(segment_queries.groupBy("segment").agg(num_salts))
        salted_queries = join_lookup(
            segment_queries, salt_counts, "segment", "inner"
        ).select(
            *segment_queries.columns, pmod(xxhash64("id"), "parties").alias("party")
        )
        replicated_vectors = join_lookup(
            self.rows, salt_counts, HotKeys.none("segment"), "inner"
        ).select(
            *self.rows.columns, explode(index_range(col("parties"))).alias("party")
        )

        def scan(queries: pa.Table, segment: pa.Table) -> pa.Table:
            return _scan_segment(queries, segment, geometry.value[0], k, config)

        cogrouped = salted_queries.groupBy("segment", "party").cogroup(
            replicated_vectors.groupBy("segment", "party")
        )
        return cogrouped.applyInArrow(scan, "query_id long, id long, score double")


def _scan_segment(
    queries: pa.Table,
    segment: pa.Table,
    rotation: np.ndarray,
    k: int,
    config: ScanConfig,
) -> pa.Table:
    """Return each query's top `k` matches in one segment.

    Vectors with more than `k` earlier duplicates are skipped, as they always lose the tie-break.
    """
    if not queries.num_rows or not segment.num_rows:
        return pa.schema(
            {"query_id": "int64", "id": "int64", "score": "float64"}
        ).empty_table()
    queries = queries.sort_by("id")
    segment = segment.sort_by([("list", "ascending"), ("id", "ascending")])
    segment = segment.filter(_count_prior_duplicates(segment["vector"]) <= k)
    probed_lists = queries["lists"].combine_chunks()
    probed_list_ids = probed_lists.flatten().to_numpy()
    query_idx = np.arange(len(probed_lists)).repeat(probed_lists.value_lengths())

    search = TopKSearch(
        Vectors.of(queries, rotation, config), queries["floor"].to_numpy(), k, config
    )
    candidates = Vectors.of(segment, rotation, config)
    list_ids = segment["list"].to_numpy()
    for start, end in find_runs(list_ids):
        search.scan(
            query_idx[probed_list_ids == list_ids[start]], candidates, range(start, end)
        )
    return search.results()


def _count_prior_duplicates(vectors: pa.ChunkedArray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    matrix = as_matrix(vectors)
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    order = row_bytes.argsort(kind="stable")
    counts = np.empty(len(order), np.int64)
    counts[order] = np.arange(len(order)) - row_bytes.searchsorted(
        row_bytes[order], sorter=order
    )
    return counts


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(candidates, "query_id", k, desc("score"), "id")
    return ranked.select("query_id", col("place").alias("rank"), "id", "score")


def _assign_to_lists(vectors: DataFrame, geometry: Broadcast) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, similarities in _with_centroid_similarities(batches, geometry):
            yield batch.append_column("list", pa.array(similarities.argmax(axis=1)))

    return vectors.mapInArrow(
        assign, f"id long, vector {_vector_type(vectors)}, list long"
    )


def _with_centroid_similarities(
    batches: Iterator[pa.RecordBatch], geometry: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with the cosine similarity of each vector to each centroid."""
    rotation, centroids = geometry.value
    for batch in _split_batches(batches):
        yield batch, normalize_and_rotate(
            as_matrix(batch["vector"]), rotation
        ) @ centroids.T


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _vector_type(vectors: DataFrame) -> str:
    return vectors.schema["vector"].dataType.simpleString()


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means. Expects unit vectors in random order."""
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_STEPS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(points), _BATCH_ROWS):
            batch = points[start : start + _BATCH_ROWS]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_used = sums.any(axis=1)
        centroids[is_used] = unit_vectors(sums[is_used])
    return centroids


def _sample(vectors: DataFrame, total_rows: int, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` of `total_rows`, in a seeded order independent of partitioning."""
    hash_fraction = pmod(xxhash64("id", lit(seed)), lit(1 << 52)) / (1 << 52)
    return (
        vectors.where(hash_fraction * total_rows < max_rows)
        .orderBy(hash_fraction, "id")
        .limit(max_rows)
    )


def _padded(vectors: DataFrame, dimensions: int) -> DataFrame:
    zeros = array_repeat(lit(0).cast("float"), dimensions - F.size("vector"))
    return vectors.select("id", concat("vector", zeros).alias("vector"))
