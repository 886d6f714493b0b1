"""Per-task inverted list search using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the squared distance over the first d of D dimensions estimates d / D of
the full distance. Dimensions are therefore read one block at a time, and a candidate is pruned once
a hypothesis test indicates that it is farther away than the query's current k-th neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartmill.llm.batches import lengths_to_offsets

# Allows for single-precision rounding error in distances, so that it never causes ties to be pruned.
_TOLERANCE = 1e-5
_SEEDS_PER_NEIGHBOUR = 4
_CANDIDATES_PER_TILE = 1024
_ELEMENTS_PER_TILE = 1 << 22


@dataclass(frozen=True)
class ScanConfig:
    # Number of dimensions read between consecutive pruning tests.
    block_dimensions: int = 16
    # Test margin. The probability of pruning a true neighbour decays as exp(-c * margin ** 2).
    margin: float = 2.1


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    originals: np.ndarray
    # The rotated unit vectors, as one contiguous matrix for each block of dimensions.
    blocks: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, rotation: np.ndarray, config: ScanConfig) -> Vectors:
        originals = as_matrix(table["vector"])
        block_size = config.block_dimensions
        rotated = normalize_and_rotate(originals, rotation)
        blocks = [
            rotated[:, i : i + block_size].copy()
            for i in range(0, len(rotation), block_size)
        ]
        return cls(table["id"].to_numpy(), _rescale(originals), blocks)


class TopKSearch:
    """Tracks the top `count` candidates per query and the number of dimensions read."""

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, count: int, config: ScanConfig
    ):
        """`min_scores` holds, per query, a cosine similarity that `count` candidates elsewhere reach."""
        self._queries = queries
        self._floors = min_scores
        self._count = count
        self._rules = config
        self._scores = np.full((len(min_scores), count), -np.inf)
        self._ids = np.zeros((len(min_scores), count), np.int64)
        self.dimensions_read = 0

    def scan(
        self, query_indices: np.ndarray, candidates: Vectors, list_range: range
    ) -> None:
        """Search the candidates of one inverted list for the queries at `query_indices`."""
        for offset in range(0, len(list_range), _CANDIDATES_PER_TILE):
            columns = np.array(list_range[offset : offset + _CANDIDATES_PER_TILE])
            step = max(
                1, _ELEMENTS_PER_TILE // (len(columns) * candidates.originals.shape[1])
            )
            for start in range(0, len(query_indices), step):
                self._scan_tile(
                    query_indices[start : start + step], candidates, columns
                )

    def results(self) -> pa.Table:
        query_idx, rank_idx = np.nonzero(np.isfinite(self._scores))
        return pa.table(
            {
                "query_id": self._queries.ids[query_idx],
                "id": self._ids[query_idx, rank_idx],
                "score": self._scores[query_idx, rank_idx],
            }
        )

    def _scan_tile(
        self, rows: np.ndarray, candidates: Vectors, columns: np.ndarray
    ) -> None:
        query_block = self._queries.blocks[0][rows]
        candidate_block = candidates.blocks[0][columns]
        partial_dists = (
            _squared_norms(query_block)[:, None]
            + _squared_norms(candidate_block)
            - 2 * query_block @ candidate_block.T
        )
        partial_dists[self._queries.ids[rows, None] == candidates.ids[columns]] = np.inf
        dims_read = query_block.shape[1]
        total_dims = candidates.originals.shape[1]
        self.dimensions_read += partial_dists.size * dims_read

        # Seed the search radius of queries that have none from their nearest candidates so far.
        unseeded = np.flatnonzero(np.isinf(self._radii(rows)))
        num_seeds = _SEEDS_PER_NEIGHBOUR * self._count
        seed_columns = partial_dists[unseeded].argsort(axis=1, kind="stable")[
            :, :num_seeds
        ]
        row = unseeded.repeat(seed_columns.shape[1])
        column = seed_columns.ravel()
        not_self = np.isfinite(partial_dists[row, column])
        self._admit(rows[row[not_self]], candidates, columns[column[not_self]])
        partial_dists[row, column] = np.inf

        radii = self._radii(rows)
        row, column = np.nonzero(
            partial_dists < self._limits(radii, dims_read, total_dims)[:, None]
        )
        distances = partial_dists[row, column]
        for query_block, candidate_block in zip(
            self._queries.blocks[1:], candidates.blocks[1:]
        ):
            distances += _squared_norms(
                query_block[rows[row]] - candidate_block[columns[column]]
            )
            dims_read += query_block.shape[1]
            self.dimensions_read += len(row) * query_block.shape[1]
            within_limit = distances < self._limits(radii, dims_read, total_dims)[row]
            row = row[within_limit]
            column = column[within_limit]
            distances = distances[within_limit]
        self._admit(rows[row], candidates, columns[column])

    def _radii(self, rows: np.ndarray) -> np.ndarray:
        """Return each query's search radius, as a squared distance between unit vectors."""
        return 2 - 2 * np.maximum(self._floors[rows], self._scores[rows, -1])

    def _limits(self, radii: np.ndarray, dims_read: int, total_dims: int) -> np.ndarray:
        """Return the partial distances at which a candidate is pruned as outside the radius."""
        scale = (
            dims_read / total_dims * (1 + self._rules.margin / np.sqrt(dims_read)) ** 2
        )
        return radii * min(scale, 1) + _TOLERANCE

    def _admit(
        self, rows: np.ndarray, candidates: Vectors, columns: np.ndarray
    ) -> None:
        """Score pairs exactly and update each query's top k, breaking ties by the smaller id."""
        scores = _cosine_similarities(
            self._queries.originals[rows], candidates.originals[columns]
        )
        updated_rows, pair_counts = np.unique(rows, return_counts=True)
        query_indices = np.concatenate([rows, updated_rows.repeat(self._count)])
        scores = np.concatenate([scores, self._scores[updated_rows].ravel()])
        ids = np.concatenate([candidates.ids[columns], self._ids[updated_rows].ravel()])
        offsets = lengths_to_offsets(pair_counts + self._count)[:-1]
        top_k = np.lexsort((ids, -scores, query_indices))[
            offsets[:, None] + np.arange(self._count)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten()
        .to_numpy()
        .reshape(len(combined), -1)
        .astype(np.float64, copy=False)
    )


def normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (unit_vectors(vectors) @ rotation).astype(np.float32)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.sqrt(_squared_norms(scaled))[:, None]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row-wise, so equal vectors score the same in any tile or task."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring; cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
