import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartmill.llm import jobs
from cartmill.llm.neighbours import VectorIndex, filter_valid_vectors
from cartmill.llm.vector_scan import ScanConfig, TopKSearch, Vectors, unit_vectors
from tests.compare import rows
from tests.llm.corpus import with_clashing_columns


def table(vectors):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return pa.table(
        [[pair[column_index] for pair in vectors] for column_index in (0, 1)],
        schema=schema,
    )


def run_neighbour_search(spark, source_dir, vectors):
    pq.write_table(table(vectors), source_dir / "embeddings.parquet")
    return sorted(rows(jobs.nearest_neighbours(spark, str(source_dir))))


def compute_recall(results, matrix, queries):
    """Return recall@5 against brute-force search. Vector IDs are row indices into the matrix."""
    similarities = unit_vectors(matrix)[queries] @ unit_vectors(matrix).T
    hits = 0
    for query, exact_scores in zip(queries, similarities):
        exact_scores[query] = -np.inf
        neighbours = [
            (vec_id, score)
            for query_id, *_, vec_id, score in results
            if query_id == query
        ]
        assert len(neighbours) == 5
        assert [score for _, score in neighbours] == pytest.approx(
            [exact_scores[n] for n, _ in neighbours]
        )
        hits += sum(
            score >= np.sort(exact_scores)[-5] - 1e-12 for _, score in neighbours
        )
    return hits / (5 * len(queries))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, data_dir, size):
    embeddings = pq.read_table(data_dir / size / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    results = rows(jobs.nearest_neighbours(spark, str(data_dir / size)))
    assert compute_recall(results, matrix, range(0, len(matrix), 50)) >= 0.93


def test_splits_skewed_inverted_list_and_breaks_ties_by_smallest_id(spark, any_size):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 48)).repeat(60, axis=0) + 0.3 * rng.normal(
        size=(2400, 48)
    )
    matrix[::3] = matrix[0]
    embeddings_df = spark.createDataFrame(table(list(enumerate(matrix.tolist()))))
    vectors_df = filter_valid_vectors(
        with_clashing_columns(embeddings_df), "vec_id", "embedding"
    )
    index = VectorIndex.build(vectors_df, segment_rows=200)
    queries_df = vectors_df.where("id % 20 = 0")

    probes = index.probes_for(queries_df, 5, trial_queries=40)
    results = sorted(rows(index.search(queries_df, 5, probes)))

    assert (
        max(row["count"] for row in index.rows.groupBy("segment").count().collect())
        < 300
    )
    assert probes < len(index.sizes) / 4
    assert compute_recall(results, matrix, range(0, 2400, 20)) >= 0.9
    assert [vec_id for query, _, vec_id, _ in results if query == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.0, 1e-300]),
        (2, [1e300]),
        (3, [-3.0, 4.0]),
    ]
    vectors += [
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    assert run_neighbour_search(spark, tmp_path, vectors) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, 0.0),
        (0, 3, 3, -0.6),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, tmp_path, vectors):
    assert run_neighbour_search(spark, tmp_path, vectors) == []


def test_hypothesis_test_pruning_skips_most_dimensions_with_high_recall():
    rng = np.random.default_rng(0)
    matrix = unit_vectors(rng.normal(size=(4000, 12)) @ rng.normal(size=(12, 256)))
    embeddings = pa.table({"id": range(4000), "vector": matrix.tolist()})
    layout = np.eye(256), ScanConfig()

    search = TopKSearch(
        Vectors.of(embeddings[:50], *layout), np.full(50, -np.inf), 5, ScanConfig()
    )
    search.scan(np.arange(50), Vectors.of(embeddings, *layout), range(4000))

    assert search.dimensions_read < 0.15 * 50 * matrix.size
    assert compute_recall(rows(search.results()), matrix, range(50)) >= 0.98
