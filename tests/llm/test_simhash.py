import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_digest

from cartmill.llm import jobs
from cartmill.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_documents_with_invalid_ids,
    create_documents_df,
    make_documents,
    generate_text,
    read_documents,
    with_clashing_columns,
    split_words,
)


def compute_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    digests = b"".join(xxh64_digest(shingle.encode(), seed=42) for shingle in shingles)
    bit_counts = (
        np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(shingles)).tobytes())


def is_within_hamming_distance(a, b, distance=2):
    return ((a ^ b) % 2**64).bit_count() <= distance


def brute_force_clusters(documents):
    fingerprints = {doc["doc_id"]: compute_simhash(doc["text"]) for doc in documents}
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if is_within_hamming_distance(fingerprints[a], fingerprints[b]):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(clusters[doc_id]))
        for doc_id in fingerprints
    ]


def test_fingerprints_and_clusters_match_brute_force(spark, corpus):
    assert_rows_equal(
        jobs.simhash_groups(spark, corpus), brute_force_clusters(read_documents(corpus))
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 4), (2, 1000), (1, 8), (3, 64), (0, 8)]
)
def test_skewed_buckets_yield_each_pair_exactly_once(spark, distance, bucket_size):
    rng, fingerprints = random.Random(0), set()
    for variable_bits in ([0, 5, 10, 15, 20, 25, 30, 35], range(56, 64), range(64)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randrange(5))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert_rows_equal(close_pairs(fingerprints_df, distance, bucket_size), expected)


def test_keeps_one_document_per_transitive_cluster(spark):
    words = split_words(generate_text(0, 3300))
    documents = make_documents(
        " ".join(words[start : start + 3000]) for start in range(0, 300, 3)
    )
    expected = brute_force_clusters(documents)
    representatives = {
        doc_id: int(value, 16)
        for doc_id, value, cluster_id in expected
        if doc_id == cluster_id
    }
    assert any(
        not is_within_hamming_distance(int(value, 16), representatives[cluster_id])
        for _, value, cluster_id in expected
    )
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, documents))
    assert collect_by_id(deduplicated_df) == {
        doc_id: documents[doc_id] for doc_id in representatives
    }


def test_clusters_and_deduplicates_rows_with_null_or_duplicate_ids(spark):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_documents_with_invalid_ids())
    )
    assignment_counts = Counter(
        rows(near_duplicate_groups(documents_df).select("doc_id", "component_id"))
    )
    assert assignment_counts == {
        (5, 5): 3,
        (None, None): 2,
        (None, 0): 1,
        (0, 0): 1,
        (6, 6): 1,
    }

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(5, 1), (5, 2), (None, 3), (0, 4), (6, 5)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(doc_id, generate_text(seed, 30)) for doc_id, seed in expected],
    )
