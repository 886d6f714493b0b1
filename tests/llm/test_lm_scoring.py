import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cartmill.llm import jobs
from cartmill.llm.context_mixing import GramCostLookup, ModelShape, gram_costs
from cartmill.llm.lm_scoring import score_documents
from tests.compare import records
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_documents_with_invalid_ids,
    make_document,
    create_documents_df,
    make_documents,
    read_documents,
    with_clashing_columns,
    split_words,
)

EVERY_TENTH_DOC_FILTER = "doc_id % 10 = 0"


@pytest.fixture(scope="module")
def small_corpus(data_dir):
    return read_documents(data_dir / "sf0.001")


def test_unigram_scores_match_reference_implementation(spark, corpus):
    tokens = {
        d["doc_id"]: [*split_words(ascii_lower(d["text"])), None]
        for d in read_documents(corpus)
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    results = collect_by_id(jobs.language_model_scores(spark, corpus))

    assert results.keys() == tokens.keys()
    assert all(
        row["train_tokens"] == counts.total() for row in list(results.values())[:5]
    )
    for doc_id, doc_tokens in tokens.items():
        row = results[doc_id]
        assert row["held_out"] == (doc_id in held_out)
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row["score"] < 0


def test_next_byte_probabilities_sum_to_one_in_cost_table_and_lookup(spark):
    shape = ModelShape()
    data = np.frombuffer(b"the cat sat on the mat " * 40, np.uint8)
    (grams,) = shape.grams(data, np.array([0, len(data)]))
    contexts = (b"e ca", b"\x00\x00\x00\x00", b"qqqq", b"e ca")
    query_grams = [
        np.arange(256, dtype=np.uint64) + (int.from_bytes(context) << 8)
        for context in contexts
    ]
    counts = [(int(gram), 1, 1) for gram in grams] + [
        (int(gram), 0, 1) for gram in np.ravel(query_grams)
    ]
    counts_df = spark.createDataFrame(counts, "gram long, count long, uses long")
    costs = gram_costs(counts_df, shape).toArrow()
    bits_by_gram = {row["gram"]: row["bits"] for row in costs.to_pylist()}
    lookup = GramCostLookup(costs)
    for continuations in query_grams:
        bits = np.array([bits_by_gram[int(gram)] for gram in continuations])
        probabilities = 2**-bits
        assert probabilities.sum() == pytest.approx(1)
        assert lookup.columns["bits"][lookup.places(continuations)] == pytest.approx(
            bits
        )
    assert probabilities[ord("t")] > 0.95


def test_context_counts_do_not_collide(spark, as_if_large):
    # Synthetic documents of random characters.
    rng = random.Random(0)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=5000)) for _ in range(20)]

    def get_bit_prefixes(text):
        data = bytes(4) + text.encode() + b"\xff"
        grams = (
            int.from_bytes(data[start : start + 5]) for start in range(len(data) - 4)
        )
        return [(shift, gram >> shift) for gram in grams for shift in range(8)]

    counts = Counter(
        prefix
        for n, text in enumerate(texts)
        if n % 10
        for prefix in get_bit_prefixes(text)
    )
    documents_df = create_documents_df(spark, make_documents(texts))
    shape = ModelShape(orders=(4,), passes=0)
    results = collect_by_id(
        score_documents(documents_df, expr(EVERY_TENTH_DOC_FILTER), shape)
    )
    for n, text in enumerate(texts):
        bit_counts = (
            (counts[shift, bits], counts[shift, bits ^ 1])
            for shift, bits in get_bit_prefixes(text)
        )
        expected = sum(
            math.log10((n_same + 0.2) / (n_same + n_flipped + 0.4))
            for n_same, n_flipped in bit_counts
        )
        assert results[n]["score"] == pytest.approx(expected, rel=1e-6)


def test_ngrams_cross_chunk_boundaries_but_not_document_boundaries(monkeypatch):
    monkeypatch.setattr("cartmill.llm.context_mixing._STRETCH_BYTES", 2)
    texts = np.frombuffer(b"abcde", np.uint8), np.array([0, 1, 5])
    grams = np.concatenate([*ModelShape(orders=(2,)).grams(*texts)])
    assert grams.tolist() == [
        int.from_bytes(gram) for gram in (b"a", b"b", b"bc", b"bcd", b"cde")
    ]


def test_training_reduces_held_out_loss_and_scrambled_text_has_higher_loss(
    spark, small_corpus
):
    # Build a synthetic document by shuffling the characters of an existing one.
    chars = list(max((document["text"] for document in small_corpus), key=len))
    random.Random(0).shuffle(chars)
    documents_df = create_documents_df(
        spark, [*small_corpus, make_document(-10, "".join(chars))]
    )

    def compute_bits_per_byte(shape):
        results = collect_by_id(
            score_documents(documents_df, expr(EVERY_TENTH_DOC_FILTER), shape).where(
                "held_out"
            )
        )
        scrambled_bpb = results.pop(-10)["bits_per_byte"]
        return (
            np.median([row["bits_per_byte"] for row in results.values()]),
            scrambled_bpb,
        )

    trained_bpb, scrambled_bpb = compute_bits_per_byte(ModelShape())
    assert trained_bpb < 3 < 6 < scrambled_bpb
    assert (
        trained_bpb < 0.97 * compute_bits_per_byte(replace(ModelShape(), passes=0))[0]
    )


def test_noise_is_an_outlier_even_when_in_training_set(spark, small_corpus):
    # Synthetic documents of random characters.
    rng = random.Random(0)
    noise_documents = [
        make_document(-n, "".join(rng.choices(string.printable, k=1500)))
        for n in (9, 10)
    ]
    results = collect_by_id(
        score_documents(
            create_documents_df(spark, small_corpus + noise_documents),
            expr(EVERY_TENTH_DOC_FILTER),
        )
    )
    unseen_bpb = {
        doc_id: row["unseen_bits_per_byte"] for doc_id, row in results.items()
    }
    assert unseen_bpb[-10] == results[-10]["bits_per_byte"]
    assert unseen_bpb[-9] == pytest.approx(unseen_bpb[-10], rel=0.05)
    assert np.median([*unseen_bpb.values()]) < 3 < 6 < unseen_bpb[-9]


def test_scores_are_independent_of_held_out_texts_partitioning_and_broadcast_size(
    spark, small_corpus
):
    baseline = collect_by_id(
        score_documents(
            create_documents_df(spark, small_corpus, 1), expr(EVERY_TENTH_DOC_FILTER)
        )
    )
    extended_df = create_documents_df(
        spark, [*small_corpus, make_document(-10, "the other " * 5000)], 5
    )
    results = collect_by_id(
        score_documents(
            extended_df, expr(EVERY_TENTH_DOC_FILTER), common_words=50, common_grams=500
        )
    )
    for doc_id, row in baseline.items():
        assert results[doc_id] == pytest.approx(row, rel=1e-6)


@pytest.mark.parametrize(
    ("held_out", "train_tokens"), [("doc_id = 6", 7 * 31), ("true", 0)]
)
def test_scores_invalid_id_rows_even_with_empty_training_set(
    spark, held_out, train_tokens
):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_documents_with_invalid_ids())
    )
    results = records(score_documents(documents_df, expr(held_out), common_words=0))
    assert [(row["n_tokens"], row["train_tokens"]) for row in results] == [
        (31, train_tokens)
    ] * 8
    assert sum(row["n_known"] for row in results) == train_tokens + (train_tokens > 0)
