import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartmill.llm import jobs
from cartmill.llm.packing import assemble_sequences, pack_pieces
from cartmill.llm.packing_plan import (
    best_fit_decreasing,
    max_price_patterns,
    sequence_count_lower_bound,
    plan_sequences,
)
from cartmill.llm.tokens import tokenize_and_chunk, default_tokenizer_file
from cartmill.session import session_settings
from tests.compare import records
from tests.llm.corpus import (
    make_documents_with_invalid_ids,
    create_documents_df,
    make_documents,
    read_documents,
    with_clashing_columns,
)


def encode_texts(texts, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that none has a gap or exceeds capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def test_pieces_match_tokenizer_output_and_packing_is_near_optimal(spark, corpus):
    documents, expected = read_documents(corpus), []
    for document, token_ids in zip(
        documents, encode_texts(d["text"] for d in documents)
    ):
        ends = sorted(range(len(token_ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            expected.append((document["doc_id"], piece, start, end - start, checksum))

    pieces = records(jobs.sequence_packing(spark, corpus))

    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    lower_bound = sequence_count_lower_bound(
        Counter(piece["length"] for piece in pieces), 1024
    )
    assert count_sequences(pieces, 1024) <= lower_bound + 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_for_arbitrary_whitespace(spark, name):
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "a",
        "the",
    ]
    fragments += [
        "'s",
        "'",
        "1",
        "!",
        "é",
        "\u2014",
        "\u3042",
        "\U0001f600",
        "<|endoftext|>",
        "\x7f",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer_file = str(Path(default_tokenizer_file()).with_name(name))

    pieces = records(
        tokenize_and_chunk(
            create_documents_df(spark, make_documents(texts)), tokenizer_file, 1024, 2
        ).orderBy("doc_id")
    )

    assert [np.frombuffer(p["ids"], "<u4").tolist() for p in pieces] == encode_texts(
        texts, tokenizer_file
    )


def test_duplicate_rows_round_trip_through_packing(spark, any_size):
    documents = make_documents_with_invalid_ids()
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, documents), default_tokenizer_file(), 250, 2
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 250)
    assert count_sequences(records(packed_df), 250) == 4

    unpacked = [
        (doc_id, tuple(token_ids))
        for row in records(assemble_sequences(packed_df))
        for doc_id, token_ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
        )
    ]
    token_ids = map(tuple, encode_texts(d["text"] for d in documents))
    assert Counter(unpacked) == Counter(
        zip((d["doc_id"] for d in documents), token_ids)
    )


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    pieces_df = spark.range(900).selectExpr(
        "id DIV 3 AS doc_id", "0 AS piece", "2 AS length"
    )
    packed = records(pack_pieces(pieces_df, 8))
    assert count_sequences(packed, 8) == 225
    assert len({(piece["doc_id"], piece["sequence_id"]) for piece in packed}) == 900


def test_piece_numbering_spreads_skewed_doc_id_across_tasks(spark, as_if_large):
    pieces_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece", "4 AS length"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        packed = records(
            pack_pieces(pieces_df, 8).selectExpr("*", "spark_partition_id() AS task")
        )
    assert count_sequences(packed, 8) == 15_000
    assert max(Counter(piece["task"] for piece in packed).values()) < 3000


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_covers_length_histogram_exactly(histogram):
    planned_counts = Counter()
    for pattern, num_sequences in plan_sequences(histogram, 40).items():
        assert sum(length * count for length, count in pattern) <= 40
        planned_counts.update(
            {length: count * num_sequences for length, count in pattern}
        )
    assert planned_counts == histogram


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = {516: 6000, 264: 6000, 260: 6000, 248: 12000}
    demand = np.bincount(list(histogram), list(histogram.values()), 1025).astype(int)
    assert best_fit_decreasing(demand, Counter()).total() == 11000
    assert plan_sequences(histogram, 1024).total() == 9000


def test_hard_to_pack_lengths_stay_within_one_percent_of_lower_bound():
    histogram = Counter(np.random.default_rng(0).integers(200, 520, 100_000).tolist())
    assert plan_sequences(histogram, 1024).total() < 1.01 * sequence_count_lower_bound(
        histogram, 1024
    )


def test_pricing_fills_capacity_with_highest_priced_available_pieces():
    prices, demand = np.zeros(11), np.zeros(11, int)
    prices[[2, 3, 7]], demand[[2, 3, 7]] = [0.3, 0.35, 0.1], [2, 9, 1]
    assert max_price_patterns(prices, demand)[1:] == [
        ((3, 2), (2, 2)),
        ((7, 1), (3, 1)),
    ]
