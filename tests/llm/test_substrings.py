import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from cartmill.llm.count_min import ShardedSketch
from cartmill.llm.substrings import assign_blocks, remove_repeated_passages
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents_with_invalid_ids,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force_deduplicate(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


@pytest.mark.parametrize("counters_per_byte", [0.001, 1, 3000])
def test_blockwise_deduplication_matches_brute_force_at_any_sketch_size(
    spark, counters_per_byte
):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcAB", k=rng.randrange(40))) for _ in range(300)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, make_documents(texts)),
        6,
        counters_per_byte=counters_per_byte,
        block_bytes=300,
    )
    assert_rows_equal(result_df, brute_force_deduplicate(texts, 6))


@pytest.mark.parametrize("block_bytes", [50, 10**6])
def test_removes_text_of_duplicate_rows_and_orders_null_ids_last(spark, block_bytes):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_documents_with_invalid_ids())
    )
    result_df = remove_repeated_passages(documents_df, block_bytes=block_bytes)
    expected = [
        (0, 0),
        (5, 0),
        (5, 0),
        (5, 30),
        (6, 0),
        (None, 0),
        (None, 30),
        (None, 30),
    ]
    assert Counter(rows(result_df.select("doc_id", "n_removed"))) == Counter(expected)


@pytest.mark.parametrize("hot_id", [None, -1])
def test_heavily_duplicated_row_does_not_skew_blocks(spark, hot_id):
    duplicates = [make_document(hot_id, generate_text("hot", 20))] * 1000
    documents_df = create_documents_df(
        spark, make_documents(generate_text(n, 20) for n in range(2000)) + duplicates
    )
    assigned_df, _ = assign_blocks(documents_df, block_bytes=15_000)
    assert max(size for _, size in rows(assigned_df.groupBy("block").count())) < 150
    result_df = remove_repeated_passages(documents_df, block_bytes=15_000).where(
        "n_removed > 0"
    )
    assert_rows_equal(result_df, [(hot_id, 20, 20, "")] * 999)


@pytest.mark.parametrize("max_fan_out", [2, 4, 100])
def test_merged_sketch_has_no_false_negatives_and_few_false_positives(
    spark, max_fan_out
):
    hashes = np.random.default_rng(0).integers(0, 2**63, (7, 5000)).astype(np.uint64)
    hashes[1:, :100], hashes[2, 100:400], hashes[6, -50:] = (
        hashes[0, :100],
        7,
        hashes[1, -50:],
    )
    sketch = ShardedSketch(blocks=7, width=8 * hashes.size, max_fan_out=max_fan_out)

    partial_sketches = pa.concat_tables(
        sketch.parts(block, block_hashes) for block, block_hashes in enumerate(hashes)
    )
    assert len(partial_sketches) <= 7 * max_fan_out
    merged = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    merged_by_block = [merged.filter(pc.field("sender") == block) for block in range(7)]
    is_candidate = np.stack(list(map(sketch.may_repeat, hashes, merged_by_block)))

    values, counts = np.unique(hashes, return_counts=True)
    is_duplicate = np.isin(hashes, values[counts > 1])
    assert is_candidate[is_duplicate].all()
    assert is_candidate[~is_duplicate].mean() < 0.02
