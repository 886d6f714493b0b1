"""Score documents with language models trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from cartmill.llm.batches import (
    filter_segments,
    slice_batches,
    use_small_batches,
    split_words,
    sum_segments,
    to_bytes,
)
from cartmill.llm.context_mixing import GramCostLookup, ModelShape, gram_costs
from cartmill.llm.corpus import valid_utf8_text
from cartmill.operators.joins import join_lookup
from cartmill.storage.scratch import materialize, materialized

_SMOOTHING = 0.1
# End-of-text marker. This byte never occurs in valid UTF-8.
_END_BYTE = 0xFF
_SLICE_BYTES = 1 << 20
# A task merges its buffered counts above this size, and flushes them if they still exceed half.
_COUNT_BUFFER_BYTES = 16 << 20
# Longer words are excluded from the broadcast vocabulary.
_COMMON_WORD_BYTES = 32


def score_documents(
    documents: DataFrame,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    common_words: int = 1 << 18,
    common_grams: int = 1 << 20,
) -> DataFrame:
    """Score every document with two models trained on all rows that are not `held_out`.

    Text is ASCII-lowercased, split into words and terminated with an end marker. Returns `doc_id`,
    `held_out`, and the context-mixing model's log10 probability `score` and `bits_per_byte`. The
    baseline is a smoothed word unigram model trained on `train_tokens` tokens: `base_score` is its
    log10 probability for the document's `n_tokens` tokens, of which `n_known` are in-vocabulary.

    The model memorizes rare contexts, so junk in the training set costs little more than prose.
    Filter on `unseen_bits_per_byte`, which uses leave-one-out counts for each byte of a training
    document. For held-out documents it equals `bits_per_byte`.

    `common_words` and `common_grams` limit how many of the most frequent words and n-grams are
    broadcast. The rest are looked up with a join, so these limits never affect the result. Null
    text is scored as just the end marker. Rows with null or duplicate IDs are all counted and
    returned. Rows where `held_out` is null are used for training.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        valid_utf8_text().alias("text"),
    )
    train_texts = texts.where(~col("held_out")).select("text")
    with use_small_batches(texts), materialized(
        _word_counts(train_texts)
    ) as vocabulary:
        train_grams = _gram_counts(train_texts, shape).withColumn("count", col("uses"))
        held_out_grams = _gram_counts(texts.where("held_out").select("text"), shape)
        costs = gram_costs(
            train_grams.union(held_out_grams.withColumn("count", lit(0))), shape
        )
        n_end_tokens = train_texts.count()
        n_words, n_distinct_words = vocabulary.agg(F.sum("count"), count("*")).first()
        short_words = vocabulary.where(octet_length("word") <= _COMMON_WORD_BYTES)
        common_vocab = _most_frequent(short_words, "count", common_words)
        scored = _score_common_terms(
            texts, shape, _most_frequent(costs, "uses", common_grams), common_vocab
        )
        # Materialize so that row IDs stay stable when tasks are retried.
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        rare_gains = materialize(_rare_word_gains(scored, vocabulary))
        rare_costs = materialize(_rare_gram_costs(scored, costs))

    n_train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct_words + (n_end_tokens > 0)
    oov_log_prob = float(
        np.log10(_SMOOTHING / (n_train_tokens + _SMOOTHING * (vocab_size + 1)))
    )
    gain = col("gain") + col("rare_gain") + float(_log_prob_gain(n_end_tokens))
    unseen_bits = when(col("held_out"), col("bits")).otherwise(col("left_out_bits"))
    combined = scored.join(rare_gains, "row", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )
    combined = combined.join(rare_costs, "row", "left").withColumns(
        {
            name: col(name) + zeroifnull(f"rare_{name}")
            for name in ("bits", "left_out_bits")
        }
    )
    return combined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("known") + col("rare_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        (col("bits") * -float(np.log10(2))).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        (unseen_bits / col("n_bytes")).alias("unseen_bits_per_byte"),
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            counts = pc.value_counts(_words(batch)[0])
            yield pa.table(
                {"key": counts.field("values"), "count": counts.field("counts")}
            )

    partial_counts = texts.mapInArrow(
        lambda batches: _pre_aggregate_counts(count_words(batches)),
        "key string, count long",
    )
    return partial_counts.groupBy(col("key").alias("word")).agg(
        F.sum("count").alias("count")
    )


def _gram_counts(texts: DataFrame, shape: ModelShape) -> DataFrame:
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for chunk in shape.grams(*_encode_texts(*_words(batch))):
                grams, counts = np.unique(chunk, return_counts=True)
                yield pa.table({"key": grams.view(np.int64), "count": counts})

    partial_counts = texts.mapInArrow(
        lambda batches: _pre_aggregate_counts(count_grams(batches)),
        "key long, count long",
    )
    return partial_counts.toDF("gram", "uses")


def _pre_aggregate_counts(
    partial_counts: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Partially aggregate a task's counts by key before the shuffle, using a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
            buffer = [merge_counts(buffer)]
            if buffer[0].nbytes > _COUNT_BUFFER_BYTES // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()
        buffer.clear()
    pa.default_memory_pool().release_unused()


def _most_frequent(df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect the top rows by `count_col`, taking only whole buckets that fit within `limit`."""
    # Log-scale bucketing produces at most a few hundred buckets.
    bucket = floor(4 * log2(count_col))
    total_rows, min_bucket = 0, float("inf")
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        if (total_rows := total_rows + size) <= limit:
            min_bucket = bucket_id
    return df.where(bucket >= min_bucket).toArrow().combine_chunks()


def _score_common_terms(
    texts: DataFrame, shape: ModelShape, costs: pa.Table, common_vocab: pa.Table
) -> DataFrame:
    """Sum each text's common n-gram `bits` and word `gain`, and emit rare terms for a join."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(common_vocab)
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(costs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost_lookup = GramCostLookup(broadcast_costs.value)
        gains = np.append(
            _log_prob_gain(broadcast_vocab.value["count"].to_numpy()), 0.0
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            words, offsets = _words(batch)
            data, byte_offsets = _encode_texts(words, offsets)
            grams = np.concatenate([*shape.grams(data, byte_offsets)])
            gram_indices = cost_lookup.places(grams)
            bits = {
                name: values[gram_indices]
                for name, values in cost_lookup.columns.items()
            }
            rare_grams = filter_segments(
                pa.array(grams.view(np.int64)), byte_offsets, gram_indices < 0
            )
            word_indices = (
                pc.index_in(words, broadcast_vocab.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(offsets) + 1,
                    "n_bytes": np.diff(byte_offsets),
                    **{
                        name: sum_segments(values, byte_offsets)
                        for name, values in bits.items()
                    },
                    "known": sum_segments(word_indices >= 0, offsets),
                    "gain": sum_segments(gains[word_indices], offsets),
                    "rare": filter_segments(words, offsets, word_indices < 0),
                    "rare_grams": rare_grams,
                }
            )

    return texts.mapInArrow(
        score_batches,
        "doc_id long, held_out boolean, n_tokens long, n_bytes long, bits double, "
        "left_out_bits double, known long, gain double, rare array<string>, "
        "rare_grams array<long>",
    )


def _rare_word_gains(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    words = scored.select("row", explode("rare").alias("word"))
    gain = log10(1 + col("count") / _SMOOTHING)
    return (
        join_lookup(words, vocabulary, "word", "inner")
        .groupBy("row")
        .agg(count("*").alias("rare_known"), F.sum(gain).alias("rare_gain"))
    )


def _rare_gram_costs(scored: DataFrame, costs: DataFrame) -> DataFrame:
    grams = scored.select("row", explode("rare_grams").alias("gram"))
    sums = (F.sum(name).alias(f"rare_{name}") for name in ("bits", "left_out_bits"))
    return join_lookup(grams, costs, "gram", "inner").groupBy("row").agg(*sums)


def _log_prob_gain(counts: np.ndarray | int) -> np.ndarray:
    """Return a token's log10 probability gain over an out-of-vocabulary token."""
    return np.log10(1 + counts / _SMOOTHING)


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(batch["text"]))


def _encode_texts(
    words: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as space-separated words plus the end marker; return bytes and offsets."""
    data, byte_offsets = to_bytes(
        pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")
    )
    return np.insert(data, byte_offsets[1:], _END_BYTE), byte_offsets + np.arange(
        len(byte_offsets)
    )
