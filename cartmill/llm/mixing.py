"""Sample sources according to mixture weights, with a cap on the epochs per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartmill.llm.corpus import restore_columns, stash_columns, valid_utf8_text
from cartmill.llm.expressions import count_words, index_range
from cartmill.operators.joins import join_lookup
from cartmill.operators.ordered import OrderedRows, sort_and_number
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import materialize, materialized


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words.

    The result is materialized so that the text is read only once. Null text has size 0.
    """
    return materialize(
        documents.select(
            "doc_id", "source", count_words(valid_utf8_text()).alias("size")
        )
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    numbered = sort_and_number(sources, "number", col("source").asc_nulls_last())
    index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in weights])[index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    max_epochs: float = 3,
    total_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Allocate `total_share` of all words to sources by weight, returning one row per source.

    Each `target` is capped at `max_epochs` times the `source_size`, and the excess is redistributed
    to the other sources by weight. A target is met by `epochs` full passes plus a partial pass that
    samples documents in seeded hash order up to the `last_draw` threshold. The sampled size is
    therefore within half a document of the target.

    Null is treated as a regular source. Sources with no positive weight or no words get a target of
    zero. If every source is capped, the mix is smaller than requested.
    """
    doc_sizes = sizes.select(_source_key().alias("key"), "doc_id", "size")
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "key", "left").withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    with materialized(sources) as source_stats:
        target = least(
            "cap", col("weight") * _words_per_unit_weight(source_stats, total_share)
        )
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        targets = source_stats.select(
            "key", "source_size", target.alias("target"), epochs.alias("epochs")
        )
        plan = targets.join(
            _sampling_thresholds(doc_sizes, targets, seed), "key", "left"
        )
        return materialize(plan.withColumn("seed", lit(seed)))


def count_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    Requires only `doc_id` and `source`. Rows with the same source and id, including null ids, are
    sampled together. Other columns are preserved unless an output column has the same name.
    """
    return restore_columns(
        _with_copy_counts(documents, plan), documents, "source_size", "target", "copies"
    )


def sample_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row unchanged, repeated the number of times given by `count_copies`."""
    repeated = _with_copy_counts(documents, plan).withColumn(
        "copy", explode(index_range(col("copies")))
    )
    return restore_columns(repeated, documents)


def _words_per_unit_weight(sources: DataFrame, total_share: float) -> float:
    """Compute words per unit of weight by water-filling, until no more sources reach their cap."""
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * rate > col("cap")
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return rate
        rate = (total_share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Return each source's highest hash whose document is over half within the partial epoch."""
    sizes_by_hash = doc_sizes.groupBy(
        "key", _sampling_hash(lit(seed)).alias("draw")
    ).agg(F.sum("size").alias("size"))
    running_totals = (
        OrderedRows.of(sizes_by_hash, "draw", "key")
        .running_sum(reached=col("size"))
        .rows
    )
    remaining_words = col("target") - col("epochs") * col("source_size")
    return (
        join_lookup(running_totals, targets, HotKeys(doc_sizes, "key"), "inner")
        .where(col("reached") - col("size") / 2 < remaining_words)
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_docs = stash_columns(documents, key=_source_key(), doc_id=col("doc_id"))
    extra_copy = when(_sampling_hash(col("seed")) <= col("last_draw"), 1).otherwise(0)
    return join_lookup(keyed_docs, plan, "key").withColumn(
        "copies", (coalesce("epochs", lit(0)) + extra_copy).cast("int")
    )


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed, col("doc_id").cast("long"))


def _source_key() -> Column:
    """Build a null-safe join key by wrapping `source` in a struct."""
    return struct(col("source").cast("string").alias("source"))
