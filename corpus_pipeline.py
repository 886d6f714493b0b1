"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve their input columns, recomputing `n_chars` when they modify the text. Extra columns
pass through regardless of name, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cartmill.llm import jobs, mixing
from cartmill.llm.corpus import restore_columns, read_documents, stash_columns
from cartmill.llm.packing import pack_pieces
from cartmill.llm.quality import apply_quality_rules
from cartmill.llm.secret_scan import redact_secrets
from cartmill.llm.simhash import drop_near_duplicates
from cartmill.llm.tokens import tokenize_and_chunk, default_tokenizer_file
from cartmill.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null or empty text counts as too short. Duplicate rows and null ids get no special handling.
    """
    flagged_df = apply_quality_rules(_prepare_operator_input(docs))
    return _restore_document_columns(flagged_df.where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and duplicate rows are reduced to one. Null and empty texts form one group.
    """
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials. No rows are dropped; null text becomes empty."""
    return _restore_document_columns(
        redact_secrets(_prepare_operator_input(docs)), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id, to match the source weights.

    A null source sorts last, null text has zero words, and duplicate rows are sampled together.
    """
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, jobs.SOURCE_WEIGHTS)
    return mixing.sample_mix(
        docs, mixing.plan_mix(sizes, weights, max_epochs=jobs.MAX_EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token ids and sequence positions.

    Duplicate rows are packed independently. Null or empty text yields only the end-of-document id.
    """
    chunks = tokenize_and_chunk(
        docs, default_tokenizer_file(), jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet`, storing what each one hands to the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _prepare_operator_input(docs: DataFrame) -> DataFrame:
    """Select an operator's input columns, stashing the originals to avoid name collisions."""
    return stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )


def _restore_document_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    overrides = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(result_df, docs, "text", **overrides)
