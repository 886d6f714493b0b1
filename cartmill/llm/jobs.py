"""Jobs that run each corpus operator on its full input table with production settings.

Each job returns a compact report, with counts and digests in place of text, spans and token IDs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cartmill.llm import mixing
from cartmill.llm.corpus import read_documents, read_embeddings
from cartmill.llm.licenses import scan_licenses
from cartmill.llm.lm_scoring import score_documents
from cartmill.llm.neighbours import VectorIndex, filter_valid_vectors
from cartmill.llm.packing import pack_pieces
from cartmill.llm.pii import IDENTIFIERS, sanitise
from cartmill.llm.quality import METRICS, apply_quality_rules
from cartmill.llm.secret_scan import SECRET_PATTERNS, redact_secrets
from cartmill.llm.simhash import near_duplicate_groups
from cartmill.llm.spans import count_spans_of_kind, format_spans
from cartmill.llm.substrings import remove_repeated_passages
from cartmill.llm.tokens import tokenize_and_chunk, default_tokenizer_file

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PASSAGE_WORDS = 20
# Sampling rates (1 in N) for held-out documents and query vectors.
HELD_OUT_EVERY = 10
QUERY_EVERY = 50
NEIGHBOURS = 5
# Phrases that suggest a document's license terms, mapped to their labels.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def sequence_packing(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each chunk's position and checksum."""
    documents = read_documents(spark, source_dir)
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    chunks = tokenize_and_chunk(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and report the sampled word count per document."""
    sizes = mixing.document_sizes(read_documents(spark, source_dir))
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    copy_counts = mixing.count_copies(
        sizes, mixing.plan_mix(sizes, weights, max_epochs=MAX_EPOCHS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: emails, IPs, card and phone numbers, and terms that reveal them."""
    documents = read_documents(spark, source_dir).select("doc_id", "text")
    return _span_report(sanitise(documents), IDENTIFIERS)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with language models trained on a 90% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_EVERY == 0
    return score_documents(read_documents(spark, source_dir), held_out)


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first; report removed word counts and digests."""
    deduped = remove_repeated_passages(read_documents(spark, source_dir), PASSAGE_WORDS)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's credentials, by kind if in plaintext and otherwise as `encoded`."""

    def relabel_span(span: Column) -> Column:
        kind = when(size(span["encodings"]) == 0, span["kind"]).otherwise("encoded")
        return span.withField("kind", kind).dropFields("encodings")

    scanned = redact_secrets(read_documents(spark, source_dir))
    spans = array_distinct(transform("spans", relabel_span))
    return _span_report(scanned.withColumn("spans", spans), SECRET_PATTERNS)


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding."""
    vectors = filter_valid_vectors(
        read_embeddings(spark, source_dir), "vec_id", "embedding"
    )
    index = VectorIndex.build(vectors)
    queries = index.rows.where(col("id") % QUERY_EVERY == 0).select("id", "vector")
    neighbours = index.search(
        queries, NEIGHBOURS, index.probes_for(queries, NEIGHBOURS)
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute document metrics, and apply quality rules after removing per-source boilerplate."""
    evaluated = apply_quality_rules(read_documents(spark, source_dir))
    return evaluated.select(
        "doc_id", *METRICS, "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, source_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label documents with the licenses they mention or quote; `score` is the best match score."""
    scanned = scan_licenses(read_documents(spark, source_dir), LICENSE_PHRASES)
    return scanned.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        _list_labels(col("mentions.label")).alias("base_labels"),
        _list_labels(concat("mentions.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _span_report(scanned: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Report counts and a digest for the regex-detected `kinds`, plus the full list of spans."""
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans_of_kind(col("base"), kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _list_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
