"""Corpus table readers and helpers for passing input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, make_valid_utf8, xxhash64

from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.folders import Folder

# Identifies rows even with null or duplicate ids. Rows with the same key get the same result.
ROW_KEY = ("row_id", "row_digest")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """`documents.parquet`: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet((Folder(spark, source_dir) / "documents.parquet").pattern)


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """`embeddings.parquet`: vec_id and embedding."""
    return spark.read.parquet(
        (Folder(spark, source_dir) / "embeddings.parquet").pattern
    )


def valid_utf8_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(F.col("text").cast("string"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`."""
    return documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )


def row_key(*content_cols: str) -> dict[str, Column]:
    """Build the `ROW_KEY` columns for an operator whose result depends on `content_cols`."""
    row_id = coalesce(F.col("doc_id").cast("long"), lit(0))
    return dict(zip(ROW_KEY, (row_id, xxhash64(isnull("doc_id"), *content_cols))))


def stash_columns(documents: DataFrame, **working_cols: Column) -> DataFrame:
    """Add `working_cols` and give the input columns temporary names to avoid collisions."""
    stashed_names = [f"given_{i}" for i in range(len(documents.columns))]
    return documents.select("*", *working_cols.values()).toDF(
        *stashed_names, *working_cols
    )


def restore_columns(
    rows: DataFrame, documents: DataFrame, *kept: str, **derived: Column
) -> DataFrame:
    """Restore the stashed columns and add the result columns, replacing any with the same name."""
    columns = {name: F.col(f"given_{i}") for i, name in enumerate(documents.columns)}
    results = {name: F.col(name) for name in kept} | derived
    case_conflicts = {
        name for name in columns if name not in results and name.lower() in results
    }
    return rows.select(
        [
            col.alias(name)
            for name, col in (columns | results).items()
            if name not in case_conflicts
        ]
    )


def join_annotations(rows: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join at most one annotation per row on `ROW_KEY`. Hot key detection scans no text."""
    lookup_df = annotations_df.withColumnRenamed("row_digest", "noted_digest")
    same_content = F.col("row_digest") == F.col("noted_digest")
    joined = join_lookup(
        rows, lookup_df, HotKeys(rows, "row_id"), condition=same_content
    )
    return joined.drop("noted_digest")
