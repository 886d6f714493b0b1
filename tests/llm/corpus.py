"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names that operators use internally, and some that need quoting.
CLASHING_NAMES = (
    "row",
    "row_id",
    "given_0",
    "key",
    "count",
    "length",
    "block",
    "host",
    "line",
    "draw",
    "rank",
    "seed",
    "hash",
    "found",
    "_salt",
    "_pieces",
    "place",
    "with.dot",
    "Spans",
    "KEPT",
    "Copies",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed, num_words):
    """Generate random text that shares no word sequence with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=5)) for _ in range(num_words)
    )


def make_document(doc_id, text, source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None if source is None else "en",
        "source": source,
        "n_chars": None if text is None else len(text),
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents():
    """Build documents with unique ids and null, empty, long, duplicate or special-character text."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "ÉtÉ \u0130stanbul \u212aelvin no\xa0break \U0001f600 \ufeffmark \x00 \x1c\x85 end",
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(1, 60).upper().replace(" ", "\n"),
        "\n\n".join([generate_text(2, 9)] * 5) + "\r\n",
        "again " * 3000,
        "z" * 50_000,
        generate_text(3, 40_000),
    ]
    sources = ["web", None, "", "é", "Web"]
    return [
        make_document(7 * n - 20, text, sources[n % 5]) for n, text in enumerate(texts)
    ]


def make_documents_with_invalid_ids():
    """Build documents with duplicate rows, an id shared by different texts, and null ids."""
    rows = [(5, 1), (5, 1), (5, 2), (None, 3), (None, 3), (None, 4), (0, 4), (6, 5)]
    return [make_document(doc_id, generate_text(seed, 30)) for doc_id, seed in rows]


def create_documents_df(spark, documents, num_partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(documents, SCHEMA)).repartition(
        num_partitions
    )


def with_clashing_columns(documents):
    extra_columns = [name for name in CLASHING_NAMES if name not in documents.columns]
    return documents.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def write_documents(folder, documents):
    pq.write_table(
        pa.Table.from_pylist(documents, SCHEMA), Path(folder) / "documents.parquet"
    )
    return str(folder)


def read_documents(folder):
    return pq.read_table(Path(folder) / "documents.parquet").to_pylist()


def collect_by_id(df):
    """Collect rows as dicts keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(sql).to_arrow_table()
