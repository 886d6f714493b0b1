"""Tests for secret detection and redaction. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from cartmill.llm import jobs
from cartmill.llm.layers import Layer
from cartmill.llm.secret_scan import find_secrets, redact_secrets
from tests.compare import records
from tests.llm.corpus import (
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    read_documents,
    with_clashing_columns,
    write_documents,
)

SECRET = "token=made.up.for.a.test"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def encode_base64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def make_zip_archive(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, content in enumerate(contents):
            archive.writestr(
                zipfile.ZipInfo(f"{index}.txt"), content, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def assert_plain_secrets_are_found(spark, source_dir):
    documents = read_documents(source_dir)
    results = collect_by_id(jobs.secret_scan(spark, source_dir))
    assert len(results) == len(documents)
    for document in documents:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_RULES.items()
            )
            for match in re.finditer(pattern, document["text"] or "")
            if len(match[group]) >= min_length
        )
        expected_spans, row = [span[2] for span in spans], results[document["doc_id"]]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected_spans)
            for kind in SECRET_RULES
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(SECRET_RULES))
        ] == expected_spans
    return results


def test_detects_plaintext_secrets_without_flagging_clean_documents(spark, corpus):
    for row in assert_plain_secrets_are_found(spark, corpus).values():
        assert bool(row["spans"]) == (
            row["n_assign"] + row["n_access"] + row["n_hex"] > 0
        )


def test_matches_reference_regexes_on_random_fragments(spark, tmp_path):
    fragments = [
        "Token",
        "api_KEY",
        "\u017fecret",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "%41",
    ]
    fragments += ["AKIA", "MADEUP7", "0123abcd", "x-y", "\U0001f600"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    assert_plain_secrets_are_found(
        spark, write_documents(tmp_path, make_documents(texts))
    )


ENCODED_SECRETS = {
    "url": quote(SECRET),
    "url url url": quote(quote(quote(SECRET))),
    "unicode": SECRET.replace("t", "\\u0074")
    .replace("=", "\uff1d")
    .replace("k", "&#107;\u200b"),
    "base64": encode_base64(SECRET),
    "base64 base64 url": encode_base64(encode_base64(quote(SECRET))),
    "base64 unicode": encode_base64(SECRET.encode("utf-16-le")),
    "base64 gzip": encode_base64(gzip.compress(SECRET.encode() * 3)),
    "base64 zlib base64": encode_base64(
        zlib.compress(encode_base64(SECRET * 3).encode())
    ),
    "base64 bzip2 xz": encode_base64(bz2.compress(lzma.compress(SECRET.encode() * 9))),
    "base64 zstd": encode_base64(zstandard.compress(b"token=" + b"x" * 200)),
    "url gzip": quote(gzip.compress(SECRET.encode() * 3, mtime=0)),
    "url unicode": quote(
        "\u200b".join(SECRET).replace("=", "\uff1d").replace("t", "\uff54")
    ),
    "form": quote_plus(SECRET.replace("=", " = ")),
    "base64 zip": encode_base64(make_zip_archive("nothing to see", SECRET * 3)),
}


def test_encoded_secrets_are_mapped_to_source_offsets_and_redacted(spark):
    texts = [
        f"\U0001f600 first\nsee {encoded} here" for encoded in ENCODED_SECRETS.values()
    ]
    results = collect_by_id(
        redact_secrets(create_documents_df(spark, make_documents(texts)))
    )
    for doc_id, (encodings, encoded) in enumerate(ENCODED_SECRETS.items()):
        spans = [tuple(span.values()) for span in results[doc_id]["spans"]]
        assert spans == [(12, 12 + len(encoded), "assign", encodings.split())]
        assert results[doc_id]["text"] == "\U0001f600 first\nsee [REDACTED] here"


def test_decodes_prefixed_and_multiline_base64():
    multiline_base64 = (
        base64.encodebytes(f"{'. ' * 25}{SECRET}".encode()).decode().strip()
    )
    for text in ("files/" + encode_base64(SECRET), multiline_base64):
        assert find_secrets(text) == [(0, len(text), "assign", ("base64",))]


def test_decodes_multiline_base64_in_json_string():
    text = json.dumps(
        base64.encodebytes(f"{'. ' * 25}{SECRET}".encode()).decode().strip()
    )
    assert find_secrets(text) == [(1, len(text) - 1, "assign", ("unicode", "base64"))]


def test_detects_secret_despite_invalid_checksum():
    # Deliberately corrupt the gzip trailer.
    text = encode_base64(gzip.compress(SECRET.encode() * 3)[:-8] + bytes(8))
    assert find_secrets(text) == [(0, len(text), "assign", ("base64", "gzip"))]


def test_no_false_positives_on_formulas_or_random_data():
    rng = random.Random(0)
    formulas = "".join(rng.choices(["x^", *"23cks{}+-= "], k=200_000))
    assert not find_secrets(formulas)
    assert not find_secrets(encode_base64(rng.randbytes(50_000)))


def test_no_false_positives_on_benign_or_malformed_encodings():
    compressed = gzip.compress(b"nothing to see " * 9)
    texts = [
        encode_base64(compressed),
        encode_base64(compressed[:20]),
        "100%25 \\U00ffffff &#0; x^2 \\ud800 %",
    ]
    assert not any(map(find_secrets, texts))


def test_layer_that_decodes_to_itself_is_scanned_once(monkeypatch):
    monkeypatch.setattr(
        Layer, "unwrap", lambda layer, _: [Layer(SECRET, 0, 4, ("gzip",))]
    )
    assert find_secrets("loop") == [(0, 4, "assign", ("gzip",))]


@pytest.mark.parametrize("codec", [gzip, bz2, zstandard])
def test_flags_decompression_bomb_as_opaque(codec):
    bomb = encode_base64(codec.compress(b" " * (30 << 20)))
    assert [span[:3] for span in find_secrets(bomb)] == [(0, len(bomb), "opaque")]


def test_preserves_columns_of_invalid_id_rows_and_redacts_every_secret(spark):
    rows = [make_document(1, SECRET)] * 2 + [
        make_document(None, f"{SECRET} " * 30_000),
        make_document(2, None),
    ]
    results = records(
        redact_secrets(
            with_clashing_columns(create_documents_df(spark, rows)), placeholder="X"
        )
    )
    assert sorted(row["text"] for row in results) == ["", "X", "X", "X " * 30_000]
    assert {row["given_0"] for row in results} == {"mine"}
