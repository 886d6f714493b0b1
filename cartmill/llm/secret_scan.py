"""Detect and redact credentials in text, including inside arbitrarily nested encodings."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from cartmill.llm.corpus import restore_columns, stash_columns, valid_utf8_text
from cartmill.llm.layers import ANY_ENCODING, Layer
from cartmill.llm.spans import replace_spans

# A value assigned to a credential's name, a cloud access key id, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
        r"(?P<value>[A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
# Span kind for data that could not be fully decoded and may therefore contain secrets.
OPAQUE = "opaque"

_MIN_ASSIGNED_CHARS = 12
_SPANS = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "encodings": pa.list_(pa.string()),
        }
    )
)
# Minimum budget of decoded characters per document, regardless of its length.
_BASE_CHAR_BUDGET = 4 << 20


def redact_secrets(
    documents: DataFrame, *, placeholder: str = "[REDACTED]", max_expansion: int = 64
) -> DataFrame:
    """Replace secrets in `text` with `placeholder` and add their `spans` in the original text.

    Each span lists the secret's `encodings`, outermost first, or none for a plaintext secret.
    Spans are ordered by start, then plaintext before encoded, then by kind. If a secret is inside
    base64 or compressed data, the entire payload is redacted.

    Data that expands beyond 4 MB plus `max_expansion` times the document length, such as a
    decompression bomb, is redacted as `opaque` rather than passed through unscanned. A null text
    becomes empty. All rows and all other columns are preserved.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        is_candidate = pc.match_substring_regex(
            texts, "|".join([*SECRET_PATTERNS.values(), ANY_ENCODING])
        )
        for i in np.flatnonzero(is_candidate):
            spans[i] = find_secrets(texts[i].as_py(), max_expansion)
        return pa.array(spans, _SPANS)

    rows = stash_columns(documents, text=valid_utf8_text())
    scanned = rows.withColumn("spans", arrow_udf(scan, from_arrow_type(_SPANS))("text"))
    redacted = replace_spans(col("text"), col("spans"), lambda _: lit(placeholder))
    return restore_columns(scanned, documents, "spans", text=redacted)


def find_secrets(
    text: str, max_expansion: int = 64
) -> list[tuple[int, int, str, tuple[str, ...]]]:
    """Return the start, end, kind and encodings of each secret in `text`.

    Layers are scanned and decoded breadth-first until no new ones are produced. A layer that was
    already seen, through a different decoding order or because it decodes to itself, is not
    queued again.
    """
    budget = _BASE_CHAR_BUDGET + max_expansion * len(text)
    queue = deque([Layer.of(text)])
    seen = set()
    findings = {}
    while queue:
        layer = queue.popleft()
        for kind, match in _find_secrets(layer.text):
            findings.setdefault((*layer.origin(*match.span()), kind), layer.encodings)
        for inner in layer.unwrap(max(budget, 0)):
            budget -= len(inner.text)
            if budget < 0:
                findings.setdefault((inner.start, inner.end, OPAQUE), inner.encodings)
            elif (layer_key := (inner.start, inner.end, inner.text)) not in seen:
                seen.add(layer_key)
                queue.append(inner)
    kinds = [*SECRET_PATTERNS, OPAQUE]
    sorted_spans = sorted(
        findings, key=lambda s: (s[0], bool(findings[s]), kinds.index(s[2]), s[1])
    )
    return [(*span, findings[span]) for span in sorted_spans]


def _find_secrets(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if kind != "assign" or len(match["value"]) >= _MIN_ASSIGNED_CHARS:
                yield kind, match
