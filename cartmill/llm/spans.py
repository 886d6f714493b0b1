"""Finding, listing and replacing spans of a text, with built-in functions only.

A span is a struct with a `kind`, a `start` and an `end`, in code points from 0, the end exclusive.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    repeat,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartmill.llm.expressions import bind, prefix_scan, extract_words

SubstringFn = Callable[[Column, Column], Column]


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, as structs of `start`, `end` and `value`."""

    def placed(values: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: length(gap) + coalesce(length(value), lit(0)),
        )
        return bind(
            prefix_scan(strides, operator.add),
            lambda ends: transform(
                values, lambda value, i: _match_span(value, ends[i])
            ),
        )

    none = array().cast("array<struct<start: int, end: int, value: string>>")
    return bind(
        extract_words(text, pattern),
        lambda values: when(size(values) > 0, placed(values)).otherwise(none),
    )


def with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """`body(cut)`, where `cut(start, end)` is that part of the text.

    `substring` walks a string from its beginning on every call, so the parts are taken from a
    fixed-width copy. Each gets a byte order mark, lest decoding swallow one of the text's own.
    """

    def cutter(wide: Column) -> SubstringFn:
        def cut(start: Column, end: Column) -> Column:
            part = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return cut

    return bind(encode(text, "UTF-32"), lambda wide: body(cutter(wide)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Put `replacement(span)` for each span; a span that starts inside others only extends them.

    The spans must be ordered by start.
    """
    return _rewrite_spans(
        text, spans, lambda span, done: when(span["start"] >= done, replacement(span))
    )


def blank_spans(text: Column, spans: Column) -> Column:
    """Put a space for every code point of the spans, which must be ordered by start."""
    return _rewrite_spans(
        text,
        spans,
        lambda span, done: repeat(
            lit(" "), span["end"] - greatest(span["start"], done)
        ),
    )


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _match_span(value: Column, end: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _rewrite_spans(
    text: Column, spans: Column, fill: Callable[[Column, Column], Column]
) -> Column:
    """The text between the spans, and for each `fill(span, where earlier spans end)`."""

    def rewritten(cut: SubstringFn, reach: Column) -> Column:
        def up_to_end_of(span: Column, i: Column) -> Column:
            done = coalesce(get(reach, i - 1), lit(0))
            return concat_ws("", cut(done, span["start"]), fill(span, done))

        rest = cut(element_at(reach, -1), length(text))
        return concat_ws("", transform(spans, up_to_end_of), rest)

    changed = bind(
        prefix_scan(spans["end"], greatest),
        lambda reach: with_substring_fn(text, lambda cut: rewritten(cut, reach)),
    )
    return when(size(spans) > 0, changed).otherwise(text)
