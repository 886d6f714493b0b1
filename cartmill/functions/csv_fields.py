"""Strict parsing of individual RFC 4180 CSV records.

from_csv() silently repairs stray quotes and accepts numbers such as 1e3 or "1,000". A loader must
distinguish such records from valid ones, so the grammar is defined explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

# Possessive quantifiers keep the regex engine from recursing, regardless of field length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_WHOLE_NUMBER = r"\A(-?[0-9]++)(?:\.0)?\z"
_AMOUNT = r"\A(-?[0-9]++(?:\.[0-9]++)?)\z"


def split_record(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes; null if the record is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(is_plain, split(record, ",")).when(record.rlike(_RECORD), fields)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, and so starts a multiline record."""
    return line.contains('"') & line.rlike(rf'\A(?:(?:{_FIELD}),)*+"(?:[^"]++|"")*+\z')


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field, quoted or not, becomes null."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.isin("", '""'), None).otherwise(
        when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field's text as `data_type`; null if it is malformed or out of range.

    Integers may end in `.0`, as they do in files from tools that lack nullable integers.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return regexp_extract(text, _AMOUNT, 1).try_cast(data_type)
    raise TypeError(f"no CSV form is defined for {data_type.simpleString()}")
