"""Strictly typed JSON parsing, built on Spark's VARIANT type.

from_json() is too permissive for a source with schema drift: it coerces 7 to the string "7" and
"7.5" to a decimal, ignores trailing text, and may discard a whole array for one bad element. A
variant preserves the JSON type of every value, so each can be validated independently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cartmill.session import session_settings

_END_SENTINEL = uuid.uuid4().hex
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Spark's parser rejects longer strings and numbers, even if they are well-formed.
_MAX_STRING_CHARS = 20_000_000
_MAX_NUMBER_CHARS = 1000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# The parser also reads a decimal with an exponent, or more than 38 digits, as a double.
_LONG_NUMBER = "[0-9.]{17}(?:[0-9.]*+[eE]|[0-9.]{20})"
# Patterns for values the parser cannot handle, mapped to their replacements. Truncating a decimal
# to 15 characters lets it round-trip through a double and does not affect how amounts are rounded.
_EXTREME_VALUE_REPLACEMENTS = {
    r"(-?(?:0\.0*+|(?=[0-9]{1,13}\.))[0-9.]{15})[0-9]++([eE][+-]?[0-9]++)?": "$2$3",
    rf"(?=[0-9eE.+-]{{{_MAX_NUMBER_CHARS}}}){_NUMBER}": " 1e99 ",
    rf'"{_CHARACTER}{{{_MAX_STRING_CHARS + 1},}}+"': " null ",
}
_TOKENS_BEFORE = r'\G((?>[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[0-9eE.+-]++)*?)'


def with_parsed_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse `text` into the variant column `name`; null unless it is exactly one JSON value.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array ending with a sentinel, which is the second element only if the text is a single value.

    Strings longer than 20 million characters are read as null. JSON nested 1,000 levels deep
    exceeds the parser's limit and is treated as invalid.
    """
    wrapped = try_parse_json(
        concat(lit("["), _replace_extreme_values(text), lit(f',"{_END_SENTINEL}"]'))
    )
    with session_settings(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        parsed = df.withColumn(name, wrapped)
    is_valid = try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    return parsed.withColumn(
        name, when(is_valid, try_variant_get(name, "$[0]", "variant"))
    )


def get_field(document: Column | str, key: Column) -> Column:
    """Return the value for `key`, which may be any string; null if the key is missing."""
    return try_element_at(try_variant_get(document, "$", "map<string,variant>"), key)


def unpack(value: Column, schema: DataType) -> Column:
    """Convert a variant to the structs and arrays in `schema`, keeping leaf values as variants.

    A value that does not match the expected structure becomes null without affecting its siblings.
    """
    return try_variant_get(value, "$", _with_variant_leaves(schema).simpleString())


def cast_leaves(value: Column, schema: DataType) -> Column:
    """Cast the leaves of an unpacked value to their types in `schema`.

    A leaf that has the wrong JSON type or is out of range becomes null. Amounts are rounded from
    their decimal digits, half away from zero.
    """
    if isinstance(schema, StructType):
        return struct(
            *(cast_leaves(value[f.name], f.dataType).alias(f.name) for f in schema)
        )
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: cast_leaves(element, schema.elementType)
        )
    actual_type = schema_of_variant(value)
    if isinstance(schema, StringType):
        is_compatible = actual_type == "STRING"
    elif isinstance(schema, IntegralType):
        is_compatible = actual_type == "BIGINT"
    elif isinstance(schema, DecimalType):
        is_compatible = ~actual_type.isin("STRING", "BOOLEAN")
    else:
        raise TypeError(f"no JSON type corresponds to {schema.simpleString()}")
    return when(is_compatible, try_variant_get(value, "$", schema.simpleString()))


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    scalar_type = schema_of_variant(value)
    return (
        when(try_variant_get(value, "$", "map<string,variant>").isNotNull(), "object")
        .when(try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type.isNotNull(), "number")
    )


def _replace_extreme_values(text: Column) -> Column:
    """Apply `_EXTREME_VALUE_REPLACEMENTS`, rewriting only the rare documents that may need it."""
    rewritten = text
    for pattern, replacement in _EXTREME_VALUE_REPLACEMENTS.items():
        rewritten = regexp_replace(
            rewritten, _TOKENS_BEFORE + pattern, f"$1{replacement}"
        )
    needs_rewrite = (octet_length(text) > _MAX_STRING_CHARS) | text.rlike(_LONG_NUMBER)
    return when(needs_rewrite, rewritten).otherwise(text)


def _with_variant_leaves(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_with_variant_leaves(schema.elementType))
    return VariantType()
