"""Detect required JSON keys missing from API responses, which would silently parse as null."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    transform,
    try_variant_get,
    variant_get,
)
from pyspark.sql.types import ArrayType, StructType

from cartmill.sources.responses import (
    CARTS_COLLECTION,
    COLLECTIONS,
    ApiCollection,
    is_from,
    parse_response_bodies,
)


def find_missing_keys(responses: DataFrame) -> DataFrame:
    """Count the records or lines `checked` and those `lacking` the key, per response and `json_key`.

    An explicit null counts as present. A missing key is `fatal` in a cart, where it corrupts sales
    figures, or when it is absent throughout the response, which suggests it was renamed.
    """
    collection_dfs = (
        _find_missing_collection_keys(responses, collection)
        for collection in COLLECTIONS
    )
    return reduce(lambda acc, df: acc.union(df), collection_dfs)


def _find_missing_collection_keys(
    responses: DataFrame, collection: ApiCollection
) -> DataFrame:
    envelopes = parse_response_bodies(responses.where(is_from(collection)))
    records_df = envelopes.withColumn(
        "records", try_variant_get("content", "$", "array<variant>")
    )
    key_counts = list(_missing_key_counts(col("records"), collection.json_schema))
    for field in collection.json_schema:
        if isinstance(field.dataType, ArrayType):
            records_df = records_df.withColumn(
                field.name, _flatten_array_field(col("records"), field.name)
            )
            key_counts += _missing_key_counts(
                col(field.name), field.dataType.elementType, f"{field.name}."
            )

    is_fatal = lit(collection == CARTS_COLLECTION) | (col("lacking") == col("checked"))
    return (
        records_df.select("response_id", inline(array(*key_counts)))
        .where(col("lacking") > 0)
        .withColumn("fatal", is_fatal)
    )


def _flatten_array_field(objects: Column, key: str) -> Column:
    """Extract the array at `key` from each object and flatten the results into one array."""
    arrays = transform(
        objects, lambda obj: try_variant_get(obj, f"$.{key}", "array<variant>")
    )
    return flatten(array_compact(arrays))


def _missing_key_counts(
    objects: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    def count_missing(path: str) -> Column:
        values = transform(
            objects, lambda obj: variant_get(obj, f"$.{path}", "variant")
        )
        return struct(
            lit(prefix + path).alias("json_key"),
            "collection",
            array_size(objects).cast("long").alias("checked"),
            array_size(F.filter(values, isnull)).cast("long").alias("lacking"),
        )

    return map(count_missing, _leaf_paths(schema))


def _leaf_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{subpath}" for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield field.name
