"""Build MLlib features from buyers' category preferences."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from cartmill.operators.joins import join_distinct, join_lookup
from cartmill.operators.ordered import sort_and_number
from cartmill.schemas import CARTS, record
from cartmill.storage.scratch import materialize


def count_lines_by_user_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct `lines` per `user_id` and non-null `category`."""
    categories = products.select("product_id", "category").dropna()
    user_lines = lines.dropna(subset="user_id")
    categorized = join_distinct(
        user_lines, categories, "product_id", "inner", near_key=CARTS.key
    )
    return materialize(
        categorized.groupBy("user_id", "category").agg(F.count("*").alias("lines"))
    )


def build_preference_vectors(counts: DataFrame, prior_lines: int = 0) -> DataFrame:
    """Return each buyer's total `lines` and a `features` vector of their share per category.

    The vectors are sparse, with one dimension per category. `prior_lines` is a smoothing term added
    to the denominator, which shrinks the shares of buyers with few lines toward zero.
    """
    categories = counts.select("category").distinct()
    category_index = materialize(sort_and_number(categories, "number", col("category")))
    entry = struct((col("number") - 1).alias("index"), "lines")
    buyers = (
        join_lookup(counts, category_index, "category", "inner")
        .groupBy("user_id")
        .agg(
            F.sum("lines").alias("lines"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    shares = transform(
        "entries.lines", lambda count: count / (col("lines") + prior_lines)
    )
    features = _sparse_vector(category_index.count(), col("entries.index"), shares)
    return buyers.select("user_id", "lines", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), record(vector=VectorUDT()))["vector"]
