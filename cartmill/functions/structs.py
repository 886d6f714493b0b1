"""Field-by-field comparison of struct columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when


def differing_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated `fields` that differ in a null-safe comparison of two structs."""
    differing = (when(~col(left)[f].eqNullSafe(col(right)[f]), f) for f in fields)
    return concat_ws(",", *differing)
