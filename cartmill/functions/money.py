"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    try_divide,
    when,
    zip_with,
)

from cartmill.schemas import MONEY_SUM


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts exactly as decimal(38,2), returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_SUM)


def line_revenue() -> Column:
    """Return a cart line's quantity times its unit price; null if either is null."""
    return col("quantity") * col("price")


def cart_line_sum() -> Column:
    """Sum a raw cart's line revenue; 0 if it has no lines, null if any lacks quantity or price."""
    zero = lit(0).cast(MONEY_SUM)
    revenues = zip_with(
        "products.quantity", "products.price", lambda qty, price: qty * price
    )
    total = aggregate(
        revenues, zero, lambda acc, revenue: (acc + revenue).cast(MONEY_SUM)
    )
    return when(isnull("products.price"), zero).otherwise(total)


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Return `total / count` rounded once to `places` decimals, half away from zero.

    Spark's avg() and decimal division round to six places first, which turns a mean of
    0.0049999996 into 0.01. Integer division avoids this double rounding. Null if `count` is 0.
    """
    doubled = F.abs(total).cast("decimal(29,2)") * (2 * 10**places)
    units = call_function("div", doubled + count, nullif(count, lit(0)) * 2)
    return when(total < 0, -units).otherwise(units) * lit(Decimal(1).scaleb(-places))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
