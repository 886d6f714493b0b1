"""Column expressions for words and arrays. All are subquadratic in the text length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_words(text: Column, pattern: str = WORD) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_words(text: Column) -> Column:
    return size(extract_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def sliding_windows(
    words: Column, length: int, combine: Callable[..., Column] | None = None
) -> Column:
    """Join each `length`-word window with spaces, or apply `combine` to it. Bind `words` first."""

    def build_window(start: Column) -> Column:
        window = [words[start + offset] for offset in range(length)]
        return combine(*window) if combine else concat_ws(" ", *window)

    return transform(index_range(size(words) - length + 1), build_window)


def count_covered_positions(starts: Column, length: int) -> Column:
    """Count the distinct positions covered by windows of size `length` beginning at `starts`."""

    def count_positions(sorted_starts: Column) -> Column:
        # The last window has no successor; `least` ignores the resulting null.
        lengths = transform(
            sorted_starts,
            lambda start, i: least(get(sorted_starts, i + 1) - start, lit(length)),
        )
        return array_sum(lengths)

    return bind(sort_array(starts), count_positions)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def is_in_sorted(value: Column, sorted_values: Column) -> Column:
    """Test membership like `array_contains`, using binary search. Bind `sorted_values` first."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + _power_of_two(exponent)
        return when(get(sorted_values, next_index) <= value, next_index).otherwise(
            index
        )

    return (
        get(
            sorted_values,
            aggregate(reverse(_doubling_exponents(sorted_values)), lit(0), advance),
        )
        == value
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of integers. `combine` must be associative with identity 0.

    The stride doubles at each step (Hillis-Steele scan). Appending results one at a time would copy
    the array once per element.
    """

    def apply_scan_step(totals: Column, exponent: Column) -> Column:
        stride = _power_of_two(exponent)
        return transform(
            totals, lambda x, i: combine(x, coalesce(get(totals, i - stride), lit(0)))
        )

    initial = values.cast("array<int>")
    return bind(
        initial, lambda arr: aggregate(_doubling_exponents(arr), arr, apply_scan_step)
    )


def _doubling_exponents(values: Column) -> Column:
    """Return the exponents of all powers of two less than the array length."""
    return index_range(ceil(log2(size(values))).cast("int"))


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
