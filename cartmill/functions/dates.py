"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def period_number(micros: Column, duration: int) -> Column:
    """Return the number of `duration`-microsecond periods from the epoch to `micros`, floored."""
    return call_function("div", micros - pmod(micros, lit(duration)), lit(duration))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(unix_micros(instant), DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_number(unix_micros(instant), HOUR) * HOUR)


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day` as a literal that supports Parquet predicate pushdown."""
    return timestamp_micros(lit((day - date(1970, 1, 1)).days * DAY))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
