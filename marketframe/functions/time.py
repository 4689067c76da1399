"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, by integer arithmetic on epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d: Column) -> Column:
    """Midnight UTC at the start of date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def elapsed_micros(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (23:00 to 01:00 next day is 0)."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("int")
