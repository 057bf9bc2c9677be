"""Epoch-millisecond conversions that do not depend on the session time zone.

Exchange times are epoch milliseconds; the warehouse stores them as UTC
wall-clock ``timestamp_ntz`` values.  Arithmetic on a ``timestamp_ntz`` epoch
avoids the session zone that ``timestamp_millis`` would apply on a cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the wall-clock value of a naive ``datetime``.

    Built from ISO text, so neither the Python process's zone nor the session
    zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, epoch())


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one UTC ``timestamp_ntz`` to another.

    The difference of two such values is an interval; unlike ``timestamp_diff``
    it never passes through the session time zone and its clock changes.
    """
    return ((end - start).cast("interval second").cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """A UTC ``timestamp_ntz`` to epoch milliseconds (bigint)."""
    return F.floor(timestamp_to_epoch_us(ts) / F.lit(1000)).cast("bigint")


def timestamp_to_epoch_us(ts: Column) -> Column:
    """A UTC ``timestamp_ntz`` to epoch microseconds (bigint)."""
    return micros_between(epoch(), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a ``timestamp_ntz``."""
    return F.to_date(ts)
