"""Time parsing, trip duration, the pickup range and hour buckets.

Feeds deliver times as strings in many shapes. Parsing follows the SQL cast from
string to timestamp (blanks trimmed, ``T`` separator, fractions, bare dates) but
never fails: a string the cast cannot read becomes null. Spark runs in ANSI mode,
where a plain cast would fail the whole job on the first bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bounds of the pickup range kept in silver: trips of 2016 to 2020.
DEFAULT_LO = "2015-12-31 23:59:59"
DEFAULT_HI = "2021-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """String -> timestamp as the SQL cast reads it, null where it cannot."""
    return _col(c).try_cast("timestamp")


def parse_date(c: Column | str) -> Column:
    """String -> date as the SQL cast reads it, null where it cannot."""
    return _col(c).try_cast("date")


def trip_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Whole minutes between two timestamps, as a double.

    Both times are cut down to whole epoch seconds, the difference is divided by
    60 and rounded half away from zero: 30 s -> 1, 150 s -> 3, -30 s -> -1.
    Negative durations are kept; a null time gives null.
    """
    seconds = _col(dropoff).cast("long") - _col(pickup).cast("long")
    return F.round(seconds / F.lit(60))


def in_pickup_range(pickup_time: Column | str, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI) -> Column:
    """lo < pickup_time < hi, both bounds exclusive; null times fail the test."""
    t = _col(pickup_time)
    return (t > F.lit(lo).cast("timestamp")) & (t < F.lit(hi).cast("timestamp"))


def hour_bucket(ts: Column | str, width: str = "1 hour") -> Column:
    """Epoch-aligned, half-open tumbling window of ``ts`` as struct<start, end>."""
    return F.window(_col(ts), width)
