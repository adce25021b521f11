"""Time helpers: interval parsing and epoch conversions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
          "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
          "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
          "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000}


def to_micros(duration) -> int:
    """Microseconds of ``'15 seconds'``, ``'1 minute'``, a number of seconds or a timedelta."""
    if isinstance(duration, dt.timedelta):
        return int(duration / dt.timedelta(microseconds=1))
    if isinstance(duration, (int, float)):
        return int(duration * 1_000_000)
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+)\s*", str(duration).lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def interval_string(duration) -> str:
    """A Spark interval string: ``'15 seconds'``, or milliseconds when the
    duration is not a whole number of seconds."""
    us = to_micros(duration)
    if us % 1_000_000 == 0:
        return f"{us // 1_000_000} seconds"
    return f"{us // 1000} milliseconds"


def epoch_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null beyond the range that timestamps can hold."""
    limit = (2 ** 63 - 1) // 1000
    return F.timestamp_millis(F.when(ms.between(-limit, limit), ms))


def as_timestamp(value) -> Column:
    """A timestamp column from a Column, a datetime, an ISO string or epoch ms."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    if isinstance(value, (int, float)):
        return F.timestamp_millis(F.lit(int(value)))
    return F.to_timestamp(F.lit(str(value)))


def shift(ts: Column, duration) -> Column:
    """``ts`` moved forward by ``duration``."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(to_micros(duration)))


def before(ts: Column, duration) -> Column:
    """``ts`` moved back by ``duration``."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(to_micros(duration)))



def floor_div(micros: Column, step: int) -> Column:
    """Exact integer floor of ``micros / step``, also before the epoch.

    The numerator is made a multiple of ``step`` first, so the division is
    exact and no rounding can move a value into the neighbouring slot.
    """
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")
