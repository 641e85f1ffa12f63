"""Epoch and calendar expressions.

All conversions produce ``timestamp_ntz`` values holding UTC wall time, computed without the
session time zone, so results do not shift with the machine or session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Weekday numberings: Sunday = 1 .. Saturday = 7, Sunday = 0 .. Saturday = 6, Monday = 0 .. Sunday = 6.
WEEKDAY_CONVENTIONS = ("sunday1", "sunday0", "monday0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(_EPOCH_NTZ))


def epoch_ms_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` truncated (floored) to whole seconds."""
    ms = _col(ts)
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(1000)), F.expr(_EPOCH_NTZ))


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant (``timestamp`` column), whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def epoch_ms_to_date(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86_400_000)).cast("int"))


def weekday_number(t: Column | str, convention: str = "sunday1") -> Column:
    """Day of week of a timestamp in one of :data:`WEEKDAY_CONVENTIONS`."""
    t = _col(t)
    if convention == "sunday1":
        return F.dayofweek(t)
    if convention == "sunday0":
        return F.dayofweek(t) - 1
    if convention == "monday0":
        return F.weekday(t)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(t: Column | str, weekday: str = "sunday1") -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    t = _col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, weekday).alias("weekday"),
    ]
