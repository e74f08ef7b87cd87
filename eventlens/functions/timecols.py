"""Event-time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Seconds from the epoch, either way, up to which every derived time fits its type: a
# microsecond timestamp holds some 292,000 years.
MOST_SECONDS = 2**63 // 10**6 - 10**6
# First and last second of the years 1 to 9999.
CALENDAR_SECONDS = -62_135_596_800, 253_402_300_799


def is_usual_time(ts_s: Column) -> Column:
    """Whether times can be computed from ``ts_s``.  Any 64-bit number parses as a time; the
    few beyond this bound get null times and lie in no window."""
    return ts_s.between(-MOST_SECONDS, MOST_SECONDS)


def event_time(ts_s: Column) -> Column:
    """The instant ``ts_s`` seconds after the epoch (a TIMESTAMP, i.e. an instant), or null."""
    return F.when(is_usual_time(ts_s), F.timestamp_seconds(ts_s))


def event_millis(ts_s: Column) -> Column:
    """Milliseconds after the epoch, or null."""
    return F.when(is_usual_time(ts_s), ts_s * 1000)


def utc_wall_time(ts_s: Column) -> Column:
    """UTC wall-clock time of epoch seconds as TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("SECOND", ts_s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_text(ts_s: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds formatted as UTC text."""
    return F.date_format(utc_wall_time(ts_s), pattern)


def utc_day(ts_s: Column) -> Column:
    """UTC calendar date of epoch seconds, or null."""
    return F.when(is_usual_time(ts_s), F.date_from_unix_date(F.floor(ts_s / F.lit(86400)).cast("int")))


def step_number(ts_s: Column, step_s: int) -> Column:
    """Which step of ``step_s`` seconds since the epoch holds ``ts_s``; right for any bigint."""
    return F.call_function("div", ts_s, F.lit(step_s)) - (ts_s % step_s < 0).cast("int")


def floor_to(ts_s: Column, step_s: int) -> Column:
    """Largest multiple of ``step_s`` not above ``ts_s`` (also for negative times), or null."""
    return F.when(is_usual_time(ts_s), ts_s - F.pmod(ts_s, F.lit(step_s)))


def millis_to_seconds(ms: Column) -> Column:
    return F.floor(ms / F.lit(1000))
