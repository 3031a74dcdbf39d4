"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``timestampdiff`` and ``date_trunc`` first convert to the session time zone, which shifts
timestamps around daylight-saving transitions. These expressions use interval arithmetic instead,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Periods are counted from a midnight before any real timestamp, so division always rounds down.
_ORIGIN = datetime(1, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all other times in this library."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _format_utc(dt: datetime) -> str:
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt.isoformat(sep=" ")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{_format_utc(dt)}'")


def instant(dt: datetime) -> Column:
    """Return a ``timestamp`` literal, treating naive datetimes as UTC."""
    return F.expr(f"TIMESTAMP_LTZ '{_format_utc(dt)}Z'")


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods between two timestamps."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(period))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from a midnight origin."""
    return periods_between(timestamp_ntz_literal(_ORIGIN), timestamp, period)


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp for an index produced by ``period_index``."""
    return timestamp_ntz_literal(_ORIGIN) + F.lit(MICROSECOND) * (
        index * (period // MICROSECOND)
    )


def floor_to_period(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its period."""
    return period_start(period_index(timestamp, period), period)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return periods_between(start, end, MICROSECOND) / (HOUR / MICROSECOND)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days; 23:00 to 01:00 the next day counts as one."""
    return F.datediff(end, start).cast("long")


def day_number(timestamp: Column | str) -> Column:
    """Return a timestamp's date as days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(timestamp, "month")


def reverse_time(timestamp: Column | str) -> Column:
    """Reflect a timestamp about a fixed origin to reverse time order. This is its own inverse."""
    origin = timestamp_ntz_literal(datetime(2000, 1, 1))
    return origin - (_to_column(timestamp) - origin)
