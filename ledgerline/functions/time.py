"""UTC calendar helpers for epoch-millisecond columns.

Dates are derived arithmetically from epoch milliseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def utc_day(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_month(ms: Column) -> Column:
    """First day of the UTC calendar month of an epoch-millisecond value."""
    return F.trunc(utc_day(ms), "month")


def epoch_millis(day: str | dt.date | dt.datetime) -> int:
    """Epoch milliseconds of a UTC date or datetime (a date means midnight)."""
    if isinstance(day, str):
        day = dt.datetime.fromisoformat(day)
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    if day.tzinfo is None:
        day = day.replace(tzinfo=dt.timezone.utc)
    return int(day.timestamp() * 1000)


def midnight_days_before(as_of: str | dt.date, days: int) -> int:
    """Epoch milliseconds of UTC midnight `days` days before `as_of`."""
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return epoch_millis(d - dt.timedelta(days=days))
