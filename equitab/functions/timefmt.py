"""Calendar values of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (exact, no time-zone lookup)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_instant(year: int, month: int, day: int) -> Column:
    """A timestamp literal for midnight UTC of the given day."""
    return F.lit(dt.datetime(year, month, day, tzinfo=dt.timezone.utc))
