"""Calendar expressions.

Payout timestamps are instants; a payout's day is its UTC calendar day.  The
day is derived from the epoch microseconds, so it does not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp column; NULL stays NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def day_sequence(start: str | Column | dt.date, end: str | Column | dt.date) -> Column:
    """Array of every day from ``start`` to ``end``, both included."""
    def as_col(v):
        if isinstance(v, dt.date):
            return date_lit(v)
        return F.col(v) if isinstance(v, str) else v

    return F.sequence(as_col(start), as_col(end), F.expr("INTERVAL 1 DAY"))


def month_start(day: str | Column) -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "month")


def month_end(day: str | Column) -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.last_day(col)


def in_period(day: Column, start: dt.date, end: dt.date) -> Column:
    return (day >= date_lit(start)) & (day <= date_lit(end))


def instant_in_period(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """Timestamps whose UTC day lies in ``[start, end]``, stated as a range on
    the timestamp itself (``start`` 00:00 UTC up to, not including, the day
    after ``end``).  It selects the same rows as a test on ``utc_day``, but
    the scan can push it down and skip files and row groups by their
    statistics."""
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = dt.date(1970, 1, 1)
    low = (start - epoch).days * MICROS_PER_DAY
    high = ((end - epoch).days + 1) * MICROS_PER_DAY
    return (col >= F.timestamp_micros(F.lit(low))) & (col < F.timestamp_micros(F.lit(high)))
