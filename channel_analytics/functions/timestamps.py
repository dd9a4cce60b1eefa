"""UTC instants in API text, and calendar cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction, then Z.
UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def parse_utc_instant(text: Column) -> Column:
    """Wall time in UTC of an ISO-8601 instant ending in Z; NULL for any other text."""
    wall = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(UTC_INSTANT), wall.try_cast("timestamp_ntz"))


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value).replace(tzinfo=None)


def months_back_cutoff(as_of: str | dt.datetime | dt.date, months: int) -> dt.datetime:
    """Midnight of ``as_of``'s day counted from the first of the month ``months`` earlier.

    A day past that month's end spills into the next month, so 2024-02-29
    minus 24 months is 2022-03-01.
    """
    day = to_datetime(as_of)
    index = day.year * 12 + (day.month - 1) - months
    first = dt.datetime(index // 12, index % 12 + 1, 1)
    return first + dt.timedelta(days=day.day - 1)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)
