"""Epoch-millisecond time helpers. All calendars are UTC (the session time
zone is pinned to UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Years 1 to 9999. Devices also send nanoseconds or garbage; such times count as missing.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def event_time(ms_col="timestamp") -> Column:
    """Epoch milliseconds as a TIMESTAMP; null stays null, and so do times outside the calendar."""
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return F.when(c.between(FIRST_MS, LAST_MS), F.timestamp_millis(c))


def date_part_columns(ms_col="timestamp") -> list[Column]:
    """event_datetime (whole second, text) and integer year, month, day, hour."""
    ts = event_time(ms_col)
    return [
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("event_datetime"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def utc_date_text(ms_col="timestamp") -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond column in UTC."""
    return F.date_format(event_time(ms_col), "yyyy-MM-dd")


def parse_instant_ms(text: str) -> int:
    """Epoch milliseconds of an ISO-8601 instant ('Z' or offset; date only = midnight UTC)."""
    s = text.strip().replace("Z", "+00:00")
    if len(s) == 10:
        s += "T00:00:00+00:00"
    value = dt.datetime.fromisoformat(s)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def day_bounds_ms(day: str) -> tuple[int, int]:
    """[start, end) epoch milliseconds of a UTC calendar day 'yyyy-MM-dd'."""
    start = parse_instant_ms(day)
    return start, start + DAY_MS
