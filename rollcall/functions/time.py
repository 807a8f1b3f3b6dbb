"""Time helpers; the session time zone is UTC, so dates are UTC dates."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds representable as a Spark timestamp (microseconds in a long).
MAX_EPOCH_SECONDS = 9_223_372_036_854


def utc_instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: str | datetime | Column) -> Column:
    """An instant as a timestamp column; a column (such as a scalar subquery) stays as it is."""
    if isinstance(value, Column):
        return value
    return F.lit(utc_instant(value)).cast("timestamp")


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null when outside the timestamp range."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ceil_hour(ts: Column) -> Column:
    """The first whole hour at or after ``ts``."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))
