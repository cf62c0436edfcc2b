"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Placeholders used in exports and snapshots when a video has no publication timestamp.
UNKNOWN_DAY = "2000-01-01"
UNKNOWN_MONTH = "unknown"


def today() -> date:
    return datetime.now(UTC).date()


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    )


def utc_day_start(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return unix_micros(end) - unix_micros(start)


def publish_date(published_at: Column | str) -> Column:
    """Format the publication date as ``yyyy-MM-dd``, using ``UNKNOWN_DAY`` for null."""
    return coalesce(utc_day(published_at).cast("string"), lit(UNKNOWN_DAY))


def publish_month(published_at: Column | str) -> Column:
    """Format the publication month as ``yyyy-MM``, using ``UNKNOWN_MONTH`` for null."""
    return coalesce(
        date_format(trunc(utc_day(published_at), "month"), "yyyy-MM"),
        lit(UNKNOWN_MONTH),
    )
