"""Time bucketing helpers. Buckets are epoch-aligned, so they are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_aware_datetime(time: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a timezone-aware datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(time) if isinstance(time, str) else time
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def bucket_start(time: Column, bucket_width: timedelta) -> Column:
    """Return the start timestamp of the bucket containing `time`."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(bucket_width)))
    )


def shift_timestamp(time: Column, duration: timedelta) -> Column:
    """Shift `time` by a fixed duration, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(time) + to_microseconds(duration))


def utc_date(time: Column) -> Column:
    epoch_days = unix_seconds(bucket_start(time, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))
