"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
POLL_INTERVAL = 10 * MINUTE

MICROS_PER_SECOND = 1_000_000

# Creation times at or above this value (the year 2096) are assumed to be in the wrong unit.
_MAX_EPOCH_SECONDS = 4e9


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds, the unit of ``created_utc``."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Adding an interval would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def floor_timestamp(
    timestamp: Column | str, interval_seconds: int = POLL_INTERVAL
) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds``."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / interval_seconds) * interval_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(F.unix_seconds(timestamp))


def utc_midnight(day: date) -> Column:
    """Return the timestamp for midnight UTC on the given date."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return the creation time in epoch seconds, or null if it is NaN, not positive, or in milliseconds."""
    return F.when((seconds > 0) & (seconds < _MAX_EPOCH_SECONDS), seconds)


def creation_day(seconds: Column) -> Column:
    """Return the UTC date of a creation time, or null if the time is invalid."""
    return _epoch_to_date(valid_epoch_or_null(seconds))


def batch_label(timestamp: Column | str) -> Column:
    """Format a batch's start timestamp as its label: ``yyyy-MM-dd_HH-mm-ss`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    return F.format_string(
        "%s_%02d-%02d-%02d",
        utc_day(timestamp).cast("string"),
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_run_label(run_at: datetime) -> str:
    """Format a Python datetime the same way as ``batch_label``."""
    return f"{as_utc(run_at):%Y-%m-%d_%H-%M-%S}"


def _epoch_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
