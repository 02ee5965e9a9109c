"""Helpers for sale timestamps, date truncation and batch file timestamps. All times are UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    to_date,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}:[0-9]{2} *\z"
)

BATCH_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
BATCH_TIMESTAMP_PATTERN = r"[0-9]{8}_[0-9]{6}"


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp; return null if invalid.

    Surrounding spaces, a single-digit hour and a `T` separator are accepted.
    """
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def format_batch_name(run_at: datetime, prefix: str = "transactions") -> str:
    """Return the batch file name for a run at `run_at`."""
    return f"{prefix}_{as_utc(run_at):%Y%m%d_%H%M%S}.csv"


def batch_time(file_name: Column | str) -> Column:
    """Parse the timestamp from a batch file name."""
    timestamp_text = regexp_extract(file_name, BATCH_TIMESTAMP_PATTERN, 0)
    return try_to_timestamp(timestamp_text, lit(BATCH_TIMESTAMP_FORMAT))
