"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from tierlake.functions.text import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def at_hour(day: ColumnOrName, hour: int) -> Column:
    """Return the timestamp at the start of the given UTC hour on a date."""
    return timestamp_seconds(
        unix_date(day).cast("long") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return the run time in UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return (
        run_time.replace(tzinfo=UTC)
        if run_time.tzinfo is None
        else run_time.astimezone(UTC)
    )


def run_time_on(day: date, hour: int) -> datetime:
    return datetime.combine(day, time(hour), UTC)
