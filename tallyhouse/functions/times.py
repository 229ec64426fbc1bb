"""UTC date and time arithmetic that is independent of the session time zone.

Jobs group by epoch hour or epoch day and format the label once per group.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    try_multiply,
    unix_micros,
    weekday,
)

from tallyhouse.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def shift_timestamp(ts: Column, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed duration, regardless of DST changes in the session time zone."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def epoch_period(ts: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to ``ts``, rounded down."""
    return floor_div(unix_micros(ts), to_micros(period))


def epoch_hour(ts: Column | str) -> Column:
    """Convert ``ts`` to whole hours since the Unix epoch."""
    return epoch_period(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(epoch_period(ts, DAY).cast("int"))


def epoch_hour_to_date(hour: Column) -> Column:
    """Convert an epoch hour to its UTC date."""
    return date_from_unix_date(floor_div(hour, 24).cast("int"))


def hour_of_day(hour: Column) -> Column:
    """Return the zero-padded hour of day (``00`` to ``23``) for an epoch hour."""
    return lpad(pmod(hour, 24).cast("string"), 2, "0")


def format_hour(hour: Column) -> Column:
    """Format an epoch hour as ``yyyy-MM-dd HH:00``."""
    return concat(
        epoch_hour_to_date(hour).cast("string"), lit(" "), hour_of_day(hour), lit(":00")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def hour_partition(hour: Column) -> dict[str, Column]:
    """Return the ``dt`` and ``hr`` partition values for an epoch hour."""
    return {"dt": epoch_hour_to_date(hour).cast("string"), "hr": hour_of_day(hour)}


def partition_time(dt: Column | str = "dt", hr: Column | str = "hr") -> Column:
    """Return the UTC start timestamp (``dt hr:00:00``) of an hourly partition."""
    return concat(dt, lit(" "), hr, lit(":00:00Z")).cast("timestamp")


def millis_to_micros(millis: Column | str) -> Column:
    """Convert milliseconds to microseconds, returning null on overflow."""
    return try_multiply(millis, lit(1000))
