"""Time arithmetic on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def period_index(timestamp: Column | str, seconds: int, shift: int = 0) -> Column:
    """Return the epoch-aligned period index of ``timestamp`` offset by ``shift`` seconds."""
    epoch_seconds = unix_seconds(timestamp)
    return floor((epoch_seconds + shift if shift else epoch_seconds) / seconds)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``, in epoch seconds."""
    return period_index(timestamp, seconds) * seconds


def midpoint_timestamp(first: Column | str, second: Column | str) -> Column:
    """Return the midpoint of two timestamps, rounded down to the second."""
    return timestamp_seconds(floor((unix_seconds(first) + unix_seconds(second)) / 2))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=unix_seconds(timestamp))).cast("string")
