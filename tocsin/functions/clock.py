"""Time arithmetic on columns passed by name. All of it is epoch-based and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000

MINUTE = 60
HOUR = 3600
DAY = 86400

# Interval between log alerting runs. Each run evaluates every host once.
RUN_INTERVAL_SECONDS = 300

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_nanos(dt: datetime) -> int:
    """Convert a datetime to epoch nanoseconds, treating naive datetimes as UTC."""
    return (
        (dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH)
        // timedelta(microseconds=1)
        * 1000
    )


def _floor_div_sql(dividend: str, divisor: int) -> str:
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def floor_div(dividend: str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.expr(_floor_div_sql(dividend, divisor))


def from_nanos(nanos: str) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounded down to microseconds."""
    return F.expr(f"timestamp_micros({_floor_div_sql(nanos, 1000)})")


def to_nanos(ts: str) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on overflow (outside the years 1678 to 2261)."""
    return F.expr(f"try_multiply(unix_micros({ts}), 1000)")


def parse_epoch_seconds(seconds: Column) -> Column:
    """Parse decimal epoch seconds into a timestamp rounded to the nearest millisecond, or null if malformed."""
    return F.timestamp_millis((seconds.try_cast("decimal(15,3)") * 1000).cast("long"))


def period_start(nanos: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned window ``[start, end)`` containing a nanosecond timestamp."""
    return F.expr(
        f"timestamp_seconds({_floor_div_sql(nanos, seconds * NANOS_PER_SECOND)} * {seconds})"
    )


def period_end(nanos: str, seconds: int) -> Column:
    """Return the end of the epoch-aligned window ``[start, end)`` containing a nanosecond timestamp."""
    return F.expr(
        f"timestamp_seconds(({_floor_div_sql(nanos, seconds * NANOS_PER_SECOND)} + 1) * {seconds})"
    )


def ceil_time(ts: str, seconds: int) -> Column:
    """Return the end of the epoch-aligned window ``(start, end]`` containing a timestamp."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {seconds * MICROS_PER_SECOND}))"
    )


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(f"unix_seconds({ts})", DAY).cast("int"))


def format_utc(ts: str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC, rounded down to the second."""
    return F.expr(
        f"cast(timestampadd(SECOND, unix_seconds({ts}), timestamp_ntz'1970-01-01 00:00:00') as string)"
    )
