"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `date_format` convert these timestamps through the session time zone,
shifting values that fall in a daylight-saving gap. These functions use intervals instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: datetime | str) -> Column:
    """Create a `timestamp_ntz` literal, converting timezone-aware values to UTC."""
    value = datetime.fromisoformat(value) if isinstance(value, str) else value
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_literal("1970-01-01") + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def utc_now() -> Column:
    """Return the current UTC timestamp, which is constant within a query or micro-batch."""
    return to_utc(F.current_timestamp())


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of length `interval` from year 1."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    seconds = (timestamp - timestamp_literal(datetime.min)).cast("long")
    return F.call_function("div", seconds, F.lit(interval // SECOND))


def truncate_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its `interval`, such as a second or an hour."""
    return timestamp_literal(datetime.min) + time_bucket_index(
        timestamp, interval
    ) * F.lit(interval)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add a fixed offset in hours. Unlike a time zone conversion, it does not vary by date."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp + F.lit(hours * HOUR)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return truncate_timestamp(timestamp, SECOND).cast("string")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd string with an optional time component, returning null if invalid."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
