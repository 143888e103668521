"""UTC time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from driftwork.functions.numbers import floor_div

MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def as_utc(naive_ts: Column) -> Column:
    """Interpret a timezone-naive timestamp or timestamp string as UTC without shifting it."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(
        (naive_ts.cast("timestamp_ntz") - epoch).cast("decimal(18,6)")
    )


def utc_day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return lit(datetime.combine(day, time.min, UTC))


def epoch_minute(ts: Column | str) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounding down."""
    return floor_div(unix_micros(ts), MICROS_PER_MINUTE)


def minute_start(minute: Column) -> Column:
    """Return the start timestamp of an epoch minute."""
    return timestamp_micros(minute * MICROS_PER_MINUTE)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_div(unix_micros(ts), MINUTES_PER_DAY * MICROS_PER_MINUTE)
    return date_from_unix_date(epoch_days.cast("int"))
