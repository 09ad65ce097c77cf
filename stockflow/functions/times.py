"""Conversions for UTC `timestamp_ntz` values that are independent of the session time zone.

`unix_micros`, `timestamp_millis` and `date_trunc` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. Interval arithmetic avoids this.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: dt.date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_column(timestamp).cast("date")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def _micros_since_midnight(timestamp: Column) -> Column:
    return (
        (timestamp - to_utc_date(timestamp).cast("timestamp_ntz")) * MICROS_PER_SECOND
    ).cast("long")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.unix_date(
        to_utc_date(timestamp)
    ) * MICROS_PER_DAY + _micros_since_midnight(_to_column(timestamp))


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounding toward negative infinity."""
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(dt.date(1970, 1, 1)) + _to_column(micros) * F.lit(
        dt.timedelta(microseconds=1)
    )


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return from_epoch_micros(_to_column(millis) * 1000)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    timestamp = _to_column(timestamp)
    remainder_micros = _micros_since_midnight(timestamp) % 1000
    return timestamp - remainder_micros * F.lit(dt.timedelta(microseconds=1))
