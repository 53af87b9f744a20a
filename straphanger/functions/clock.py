"""Arithmetic on timezone-naive local timestamps.

Boarding times have no time zone. Spark's ``date_format`` and ``unix_timestamp`` convert through the
session time zone, which shifts values that fall in a daylight saving gap. These helpers avoid that
conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    lpad,
    minute,
    month,
    second,
    weekday,
    year,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SECONDS_PER_DAY = 24 * 3600


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    return (col(end) - col(start)).cast("bigint")


def epoch_seconds(column: str) -> Column:
    """Return seconds since 1970-01-01 00:00:00 in local wall-clock time."""
    return (col(column) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint")


def weekday_name(column: str) -> Column:
    return lit(list(WEEKDAYS))[weekday(column)]


def format_compact_timestamp(column: str) -> Column:
    """Format the timestamp as yyyyMMddHHmmss."""
    digits = year(column).cast("bigint")
    for extract_field in (month, dayofmonth, hour, minute, second):
        digits = digits * 100 + extract_field(column)
    return lpad(digits.cast("string"), 14, "0")
