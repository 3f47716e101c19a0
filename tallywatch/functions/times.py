"""Parsing, formatting and arithmetic for timestamps without a time zone (``timestamp_ntz``).

These helpers never use the session time zone, so daylight saving time does not affect results.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    lit,
    rpad,
    split_part,
    substring_index,
    trim,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)


def timestamp_literal(moment: datetime) -> Column:
    """Return the wall-clock time of ``moment`` as a ``timestamp_ntz`` literal."""
    return lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def to_activity_day(time: str) -> Column:
    """Cast a timestamp column to a date, aliased as ``activity_day``."""
    return col(time).cast("date").alias("activity_day")


def to_whole_seconds(time: Column) -> Column:
    """Return the seconds elapsed since 0001-01-01, truncating fractional seconds."""
    return (time.cast("timestamp_ntz") - timestamp_literal(datetime.min)).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return call_function("div", interval, expr("INTERVAL '0.000001' SECOND"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, truncating each first: 0.9 s to 60.1 s is 60."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time of up to microsecond precision.

    Returns null for malformed input or an invalid calendar date.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def date_status(text: Column) -> Column:
    """Classify a date string as 'missing' (null or blank), 'ok' (parseable) or 'unreadable'."""
    return (
        when(text.isNull() | (trim(text) == ""), "missing")
        .when(parse_timestamp(text).isNotNull(), "ok")
        .otherwise("unreadable")
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(time.cast("string"), ".", 1)


def format_micros(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = split_part(time.cast("string"), lit("."), lit(2))
    return concat(format_timestamp(time), lit("."), rpad(fraction, 6, "0"))
