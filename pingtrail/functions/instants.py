"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date and time, returning null for any other input.

    Values without an offset are treated as UTC. The format is validated first because Spark's cast also accepts
    a bare year, date or time of day, which would turn malformed tracker data into a plausible ping.
    """
    has_offset = text.endswith("Z") | substring(text, -len("+hh:mm"), 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_TIME), text_with_offset).try_cast("timestamp")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(instant), period_seconds * MICROS_PER_SECOND)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    return timestamp_seconds(period_index(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the timestamp's hour of the day in UTC, from 0 to 23."""
    return pmod(period_index(instant, HOUR), lit(24)).cast("int")


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to the timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
