"""Time zone-independent date and timestamp expressions.

Log timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp``
convert these values through the session time zone, which shifts 02:30 to 03:30 on the night
daylight saving time starts. The expressions here never apply a time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    floor,
    lit,
    substring,
    translate,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from logtally.functions.columns import column, matches_fully

HOUR_SECONDS = 3600

_EPOCH = datetime(1970, 1, 1)
_TIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")

# Matches a valid yyyyMMddHH hour. The regex is several times cheaper than building a timestamp.
_DAY_OF_ANY_YEAR = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR = "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
HOUR_KEY_PATTERN = f"(?!0000)(?:[0-9]{{4}}(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})0229)(?:[01][0-9]|2[0-3])"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with no time zone conversion."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_log_timestamp(text: Column | str) -> Column:
    """Parse the first 19 characters of a log timestamp, returning null if they are invalid.

    The time zone suffix is ignored. Missing trailing fields default to the start of the period.
    """
    return substring(text, 1, _TIME_LENGTH).try_cast("timestamp_ntz")


def to_date(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return date_sub(date, weekday(date))


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 in wall-clock time."""
    return (column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    return timestamp_ntz_literal(_EPOCH) + column(seconds).cast("interval second")


def from_epoch_millis(millis: Column | str) -> Column:
    return timestamp_ntz_literal(_EPOCH) + column(millis) * expr(
        "INTERVAL '0.001' SECOND"
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return column(timestamp) + lit(seconds).cast("interval second")


def hours_after_day_end(date: Column | str, hours: Column | int) -> Column:
    """Return the timestamp the given number of hours after the end of ``date``."""
    return add_seconds(column(date).cast("timestamp_ntz"), (24 + hours) * HOUR_SECONDS)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing the timestamp."""
    return floor(to_epoch_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing the timestamp."""
    return from_epoch_seconds(period_number(timestamp, period_seconds) * period_seconds)


def format_timestamp(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp as a string. ``pattern`` must be a prefix of ``yyyy-MM-dd HH:mm:ss``."""
    if not "yyyy-MM-dd HH:mm:ss".startswith(pattern):
        raise ValueError(f"unsupported pattern {pattern!r}")
    return substring(column(timestamp).cast("string"), 1, len(pattern))


def format_hour_key(timestamp: Column | str) -> Column:
    """Format a timestamp as a ``yyyyMMddHH`` hour key."""
    return translate(format_timestamp(timestamp, "yyyy-MM-dd HH"), "- ", "")


def parse_hour_key(key: Column | str) -> Column:
    """Parse a ten-digit ``yyyyMMddHH`` key into the start of its hour, or null if it is invalid."""
    year, month, day, hour = (
        substring(key, position, length).try_cast("int")
        for position, length in ((1, 4), (5, 2), (7, 2), (9, 2))
    )
    start = try_make_timestamp_ntz(year, month, day, hour, lit(0), lit(0))
    return when(matches_fully(key, HOUR_KEY_PATTERN), start)
