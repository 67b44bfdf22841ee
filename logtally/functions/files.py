"""Expressions for parsing log file names and building safe path names from untrusted text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substr,
    substring,
    unhex,
    when,
)

from logtally.functions.clock import HOUR_KEY_PATTERN, parse_hour_key
from logtally.functions.columns import column, matches_fully
from logtally.schema import FILE_SUFFIX

_KEY_LENGTH = len("yyyyMMddHH")
_DAY_LENGTH = len("yyyyMMdd")


def file_hour(file_name: Column | str = "file_name") -> Column:
    """Parse an hourly file name into the start of its hour, or null for any other name."""
    suffix = substr(column(file_name), lit(_KEY_LENGTH + 1))
    return when(
        suffix == FILE_SUFFIX, parse_hour_key(substring(file_name, 1, _KEY_LENGTH))
    )


def file_date(file_name: Column | str = "file_name") -> Column:
    """Parse the file name's date prefix, returning null if there is no valid one."""
    fields = (
        substring(file_name, start, length)
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    return concat_ws("-", *fields).try_cast("date")


def is_hourly_file(file_name: Column | str = "file_name") -> Column:
    """Return whether the name is exactly a valid hour key followed by the log file suffix."""
    return matches_fully(file_name, HOUR_KEY_PATTERN + re.escape(FILE_SUFFIX))


def file_day(file_name: Column | str = "file_name") -> Column:
    """Return the first eight characters of any file name: ``yyyyMMdd`` for an hourly file."""
    return substring(file_name, 1, _DAY_LENGTH)


def day_to_folder(day: Column | str) -> Column:
    """Convert a ``file_day`` value to a folder name, hex-encoding non-numeric values."""
    day = column(day)
    return when(matches_fully(day, "[0-9]+"), day).otherwise(
        concat(lit("x"), F.hex(day))
    )


def folder_to_day(folder: Column | str) -> Column:
    """Decode a folder name produced by ``day_to_folder``."""
    folder = column(folder)
    decoded = unhex(substr(folder, lit(2))).cast("string")
    return when(folder.startswith("x"), decoded).otherwise(folder)


def to_safe_file_name(text: Column | str) -> Column:
    """Convert text to a safe file name that is unique even on case-insensitive storage.

    Safe lowercase names are unchanged. Any other text becomes a readable stem followed by ``~``
    and a digest of the full text. Unchanged names never contain ``~``, so they cannot collide
    with escaped ones.
    """
    text = column(text)
    stem = substring(regexp_replace(text, "[^A-Za-z0-9.-]+", "-"), 1, 60)
    escaped = concat(lit("x-"), stem, lit("~"), sha2(text, 256))
    return when(
        matches_fully(text, "[a-z0-9](?:[a-z0-9._-]{0,120}[a-z0-9])?"), text
    ).otherwise(escaped)
