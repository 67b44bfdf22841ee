"""Parse raw log lines into typed requests.

A line is well-formed if it has exactly twelve fields and its three numeric fields are empty or
valid for their type. Spark's CSV reader cannot guarantee this, because column pruning means it
validates only the columns that a query uses. Lines are therefore read as text, split into string
fields, and then cast.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline_outer,
    ltrim,
    size,
    struct,
    when,
)

from logtally.functions.clock import parse_log_timestamp, timestamp_ntz_literal
from logtally.functions.columns import evaluate_once, matches_fully
from logtally.functions.csv_fields import parse_csv_fields, split_on_quotes
from logtally.schema import LOG_COLUMNS, NUMBER_COLUMNS, RECORD_FIELDS

STANDARD_NUMERIC_TYPES = {name: RECORD_FIELDS[name] for name in NUMBER_COLUMNS}
WIDE_NUMERIC_TYPES = {
    **STANDARD_NUMERIC_TYPES,
    "request_time": "double",
    "bytes_sent": "bigint",
}

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
}


def is_blank() -> Column:
    """Build a predicate matching lines that are empty or contain only spaces."""
    return ltrim("line_text") == ""


def may_contain(value: str) -> Column:
    """Build a cheap prefilter that keeps every raw line with a field equal to ``value``.

    A search for one IP address or host then parses only the lines that contain it.
    """
    return col("line_text").contains(max(value.split('"'), key=len))


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``field_count`` and the twelve log columns as strings, null where empty or missing."""
    values = {name: get("_values", index) for index, name in enumerate(LOG_COLUMNS)}
    fields = [when(value != "", value).alias(name) for name, value in values.items()]
    field_count = size("_values").alias("field_count")
    return (
        lines_df.withColumn("_pieces", evaluate_once(split_on_quotes("line_text")))
        .withColumn("_values", evaluate_once(parse_csv_fields("line_text", "_pieces")))
        .select(*lines_df.columns, inline_outer(array(struct(field_count, *fields))))
    )


def malformed_reason(
    numeric_types: Mapping[str, str] = STANDARD_NUMERIC_TYPES,
) -> Column:
    """Return a split line's error: 'field_count', its first invalid numeric column, or null."""
    reason = when(col("field_count") != len(LOG_COLUMNS), "field_count")
    for name, dtype in numeric_types.items():
        value = col(name)
        is_valid = (
            matches_fully(value, _NUMERIC_PATTERNS[dtype])
            & value.try_cast(dtype).isNotNull()
        )
        reason = reason.when(value.isNotNull() & ~is_valid, name)
    return reason


def with_time(records: DataFrame) -> DataFrame:
    """Parse ``timestamp`` as wall-clock time. Unparseable values become null; no rows are dropped.

    Spark parses a bare number such as 170674 as a year, so years beyond four digits are rejected.
    """
    timestamp = col("timestamp")
    in_range = timestamp.between(
        timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
    )
    parsed_df = records.withColumn(
        "timestamp", evaluate_once(parse_log_timestamp("timestamp"))
    )
    return parsed_df.withColumn("timestamp", when(in_range, timestamp))


def parse_records(
    lines_df: DataFrame, numeric_types: Mapping[str, str] = STANDARD_NUMERIC_TYPES
) -> DataFrame:
    """Parse well-formed lines into records, preserving extra columns such as ``file_name``."""
    return _filter_and_cast_valid_rows(split_fields(lines_df), numeric_types)


def parse_lines(
    lines_df: DataFrame, numeric_types: Mapping[str, str] = STANDARD_NUMERIC_TYPES
) -> DataFrame:
    """Parse well-formed lines into requests, preserving extra columns such as ``file_name``."""
    return with_time(parse_records(lines_df, numeric_types))


def parse_lines_wide(lines_df: DataFrame) -> DataFrame:
    """Parse lines, accepting fractional request times and responses over 2 GB as ``recovered``."""
    fields_df = split_fields(lines_df).withColumn(
        "recovered", malformed_reason().isNotNull()
    )
    return with_time(_filter_and_cast_valid_rows(fields_df, WIDE_NUMERIC_TYPES))


def parse_lines_leniently(lines_df: DataFrame) -> DataFrame:
    """Parse every line permissively and flag ``malformed`` ones. Numeric fields remain strings."""
    return with_time(
        split_fields(lines_df).withColumn("malformed", malformed_reason().isNotNull())
    )


def _filter_and_cast_valid_rows(
    fields_df: DataFrame, numeric_types: Mapping[str, str]
) -> DataFrame:
    return (
        fields_df.filter(malformed_reason(numeric_types).isNull())
        .withColumns(
            {name: col(name).try_cast(dtype) for name, dtype in numeric_types.items()}
        )
        .drop("line_text", "field_count")
    )
